-- uses: counted_sightings, listing_spells
SELECT s.url, if(lost_date IS NULL, 'live', 'lost') AS state, first_seen, last_seen, lost_date, raw_address, price
FROM listing_spells s JOIN counted_sightings c ON c.url = s.url AND c.run_ts = first_seen
QUALIFY first_seen = max(first_seen) OVER (PARTITION BY s.url)
