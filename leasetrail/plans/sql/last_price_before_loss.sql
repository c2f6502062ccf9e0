-- uses: counted_sightings, lifecycle_rebuild
SELECT l.url, lost_date, last(c.price ORDER BY run_ts) AS last_price,
    first(rent ORDER BY run_ts) FILTER (rent IS NOT NULL) AS first_rent,
    last(rent ORDER BY run_ts) FILTER (rent IS NOT NULL) AS last_rent,
    (last_rent - first_rent)::DECIMAL(12, 2) AS rent_change
FROM lifecycle_rebuild l JOIN counted_sightings c ON c.url = l.url AND run_ts >= first_seen
WHERE state = 'lost'
GROUP BY l.url, lost_date
