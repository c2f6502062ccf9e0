-- uses: price_rents
SELECT url, max(rent) AS peak_rent, last(rent ORDER BY run_ts, sighting_id) AS current_rent,
    (peak_rent - current_rent)::DECIMAL(12, 2) AS drop_amount, max(run_ts) AS last_seen
FROM sightings JOIN price_rents USING (price)
WHERE url IS NOT NULL AND rent > 0
GROUP BY url
HAVING current_rent * 100 <= peak_rent * 95
