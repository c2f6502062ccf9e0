-- uses: counted_sightings
SELECT url, run_ts, lag(run_ts) OVER timeline AS previous_run_ts, lag(rent) OVER timeline AS old_rent, rent AS new_rent,
    (new_rent - old_rent)::DECIMAL(12, 2) AS rent_change, rent_change / nullif(old_rent, 0) AS change_ratio
FROM counted_sightings
WHERE rent IS NOT NULL
WINDOW timeline AS (PARTITION BY url ORDER BY run_ts)
QUALIFY old_rent <> new_rent
