-- uses: counted_sightings
WITH weeks AS (
    SELECT week_start, neighbourhood, count(*) AS listing_count, count(rent) AS priced_count,
        median(rent::DOUBLE) AS median_rent
    FROM (
        SELECT *, date_trunc('week', run_ts)::DATE AS week_start FROM counted_sightings
        QUALIFY run_ts = max(run_ts) OVER (PARTITION BY url, week_start)
    )
    GROUP BY week_start, neighbourhood
)
SELECT w.*, w.median_rent / nullif(p.median_rent, 0) AS rent_ratio
FROM weeks w
LEFT JOIN weeks p ON p.neighbourhood IS NOT DISTINCT FROM w.neighbourhood AND p.week_start = w.week_start - 7
