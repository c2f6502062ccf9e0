-- uses: counted_sightings
SELECT url, run_ts, field_name, lag(new_value) OVER timeline AS old_value, new_value,
    lag(run_ts) OVER timeline AS previous_run_ts, run_no - lag(run_no) OVER timeline > 1 AS after_absence
FROM counted_sightings
UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (raw_address, neighbourhood, price, sqft, included))
WINDOW timeline AS (PARTITION BY url, field_name ORDER BY run_ts)
QUALIFY previous_run_ts IS NOT NULL AND old_value IS DISTINCT FROM new_value
