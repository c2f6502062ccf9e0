-- uses: counted_sightings, current_live, finished_runs
WITH stored AS (
    SELECT url, field_name, stored_value
    FROM current_live UNPIVOT INCLUDE NULLS (stored_value FOR field_name IN (raw_address, price, sqft, included))
), sighted AS (
    SELECT url, field_name, sighted_value
    FROM counted_sightings UNPIVOT INCLUDE NULLS (sighted_value FOR field_name IN (raw_address, price, sqft, included))
    WHERE run_ts = (SELECT max(run_ts) FROM finished_runs)
)
SELECT * FROM stored JOIN sighted USING (url, field_name)
WHERE coalesce(stored_value, 'N/A') <> coalesce(sighted_value, 'N/A')
