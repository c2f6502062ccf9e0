-- uses: counted_sightings
WITH starts AS (
    SELECT *, to_json([raw_address, neighbourhood, price, sqft, included]) AS fields
    FROM counted_sightings
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY url ORDER BY run_ts)
)
SELECT url, (row_number() OVER timeline)::INT AS version_no, raw_address, neighbourhood, price, sqft, included,
    run_ts AS valid_from, lead(run_ts) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY url ORDER BY run_ts)
