-- uses: routed_legs
SELECT *, (row_number() OVER service)::INT AS departure_no, departure_sec - lag(departure_sec) OVER service AS gap_sec
FROM (SELECT DISTINCT url, dest_code, run_ts, route, departure_sec FROM routed_legs WHERE route IS NOT NULL)
WINDOW service AS (PARTITION BY url, dest_code, run_ts, route ORDER BY departure_sec)
