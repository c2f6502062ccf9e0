-- uses: routed_legs
SELECT url, route AS from_route, lead(route) OVER trip AS to_route,
    (lead(start_ms) OVER trip - end_ms) / 1000 AS gap_sec
FROM routed_legs
WHERE route IS NOT NULL
WINDOW trip AS (PARTITION BY url, dest_code, run_ts, itin_pos ORDER BY leg_pos)
QUALIFY to_route IS NOT NULL
