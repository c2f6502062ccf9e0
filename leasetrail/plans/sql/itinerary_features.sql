-- uses: route_headways, routed_legs
WITH rolled_up AS (
    SELECT url, dest_code, run_ts, itin_pos, min(duration_sec) AS duration_sec, count(route) AS rides,
        string_agg(route, ', ' ORDER BY leg_pos) AS names, string_agg(frequency, ', ' ORDER BY leg_pos) AS waits
    FROM routed_legs LEFT JOIN route_headways USING (url, dest_code, run_ts, route)
    GROUP BY url, dest_code, run_ts, itin_pos
)
SELECT url, dest_code, run_ts, itin_pos, duration_sec,
    printf('%d.%02d', floor(duration_sec / 3600)::BIGINT, (duration_sec % 3600 + 3600) % 3600 // 60) AS duration_text,
    greatest(rides - 1, 0)::INT AS transfers,
    CASE rides WHEN 0 THEN 'Walk Only' WHEN 1 THEN names ELSE '[' || names || ']' END AS routes,
    CASE rides WHEN 0 THEN 'N/A' WHEN 1 THEN waits ELSE '[' || waits || ']' END AS frequency
FROM rolled_up
