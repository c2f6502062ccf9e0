-- uses: routed_legs
SELECT url, dest_code, run_ts, itin_pos, min(duration_sec) AS duration_sec,
    greatest(count(route) - 1, 0)::INT AS transfers, list(route) AS routes, count(route) AS ride_count
FROM routed_legs
GROUP BY url, dest_code, run_ts, itin_pos
