-- uses: routed_legs, transfer_time_tradeoff
WITH totals AS (
    SELECT url, dest_code, run_ts, itin_pos, shortest_sec, bool_and(coalesce(seconds >= 0, false)) AS is_timed,
        sum(if(route IS NULL, 0, seconds))::BIGINT AS riding, sum(if(route IS NULL, seconds, 0))::BIGINT AS other
    FROM (SELECT *, floor(end_ms / 1000) - floor(start_ms / 1000) AS seconds FROM routed_legs)
    JOIN transfer_time_tradeoff USING (url, dest_code, run_ts)
    WHERE itin_pos = shortest_pos
    GROUP BY url, dest_code, run_ts, itin_pos, shortest_sec
)
SELECT url, dest_code, run_ts, itin_pos, shortest_sec AS duration_sec, if(is_timed, riding, NULL) AS ride_sec,
    if(is_timed, other, NULL) AS access_sec, if(is_timed, greatest(shortest_sec - riding - other, 0), NULL) AS wait_sec
FROM totals
