-- uses: absolute_fetches
SELECT DISTINCT fetch_id, plan_id, f.url, date_diff('microsecond', f.fetched_ts, p.fetched_ts) // 1000000 AS lag_sec
FROM absolute_fetches f
LEFT JOIN plan_responses p
    ON p.url = f.url AND dest_code = 'main' AND p.fetched_ts BETWEEN f.fetched_ts AND f.fetched_ts + INTERVAL 1 HOUR
WHERE ok
