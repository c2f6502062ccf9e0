-- uses: absolute_fetches
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_ts) AS window_start, count(*) AS fetch_count,
    count(*) FILTER (ok) AS ok_count, count(*) FILTER (http_status = 429) AS throttled_count,
    count(*) FILTER (http_status IS NULL) AS timeout_count,
    fetch_count - ok_count - throttled_count - timeout_count AS other_count
FROM absolute_fetches
GROUP BY window_start
