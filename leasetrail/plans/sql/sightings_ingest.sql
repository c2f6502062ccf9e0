WITH judged AS (
    SELECT s.*,
        CASE WHEN url IS NULL THEN 'null_url' WHEN r.run_ts IS NULL THEN 'unknown_run'
            WHEN finished_ts IS NULL THEN 'unfinished_run'
            WHEN sighting_id < max(sighting_id) OVER (PARTITION BY url, s.run_ts) THEN 'superseded'
            ELSE 'accepted' END AS verdict
    FROM sightings s LEFT JOIN crawl_runs r ON r.run_ts = s.run_ts
)
SELECT run_ts, verdict, count(DISTINCT sighting_id) AS sighting_count, count(*) - sighting_count AS repeat_count,
    count(DISTINCT sighting_id) FILTER (logged_ts > run_ts + INTERVAL 24 HOUR) AS late_count
FROM judged
GROUP BY run_ts, verdict
