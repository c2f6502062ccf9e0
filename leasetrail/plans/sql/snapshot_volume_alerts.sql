-- uses: counted_sightings, finished_runs
WITH counts AS (
    SELECT neighbourhood, run_no, count(*) AS urls FROM counted_sightings WHERE neighbourhood IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT neighbourhood, unnest((SELECT list(run_no) FROM finished_runs)) AS run_no FROM counts
)
SELECT run_ts, neighbourhood, coalesce(urls, 0) AS live_count,
    (median(live_count) OVER (PARTITION BY neighbourhood ORDER BY run_no
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT
        AS baseline,
    baseline >= 5 AND 2 * live_count < baseline AS is_alert
FROM grid JOIN finished_runs USING (run_no) LEFT JOIN counts USING (neighbourhood, run_no)
QUALIFY run_no >= 8
