-- The crawl calendar.
SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run_no
FROM crawl_runs
WHERE finished_ts IS NOT NULL
