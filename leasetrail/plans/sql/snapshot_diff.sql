-- uses: counted_sightings, finished_runs
WITH current AS (
    SELECT url FROM counted_sightings WHERE run_no = (SELECT max(run_no) FROM finished_runs)
), previous AS (
    SELECT url FROM counted_sightings WHERE run_no = (SELECT max(run_no) - 1 FROM finished_runs)
)
SELECT url, CASE WHEN previous.url IS NULL THEN 'new' WHEN current.url IS NULL THEN 'lost' ELSE 'kept' END AS change,
    (SELECT max(run_ts) FROM finished_runs) AS run_ts
FROM current FULL JOIN previous USING (url)
