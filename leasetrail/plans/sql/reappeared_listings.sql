-- uses: counted_sightings, finished_runs
SELECT url, max(spell_no)::BIGINT - 1 AS return_count, min(run_ts) AS first_seen,
    max(run_ts) FILTER (starts) AS last_return_ts, max(absence) AS longest_absence_runs,
    max(run_ts) = (SELECT max(run_ts) FROM finished_runs) AS is_live
FROM (SELECT *, run_no - lag(run_no) OVER (PARTITION BY url ORDER BY run_no) - 1 AS absence FROM counted_sightings)
GROUP BY url
HAVING return_count > 0
