-- uses: counted_sightings, finished_runs
SELECT url, spell_no, first_seen, last_seen,
    (SELECT min(run_ts) FROM finished_runs WHERE run_ts > last_seen) AS lost_date, run_count
FROM (
    SELECT url, spell_no, min(run_ts) AS first_seen, max(run_ts) AS last_seen, count(*) AS run_count
    FROM counted_sightings
    GROUP BY url, spell_no
)
