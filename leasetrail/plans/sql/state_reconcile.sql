-- uses: counted_sightings, current_live, current_lost, finished_runs
WITH seen AS (
    SELECT * FROM counted_sightings WHERE run_ts = (SELECT max(run_ts) FROM finished_runs)
), changes (url, state, change, raw_address, price, first_seen, lost_date) AS (
    SELECT url, 'live', 'kept', raw_address, price, first_seen, NULL FROM current_live SEMI JOIN seen USING (url)
    UNION ALL
    SELECT url, 'lost', 'lost', raw_address, price, first_seen, (SELECT max(run_ts) FROM finished_runs)
    FROM current_live ANTI JOIN seen USING (url)
    UNION ALL
    SELECT url, 'live', if(url IN (SELECT url FROM current_lost), 'returned', 'new'), raw_address, price, run_ts, NULL
    FROM seen ANTI JOIN current_live USING (url)
    UNION ALL
    SELECT url, 'lost', 'still_lost', raw_address, price, first_seen, lost_date
    FROM current_lost ANTI JOIN seen USING (url) ANTI JOIN current_live USING (url)
)
SELECT * FROM changes WHERE EXISTS (FROM finished_runs)
