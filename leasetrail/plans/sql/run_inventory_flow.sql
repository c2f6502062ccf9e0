-- uses: finished_runs, listing_spells
SELECT run_ts, count(url) AS live_count, count(*) FILTER (first_seen = run_ts) AS appeared_count,
    (SELECT count(*) FROM listing_spells WHERE lost_date = run_ts) AS lost_count,
    median(run_ts::DATE - first_seen::DATE) AS median_age_days
FROM finished_runs LEFT JOIN listing_spells ON run_ts BETWEEN first_seen AND last_seen
GROUP BY run_ts
