-- uses: finished_runs, listing_spells
WITH debuts AS (
    SELECT first_seen, lost_date, unnest([7, 14, 28]) AS horizon_days FROM listing_spells WHERE spell_no = 1
), judged AS (
    SELECT *, first_seen::DATE + horizon_days <= (SELECT max(run_ts)::DATE FROM finished_runs) AS observed FROM debuts
)
SELECT date_trunc('week', first_seen)::DATE AS cohort_week, horizon_days, count(*) AS cohort_size,
    count(*) FILTER (observed) AS observed_count,
    count(*) FILTER (observed AND lost_date::DATE <= first_seen::DATE + horizon_days) AS lost_count,
    lost_count / nullif(observed_count, 0) AS lost_share
FROM judged
GROUP BY cohort_week, horizon_days
