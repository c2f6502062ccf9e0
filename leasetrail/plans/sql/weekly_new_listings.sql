-- uses: finished_runs, listing_spells
WITH per_run AS (
    SELECT date_trunc('week', run_ts)::DATE AS week_start,
        (SELECT count(*) FROM listing_spells WHERE first_seen = run_ts AND spell_no = 1) AS debuts,
        (SELECT count(*) FROM listing_spells WHERE first_seen = run_ts AND spell_no > 1) AS comebacks,
        (SELECT count(*) FROM listing_spells WHERE lost_date = run_ts) AS losses
    FROM finished_runs
)
SELECT week_start, sum(debuts)::BIGINT AS new_count, sum(comebacks)::BIGINT AS returned_count,
    sum(losses)::BIGINT AS lost_count, (sum(new_count) OVER (ORDER BY week_start))::BIGINT AS cumulative_new
FROM per_run
GROUP BY week_start
