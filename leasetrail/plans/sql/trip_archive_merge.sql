-- uses: plan_legs_flatten
SELECT url, dest_code, run_ts, plan_id, count(DISTINCT itin_pos) AS itinerary_count, count(*) AS leg_count,
    min(duration_sec) AS shortest_sec, lag(run_ts) OVER timeline AS previous_run_ts,
    shortest_sec - lag(shortest_sec) OVER timeline AS change_sec
FROM (
    FROM (FROM trip_legs UNION BY NAME FROM plan_legs_flatten)
    QUALIFY rank() OVER (PARTITION BY url, dest_code, run_ts ORDER BY plan_id DESC NULLS LAST) = 1
)
GROUP BY url, dest_code, run_ts, plan_id
WINDOW timeline AS (PARTITION BY url, dest_code ORDER BY run_ts)
