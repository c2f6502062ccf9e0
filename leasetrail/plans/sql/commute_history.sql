-- uses: archived_itineraries
SELECT url, dest_code, run_ts, min(duration_sec) AS shortest_sec, min(transfers) AS fewest_transfers,
    lag(run_ts) OVER timeline AS previous_run_ts, shortest_sec - lag(shortest_sec) OVER timeline AS change_sec,
    min(shortest_sec) OVER timeline AS best_so_far_sec
FROM archived_itineraries
GROUP BY url, dest_code, run_ts
WINDOW timeline AS (PARTITION BY url, dest_code ORDER BY run_ts)
