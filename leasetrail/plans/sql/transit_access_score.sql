-- uses: latest_main_itineraries, route_headways
SELECT url, min(duration_sec) AS shortest_sec, min(transfers) AS fewest_transfers,
    if(min(ride_count) = 0, 0, min(headway_min)) AS best_headway_min,
    60 * (0.5 - atan((shortest_sec - 2700) / 900) / pi()) + 20 / (1 + fewest_transfers)
        + coalesce(20 / (1 + best_headway_min / 15), 0) AS access_score
FROM latest_main_itineraries LEFT JOIN route_headways USING (url, dest_code, run_ts)
GROUP BY url
