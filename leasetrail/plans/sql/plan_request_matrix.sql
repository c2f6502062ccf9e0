-- uses: current_live, latest_hits, plan_status
WITH answers AS (
    SELECT url, dest_code, transit_status FROM plan_responses JOIN plan_status USING (plan_id)
), trips AS (
    SELECT url, lat AS from_lat, lon AS from_lon, unnest((SELECT list(dest_code) FROM destinations)) AS dest_code
    FROM current_live JOIN latest_hits USING (address)
)
SELECT url, dest_code, from_lat, from_lon, lat AS to_lat, lon AS to_lon,
    (SELECT max(run_ts)::DATE FROM plan_responses) AS trip_date, '08:30:00' AS trip_time, 10 AS max_itineraries,
    EXISTS (FROM answers a WHERE a.url = t.url AND a.dest_code = t.dest_code) AS is_retry
FROM trips t JOIN destinations USING (dest_code)
WHERE NOT EXISTS (FROM answers a WHERE a.url = t.url AND a.dest_code = t.dest_code AND transit_status <> 'ERROR')
