-- uses: latest_hits
SELECT r.address, max(lat) AS lat, max(lon) AS lon,
    max(fetched_ts) FILTER (outcome = 'hit') AS hit_ts, max(fetched_ts) AS last_tried_ts
FROM geocode_responses r LEFT JOIN latest_hits USING (lookup_id)
GROUP BY r.address
