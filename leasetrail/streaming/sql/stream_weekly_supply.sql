SELECT window_start, neighbourhood, count(DISTINCT url) AS listing_count
FROM (SELECT url, neighbourhood, run_ts::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM sightings)
WHERE url IS NOT NULL
GROUP BY window_start, neighbourhood
