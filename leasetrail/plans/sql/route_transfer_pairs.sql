-- uses: route_changes
SELECT from_route, to_route, count(*) AS transfer_count, count(DISTINCT url) AS listing_count,
    median(gap_sec) FILTER (gap_sec >= 0) AS median_gap_sec
FROM route_changes
GROUP BY from_route, to_route
