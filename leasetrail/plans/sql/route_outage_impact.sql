-- uses: latest_main_itineraries
WITH delays AS (
    SELECT url, route, min(duration_sec) FILTER (NOT list_contains(routes, route)) - min(duration_sec) AS delay
    FROM (SELECT DISTINCT url, unnest(routes) AS route FROM latest_main_itineraries)
    JOIN latest_main_itineraries USING (url)
    WHERE route IS NOT NULL
    GROUP BY url, route
)
SELECT route, count(*) AS listing_count, count(*) FILTER (delay IS NULL) AS stranded_count,
    count(*) FILTER (delay > 0) AS delayed_count, avg(delay) FILTER (delay > 0) AS mean_delay_sec
FROM delays
GROUP BY route
