-- uses: absolute_fetches
SELECT url, count(*) AS failure_count, count(DISTINCT run_ts) AS failed_run_count, min(fetched_ts) AS failing_since,
    last(http_status ORDER BY fetch_id) AS last_status,
    url IN (SELECT url FROM absolute_fetches WHERE ok) AS ever_fetched
FROM absolute_fetches f
WHERE NOT EXISTS (FROM absolute_fetches s WHERE s.ok AND s.url = f.url AND s.fetch_id >= f.fetch_id)
GROUP BY url
