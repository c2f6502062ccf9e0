-- Each fetch of a listing page once, with its absolute url.
SELECT DISTINCT fetch_id, run_ts, if(url LIKE 'http%', url, 'https://rentals.example' || url) AS url, fetched_ts,
    http_status, coalesce(http_status BETWEEN 200 AND 299, false) AS ok
FROM detail_pages
