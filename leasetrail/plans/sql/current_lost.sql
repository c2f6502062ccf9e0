-- The Lost sheet with one row per url.
SELECT * FROM lost_listings WHERE url IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY url)
