-- uses: price_rents
WITH texts AS (
    SELECT url, price, sqft, rent, replace(replace(sqft, ',', ''), ' ', '') AS size
    FROM sightings LEFT JOIN price_rents USING (price)
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY sighting_id DESC) = 1
), bounded AS (
    SELECT *, TRY_CAST(regexp_extract_all(size, '[0-9]+') AS INT[]) AS n,
        CASE regexp_replace(size, '[0-9]{1,6}', '0', 'g')
            WHEN '0' THEN [n[1], n[1]] WHEN '0-0' THEN if(n[1] <= n[2], n, NULL)
            WHEN '0+' THEN [n[1], NULL] WHEN '<0' THEN [NULL, n[1]] END AS bounds
    FROM texts
)
SELECT url, price, sqft, rent, bounds[1] AS sqft_min, bounds[2] AS sqft_max,
    rent / nullif((sqft_min + sqft_max) / 2, 0) AS rent_per_sqft
FROM bounded
