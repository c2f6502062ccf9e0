-- uses: priced_rentals
WITH pairs AS (
    SELECT r.url, o.url AS comparable_url, o.price AS comparable_price,
        round(2 * 6371000 * asin(sqrt(least(1, sin(radians(o.lat - r.lat) / 2) ** 2
            + cos(radians(r.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - r.lon) / 2) ** 2))))::INT AS distance_m
    FROM priced_rentals r JOIN priced_rentals o ON o.bedrooms = r.bedrooms AND o.url <> r.url
    WHERE r.availability = 'A' AND r.is_placed AND o.is_placed
)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY distance_m, comparable_url))::INT AS comparable_rank,
    comparable_url, distance_m, comparable_price
FROM pairs
WHERE distance_m <= 500
QUALIFY comparable_rank <= 5
