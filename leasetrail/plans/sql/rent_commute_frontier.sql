-- uses: priced_rentals
WITH offers AS (
    SELECT url, bedrooms, price, commute_sec FROM priced_rentals
    WHERE availability = 'A' AND bedrooms IS NOT NULL AND commute_sec IS NOT NULL
)
SELECT * FROM offers r
WHERE NOT EXISTS (
    FROM offers o
    WHERE o.bedrooms = r.bedrooms AND o.price <= r.price AND o.commute_sec <= r.commute_sec
        AND (o.price < r.price OR o.commute_sec < r.commute_sec)
)
