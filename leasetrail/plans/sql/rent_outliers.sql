-- uses: priced_rentals
WITH compared AS (
    SELECT *, (price * 100)::DOUBLE AS cents, count(*) OVER peers AS peer_count, median(cents) OVER peers AS middle
    FROM priced_rentals
    WHERE neighbourhood IS NOT NULL AND bedrooms IS NOT NULL
    WINDOW peers AS (PARTITION BY neighbourhood, bedrooms)
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY neighbourhood, bedrooms) AS deviation FROM compared
)
SELECT url, price, peer_count, middle / 100 AS peer_median, deviation / 100 AS peer_mad,
    CASE WHEN peer_count < 5 THEN 'too_few'
        WHEN cents < middle - greatest(5 * deviation, middle / 4) THEN 'low'
        WHEN cents > middle + greatest(5 * deviation, middle / 4) THEN 'high'
        ELSE 'normal' END AS verdict
FROM spread
