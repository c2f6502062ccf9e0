-- uses: priced_rentals
SELECT grouping(area, listing_class, bedrooms)::INT AS rolled_up, area, listing_class, bedrooms,
    count(*) AS listing_count, median(price::DOUBLE) AS median_rent,
    count(commute_sec) AS commute_count, avg(commute_sec) AS mean_commute_sec
FROM priced_rentals
GROUP BY CUBE (area, listing_class, bedrooms)
HAVING listing_count > 0
