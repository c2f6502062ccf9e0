-- uses: priced_rentals
SELECT bedrooms, floor(commute_sec / 900)::BIGINT * 15 AS band_start_min, count(*) AS listing_count,
    quantile_cont(price::DOUBLE, 0.25) AS p25_rent, quantile_cont(price::DOUBLE, 0.5) AS median_rent,
    quantile_cont(price::DOUBLE, 0.75) AS p75_rent
FROM priced_rentals
GROUP BY bedrooms, band_start_min
