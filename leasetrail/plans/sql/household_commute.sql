-- uses: latest_commutes, priced_rentals
WITH offers AS (
    SELECT url, price, r.commute_sec AS main_sec, c.commute_sec AS campus_sec,
        greatest(main_sec, campus_sec) AS worst_sec
    FROM priced_rentals r JOIN latest_commutes c USING (url)
    WHERE availability = 'A' AND dest_code = 'campus' AND main_sec IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY worst_sec, main_sec + campus_sec, price, url))::INT AS household_rank, *
FROM offers
QUALIFY household_rank <= 100
