-- uses: current_live, price_rents
WITH offers AS (
    SELECT url, rent, shortest_routes,
        CASE WHEN shortest_duration SIMILAR TO '[0-9]{1,6}\.[0-5][0-9]'
            THEN shortest_duration[:-4]::INT * 60 + shortest_duration[-2:]::INT END AS commute_min
    FROM current_live JOIN price_rents USING (price)
    WHERE rent BETWEEN 1750 AND 2500 AND commute_min IS NOT NULL
)
SELECT neighbourhood,
    (row_number() OVER (PARTITION BY neighbourhood ORDER BY commute_min, rent, url))::INT AS shortlist_rank,
    url, rent, commute_min, shortest_routes
FROM offers LEFT JOIN listing_attrs USING (url)
QUALIFY shortlist_rank <= 5
