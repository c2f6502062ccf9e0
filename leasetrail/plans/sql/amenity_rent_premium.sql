-- uses: rent_outliers
WITH items AS (
    SELECT DISTINCT url, lower(trim(unnest(string_split(included, ',')), ' ')) AS item
    FROM (SELECT url, last(included ORDER BY sighting_id) AS included FROM sightings GROUP BY url)
)
SELECT item, count(*) AS listing_count, median(price / peer_median) AS median_relative_rent
FROM rent_outliers JOIN items USING (url)
WHERE item NOT IN ('', 'none listed')
GROUP BY item
