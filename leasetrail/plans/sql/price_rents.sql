-- The rent that each price text of the log or the sheets stands for.
SELECT price, TRY_CAST(replace(regexp_extract(price, '[0-9][0-9,]*(\.[0-9]{1,2})?'), ',', '') AS DECIMAL(12, 2)) AS rent
FROM (SELECT price FROM sightings UNION SELECT price FROM live_listings UNION SELECT price FROM lost_listings)
