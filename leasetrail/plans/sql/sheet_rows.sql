-- All rows of both sheets.
SELECT 'live' AS sheet, * FROM live_listings UNION ALL BY NAME SELECT 'lost' AS sheet, * FROM lost_listings
