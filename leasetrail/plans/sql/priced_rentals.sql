-- uses: latest_commutes
SELECT a.*, commute_sec, coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0), false) AS is_placed
FROM listing_attrs a LEFT JOIN latest_commutes c ON c.url = a.url AND dest_code = 'main'
WHERE sale_or_rent = 'RENT' AND price > 0
