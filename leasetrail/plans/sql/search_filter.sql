SELECT url, raw_address, lat, lon, listing_class, price, bedrooms, bathrooms
FROM listing_attrs
WHERE lat BETWEEN '43.509984771114674' AND '44.3211647695919'
    AND lon BETWEEN '-80.16184227185687' AND '-77.96457664685687'
    AND price BETWEEN 1750 AND 2500 AND listing_class IN ('FREE', 'CONDO') AND availability = 'A'
    AND sale_or_rent = 'RENT' AND area = 'Toronto' AND laundry = 'Ensuite'
    AND bedrooms IN (2, 3, 4) AND bathrooms IN (2, 3)
