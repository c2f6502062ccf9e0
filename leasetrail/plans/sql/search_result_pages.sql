SELECT url, raw_address, row_number() OVER (ORDER BY raw_address NULLS LAST, url) AS result_no,
    (result_no - 1) // 100 * 100 AS page_skip
FROM listing_attrs
WHERE sale_or_rent = 'RENT' AND availability = 'A'
