-- uses: price_rents, sheet_rows
SELECT sheet, row_no, url, first_seen, lost_date, rent,
    [trim(item, ' ') FOR item IN string_split(coalesce(nullif(included, 'None listed'), ''), ',')
        IF trim(item, ' ') <> '']
        AS included_items,
    CASE WHEN min_transfers_duration SIMILAR TO '[0-9]{1,6}\.[0-5][0-9]'
        THEN min_transfers_duration[:-4]::BIGINT * 3600 + min_transfers_duration[-2:]::INT * 60
        END AS min_transfers_sec,
    CASE WHEN min_transfers_count SIMILAR TO '[0-9]{1,9}' THEN min_transfers_count::INT END AS min_transfers_count,
    CASE WHEN shortest_duration SIMILAR TO '[0-9]{1,6}\.[0-5][0-9]'
        THEN shortest_duration[:-4]::BIGINT * 3600 + shortest_duration[-2:]::INT * 60 END AS shortest_sec,
    CASE WHEN shortest_transfers SIMILAR TO '[0-9]{1,9}' THEN shortest_transfers::INT END AS shortest_transfers,
    CASE WHEN shortest_sec IS NOT NULL THEN 'OK' WHEN shortest_duration = 'Geocode Fail' THEN 'GEOCODE_FAIL'
        WHEN shortest_duration = 'No Route' THEN 'NO_ROUTE' ELSE 'ERROR' END AS transit_status
FROM sheet_rows LEFT JOIN price_rents USING (price)
