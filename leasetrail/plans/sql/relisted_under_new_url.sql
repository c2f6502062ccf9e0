-- uses: current_live, current_lost, price_rents
WITH homes AS (
    SELECT url, lower(address) AS building, lower(coalesce(unit_details, '')) AS unit, first_seen, lost_date, rent
    FROM (FROM current_live UNION ALL BY NAME FROM current_lost ANTI JOIN current_live USING (url))
    LEFT JOIN price_rents USING (price)
    WHERE first_seen IS NOT NULL AND regexp_matches(address, '[0-9]')
)
SELECT l.url, l.lost_date, n.url AS new_url, n.first_seen AS new_first_seen,
    (n.first_seen::DATE - l.lost_date::DATE)::INT AS gap_days, l.rent AS old_rent, n.rent AS new_rent
FROM homes l JOIN homes n USING (building, unit)
WHERE n.url <> l.url AND n.first_seen >= l.lost_date
QUALIFY row_number() OVER (PARTITION BY l.url ORDER BY n.first_seen, n.url) = 1
