-- uses: geocode_parse, sheet_rows
WITH keyed AS (
    SELECT address, nullif(trim(split_part(ltrim(replace(lower(address), '.', ''), ' ,-'), ',', 1), ' '), '') AS key
    FROM (SELECT address FROM sheet_rows UNION SELECT address FROM geocode_parse)
), wanted AS (
    SELECT *, CASE WHEN regexp_matches(key, '^[0-9]+ ') THEN regexp_replace(key, '^[0-9]+ +', '') END AS street
    FROM keyed SEMI JOIN sheet_rows USING (address)
), hits AS (
    SELECT * FROM geocode_parse JOIN keyed USING (address) WHERE outcome = 'hit'
)
SELECT w.address,
    CASE WHEN h.address = w.address THEN 'exact' WHEN h.key = w.key THEN 'normalized'
        WHEN h.key = w.street THEN 'street' ELSE 'none' END AS geocode_tier,
    lat, lon
FROM wanted w LEFT JOIN hits h ON h.address = w.address OR h.key = w.key OR h.key = w.street
QUALIFY row_number() OVER (PARTITION BY w.address ORDER BY geocode_tier, lookup_id DESC) = 1
