-- uses: geocode_parse
SELECT * FROM geocode_parse WHERE outcome = 'hit' QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY address)
