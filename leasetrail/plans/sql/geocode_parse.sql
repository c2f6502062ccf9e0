WITH bodies AS (
    SELECT DISTINCT lookup_id, address, http_status, CASE WHEN json_valid(body) THEN body END AS body
    FROM geocode_responses
), numbers AS (
    SELECT *, TRY_CAST(body ->> '$[0].lat' AS DOUBLE) AS y, TRY_CAST(body ->> '$[0].lon' AS DOUBLE) AS x FROM bodies
)
SELECT lookup_id, address,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'no_result'
        WHEN isfinite(y) AND isfinite(x) THEN 'hit'
        ELSE 'malformed' END AS outcome,
    CASE WHEN outcome = 'hit' THEN y END AS lat,
    CASE WHEN outcome = 'hit' THEN x END AS lon
FROM numbers
