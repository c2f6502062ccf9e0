-- uses: geocode_parse, plan_status
WITH captures (source_table, id, fetched_ts, http_status, usable) AS (
    SELECT 'search_pages', capture_id, fetched_ts, http_status, http_status // 100 = 2 AND html <> '' FROM search_pages
    UNION ALL
    SELECT 'detail_pages', fetch_id, fetched_ts, http_status, http_status // 100 = 2 AND html <> '' FROM detail_pages
    UNION ALL
    SELECT 'geocode_responses', lookup_id, fetched_ts, http_status, outcome = 'hit'
    FROM geocode_responses JOIN geocode_parse USING (lookup_id)
    UNION ALL
    SELECT 'plan_responses', plan_id, fetched_ts, http_status, transit_status = 'OK'
    FROM plan_responses JOIN plan_status USING (plan_id)
)
SELECT source_table, fetched_ts::DATE AS fetch_date, count(DISTINCT id) AS capture_count,
    count(*) - capture_count AS repeat_count,
    count(DISTINCT id) FILTER (http_status // 100 IS DISTINCT FROM 2) AS failed_count,
    count(DISTINCT id) FILTER (usable) AS usable_count,
    usable_count / capture_count AS usable_share
FROM captures
GROUP BY source_table, fetch_date
