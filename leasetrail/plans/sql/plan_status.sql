-- uses: answered_legs
WITH faults AS (
    SELECT plan_id,
        bool_or(coalesce(json_type(itinerary, '$.duration'), '') NOT LIKE '%BIGINT'
            OR json_type(itinerary, '$.legs') <> 'ARRAY') AS bad_itinerary,
        bool_or(leg IS NOT NULL AND (json_type(leg, '$.mode') IS DISTINCT FROM 'VARCHAR'
            OR (leg ->> 'mode') NOT IN ('WALK', 'BICYCLE', 'CAR') AND json_type(leg, '$.startTime') NOT LIKE '%BIGINT')
        ) AS bad_leg
    FROM answered_legs
    GROUP BY plan_id
), reasons AS (
    SELECT DISTINCT r.plan_id,
        CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unparseable'
            WHEN json_exists(body, '$.errors') THEN 'errors_key'
            WHEN json_type(body, '$.data') <> 'OBJECT' THEN 'bad_data'
            WHEN f.plan_id IS NULL THEN 'no_itineraries'
            WHEN bad_itinerary THEN 'bad_itinerary'
            WHEN bad_leg THEN 'bad_leg'
            ELSE 'ok' END AS reason
    FROM (SELECT plan_id, CASE WHEN json_valid(body) THEN body END AS body FROM plan_responses) r
    LEFT JOIN faults f ON f.plan_id = r.plan_id
)
SELECT plan_id,
    CASE reason WHEN 'ok' THEN 'OK' WHEN 'no_itineraries' THEN 'NO_ROUTE' ELSE 'ERROR' END AS transit_status,
    reason
FROM reasons
