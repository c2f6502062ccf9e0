-- uses: answered_legs, plan_status
SELECT plan_id, url, dest_code, run_ts, itin_pos::INT AS itin_pos, leg_pos::INT AS leg_pos,
    TRY_CAST(itinerary ->> 'duration' AS BIGINT) AS duration_sec,
    leg ->> 'mode' AS leg_mode,
    CASE WHEN json_type(leg, '$.startTime') LIKE '%BIGINT' THEN TRY_CAST(leg ->> 'startTime' AS BIGINT) END AS start_ms,
    CASE WHEN json_type(leg, '$.endTime') LIKE '%BIGINT' THEN TRY_CAST(leg ->> 'endTime' AS BIGINT) END AS end_ms,
    leg ->> '$.route.shortName' AS short_name,
    leg ->> '$.route.longName' AS long_name
FROM answered_legs
JOIN plan_status USING (plan_id)
JOIN (SELECT DISTINCT plan_id, url, dest_code, run_ts FROM plan_responses) USING (plan_id)
WHERE transit_status = 'OK' AND leg IS NOT NULL
