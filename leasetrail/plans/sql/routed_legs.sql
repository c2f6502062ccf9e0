-- Each archived leg once; route is null for legs that use no public transport.
SELECT DISTINCT *,
    CASE WHEN leg_mode NOT IN ('WALK', 'BICYCLE', 'CAR')
        THEN coalesce(nullif(short_name, ''), nullif(long_name, ''), leg_mode) END AS route,
    floor(coalesce(start_ms, 0) / 1000)::BIGINT AS departure_sec
FROM trip_legs
