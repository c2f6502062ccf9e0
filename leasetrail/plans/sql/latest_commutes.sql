-- The shortest trip of each url's latest plan to each destination.
SELECT url, dest_code, duration_sec AS commute_sec
FROM trip_legs
QUALIFY row_number() OVER (PARTITION BY url, dest_code ORDER BY run_ts DESC, duration_sec) = 1
