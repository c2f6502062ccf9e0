-- uses: departure_gaps
SELECT url, dest_code, run_ts, route, count(*) AS departure_count,
    round_even(avg(gap_sec) / 60, 0)::BIGINT AS headway_min,
    coalesce('~' || headway_min || 'm', 'Single Trip') AS frequency
FROM departure_gaps
GROUP BY url, dest_code, run_ts, route
