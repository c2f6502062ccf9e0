-- uses: archived_itineraries
WITH kept AS (
    SELECT * FROM archived_itineraries
    QUALIFY row_number() OVER (PARTITION BY url, dest_code, run_ts ORDER BY itin_pos) <= 10
)
SELECT url, dest_code, run_ts, itin_pos, duration_sec, transfers,
    (row_number() OVER (plan ORDER BY transfers, duration_sec, itin_pos))::INT AS min_transfers_rank,
    (row_number() OVER (plan ORDER BY duration_sec, transfers, itin_pos))::INT AS shortest_rank,
    NOT EXISTS (
        FROM kept o
        WHERE o.url = k.url AND o.dest_code = k.dest_code AND o.run_ts = k.run_ts
            AND o.duration_sec <= k.duration_sec AND o.transfers <= k.transfers
            AND (o.duration_sec < k.duration_sec OR o.transfers < k.transfers)
    ) AS is_efficient
FROM kept k
WINDOW plan AS (PARTITION BY url, dest_code, run_ts)
