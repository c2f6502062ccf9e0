-- uses: archived_itineraries
SELECT url, dest_code, run_ts,
    first(itin_pos ORDER BY transfers, duration_sec, itin_pos) AS min_transfers_pos,
    first(duration_sec ORDER BY transfers, duration_sec) AS min_transfers_sec,
    min(transfers) AS min_transfers_count,
    first(itin_pos ORDER BY duration_sec, transfers, itin_pos) AS shortest_pos,
    min(duration_sec) AS shortest_sec,
    first(transfers ORDER BY duration_sec, transfers) AS shortest_transfers,
    min_transfers_sec - shortest_sec AS saved_sec,
    shortest_transfers - min_transfers_count AS extra_transfers
FROM archived_itineraries
GROUP BY url, dest_code, run_ts
