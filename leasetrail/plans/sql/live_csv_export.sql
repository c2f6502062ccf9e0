-- uses: current_live
SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM (SELECT * EXCLUDE (row_no) REPLACE (strftime(first_seen, '%Y-%m-%d %H:%M:%S') AS first_seen) FROM current_live)
