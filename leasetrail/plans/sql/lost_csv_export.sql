-- uses: current_lost
SELECT nullif(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT * EXCLUDE (row_no)
        REPLACE (date_trunc('second', first_seen) AS first_seen, date_trunc('second', lost_date) AS lost_date)
    FROM current_lost
)
