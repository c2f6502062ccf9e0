-- uses: sheet_rows
WITH checks AS (
    SELECT sheet, row_no, url,
        url IS NULL AS null_url,
        EXISTS (FROM sheet_rows o WHERE o.url = s.url AND o.sheet = s.sheet AND o.row_no > s.row_no) AS duplicate_url,
        EXISTS (FROM sheet_rows o WHERE o.url = s.url AND o.sheet <> s.sheet) AS in_both,
        first_seen IS NULL AS no_first_seen,
        coalesce(address, '') IN ('', 'N/A') AS no_address,
        sheet = 'lost' AND (lost_date IS NULL OR lost_date < first_seen) AS bad_lost_date
    FROM sheet_rows s
)
SELECT sheet, row_no, url, issue
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (sheet, row_no, url)) INTO NAME issue VALUE applies)
WHERE applies
