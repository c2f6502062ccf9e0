-- The last sighting of each url in each finished run, numbered by spell.
-- uses: finished_runs, price_rents
WITH counted AS (
    SELECT *
    FROM sightings JOIN finished_runs USING (run_ts) LEFT JOIN price_rents USING (price)
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, run_ts ORDER BY sighting_id DESC) = 1
), marked AS (
    SELECT *, lag(run_no) OVER (PARTITION BY url ORDER BY run_no) IS DISTINCT FROM run_no - 1 AS starts FROM counted
)
SELECT *, (sum(starts::INT) OVER (PARTITION BY url ORDER BY run_no))::INT AS spell_no FROM marked
