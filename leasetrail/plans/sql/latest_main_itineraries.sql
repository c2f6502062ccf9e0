-- uses: archived_itineraries
SELECT * FROM archived_itineraries WHERE dest_code = 'main' QUALIFY run_ts = max(run_ts) OVER (PARTITION BY url)
