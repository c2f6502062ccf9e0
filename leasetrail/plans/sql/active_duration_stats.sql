-- uses: counted_sightings, listing_spells
SELECT neighbourhood, count(days) AS lost_spells, count(*) - count(days) AS open_spells, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (SELECT url, first_seen AS run_ts, lost_date::DATE - first_seen::DATE AS days FROM listing_spells)
JOIN counted_sightings USING (url, run_ts)
GROUP BY neighbourhood
