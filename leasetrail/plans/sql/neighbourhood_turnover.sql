-- uses: counted_sightings, listing_spells
SELECT neighbourhood, count(DISTINCT url) AS listing_count, count(*) - count(lost_date) AS live_count,
    count(lost_date) AS lost_spells, lost_spells / listing_count AS turnover,
    rank() OVER (ORDER BY turnover DESC) AS turnover_rank
FROM listing_spells
JOIN (SELECT url, last(neighbourhood ORDER BY run_ts) AS neighbourhood FROM counted_sightings GROUP BY url) USING (url)
GROUP BY neighbourhood
