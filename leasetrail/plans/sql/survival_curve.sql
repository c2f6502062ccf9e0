-- uses: listing_spells
WITH lifetimes AS (
    SELECT bedrooms, (coalesce(lost_date, last_seen)::DATE - first_seen::DATE)::INT AS days, lost_date
    FROM listing_spells LEFT JOIN listing_attrs USING (url)
), steps AS (
    SELECT bedrooms, days,
        (SELECT count(*) FROM lifetimes o
            WHERE o.bedrooms IS NOT DISTINCT FROM l.bedrooms AND o.days >= l.days) AS at_risk,
        count(lost_date) AS lost_count, count(*) - count(lost_date) AS censored_count
    FROM lifetimes l
    GROUP BY bedrooms, days
)
SELECT *, product(1 - lost_count / at_risk) OVER (PARTITION BY bedrooms ORDER BY days) AS survival FROM steps
