SELECT url, EXISTS (FROM lost_listings l WHERE l.url = s.url) AS was_lost
FROM (SELECT url FROM sightings WHERE url IS NOT NULL EXCEPT SELECT url FROM live_listings) s
