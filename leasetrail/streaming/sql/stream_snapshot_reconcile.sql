-- uses: lifecycle_rebuild
SELECT url, state, first_seen, lost_date FROM lifecycle_rebuild
