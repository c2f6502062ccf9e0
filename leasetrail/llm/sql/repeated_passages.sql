-- Per document its words, how many of them lie in a run of 35 that starts at two places, and a digest of the others.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered AS MATERIALIZED (SELECT * FROM texts),
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT row_no, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS is_removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM numbered LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
