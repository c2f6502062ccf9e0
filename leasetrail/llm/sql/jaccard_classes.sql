WITH RECURSIVE
lowered AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
sets AS (
  SELECT doc_id, list_distinct(list_transform(
    range(1, CASE WHEN len(words) = 0 THEN 1 ELSE greatest(len(words) - 1, 2) END),
    lambda first: concat_ws(' ', words[first], words[first + 1], words[first + 2]))) AS shingles
  FROM worded),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
  SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, member) AS (
  SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, len(shingles) AS n_shingles, min(member) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
