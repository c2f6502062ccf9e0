WITH RECURSIVE
vectors AS MATERIALIZED (
  SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
  SELECT a.vec_id AS one, b.vec_id AS other FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
  WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END),
reached(vec_id, member) AS (
  SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links ON one = member)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(member) AS component_id,
  vec_id = min(member) AS kept
FROM reached GROUP BY vec_id
