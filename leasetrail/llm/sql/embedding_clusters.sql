-- Ten rounds of Lloyd's algorithm on integer vectors, measuring every centroid, and the assignment that follows.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
rounds(round_no, centroids) AS (
    SELECT 0, list(point ORDER BY sha256('3:' || vec_id))[1:8] FROM points
    UNION ALL
    SELECT round_no + 1, list(centroid ORDER BY place)
    FROM (
        WITH members AS (
            SELECT list_position(distances, list_min(distances)) AS place, point
            FROM (
                SELECT point, list_transform(centroids, lambda c: list_sum(
                    list_transform(point, lambda x, i: (x - c[i]) * (x - c[i])))) AS distances
                FROM points, rounds
            )
        ),
        means AS (
            SELECT place, axis, (sum(x) - (sum(x) % count(*) + count(*)) % count(*)) // count(*) AS mean
            FROM (SELECT place, unnest(point) AS x, generate_subscripts(point, 1) AS axis FROM members)
            GROUP BY place, axis
        )
        SELECT round_no, place, coalesce(moved, centroid) AS centroid
        FROM (SELECT round_no, unnest(centroids) AS centroid, generate_subscripts(centroids, 1) AS place FROM rounds)
        LEFT JOIN (SELECT place, list(mean::BIGINT ORDER BY axis) AS moved FROM means GROUP BY place) USING (place)
    )
    WHERE round_no < 10
    GROUP BY round_no
),
assigned AS (
    SELECT vec_id, centroids, list_transform(centroids, lambda c: list_sum(
        list_transform(point, lambda x, i: (x - c[i]) * (x - c[i])))) AS distances
    FROM points, rounds
    WHERE round_no = 10
),
nearest AS (SELECT *, list_min(distances)::BIGINT AS distance, list_position(distances, distance) AS place FROM assigned)
SELECT vec_id, place - 1 AS cluster, distance, (sum(distance) OVER (PARTITION BY place))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroids[place], ',')) AS centroid_sha256
FROM nearest
