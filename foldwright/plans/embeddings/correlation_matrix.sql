WITH cells AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INTEGER AS feature, unnest(embedding)::DOUBLE AS entry
    FROM embeddings
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_pairs,
        CASE WHEN max(a.entry) > min(a.entry) AND max(b.entry) > min(b.entry) THEN corr(a.entry, b.entry) END
            AS correlation
    FROM cells AS a JOIN cells AS b USING (vec_id)
    WHERE isfinite(a.entry) AND isfinite(b.entry)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM (SELECT DISTINCT feature AS feature_a FROM cells)
CROSS JOIN (SELECT DISTINCT feature AS feature_b FROM cells)
LEFT JOIN measured USING (feature_a, feature_b)
