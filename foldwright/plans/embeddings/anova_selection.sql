WITH cells AS (
    SELECT label, unnest(range(len(embedding)))::INT AS feature_no, unnest(embedding)::DOUBLE AS v
    FROM embeddings
    WHERE label IS NOT NULL
),
centred AS (
    SELECT *, avg(v) OVER class AS class_mean, max(v) OVER class > min(v) OVER class AS varies,
        avg(v) OVER (PARTITION BY feature_no) AS mean
    FROM cells
    WHERE isfinite(v)
    WINDOW class AS (PARTITION BY feature_no, label)
),
scores AS (
    SELECT feature_no, count(*) AS n_values, count(DISTINCT label)::INT AS n_classes,
        if(
            n_classes >= 2 AND bool_or(varies),
            (sum((class_mean - mean) ** 2) / (n_classes - 1)) / (sum((v - class_mean) ** 2) / (n_values - n_classes)),
            NULL
        ) AS f_score
    FROM centred
    GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature_no)::INT AS feature_rank,
    feature_rank <= 60 AND f_score IS NOT NULL AS is_selected
FROM scores
