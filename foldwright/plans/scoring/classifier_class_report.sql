WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'diabetes'
    QUALIFY row_number() OVER (PARTITION BY item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cases AS (SELECT model_name, truth, (pred > 0.5)::INT AS called FROM latest WHERE truth IN (0, 1) AND isfinite(pred)),
classes AS (
    SELECT model_name, class_name, count(*) FILTER (truth = class) AS support,
        coalesce(avg((truth = class)::INT) FILTER (called = class), 0) AS precision_score,
        coalesce(avg((called = class)::INT) FILTER (truth = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM cases, (VALUES (0, 'negative'), (1, 'positive')) AS names(class, class_name)
    GROUP BY 1, 2
),
lines AS (
    SELECT * FROM classes
    UNION ALL
    SELECT model_name, 'macro', sum(support), avg(precision_score), avg(recall_score), avg(f1_score)
    FROM classes GROUP BY 1
    UNION ALL
    SELECT model_name, 'weighted', sum(support), weighted_avg(precision_score, support),
        weighted_avg(recall_score, support), weighted_avg(f1_score, support)
    FROM classes GROUP BY 1
),
accuracies AS (SELECT model_name, count(*) FILTER (truth = called) / count(*) AS accuracy FROM cases GROUP BY 1),
ranks AS (
    SELECT *, rank() OVER (ORDER BY accuracy DESC) + (count(*) OVER (PARTITION BY accuracy) - 1) / 2 AS accuracy_rank
    FROM accuracies
)
SELECT * REPLACE (support::BIGINT AS support) FROM lines JOIN ranks USING (model_name)
