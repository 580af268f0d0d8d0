WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'diabetes'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
ranked AS (
    SELECT model_name, truth = 1 AS actual, pred > 0.5 AS called,
        rank() OVER (PARTITION BY model_name ORDER BY pred) + (count(*) OVER (PARTITION BY model_name, pred) - 1) / 2
            AS mid_rank
    FROM latest
    WHERE truth IN (0, 1) AND isfinite(pred)
)
SELECT model_name, count(*) FILTER (actual AND called) AS tp, count(*) FILTER (NOT actual AND called) AS fp,
    count(*) FILTER (actual AND NOT called) AS fn, count(*) FILTER (NOT actual AND NOT called) AS tn,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
    tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    (avg(mid_rank) FILTER (actual) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc
FROM ranked
GROUP BY 1
