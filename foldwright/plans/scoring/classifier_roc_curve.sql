WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'diabetes'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
)
SELECT DISTINCT model_name, pred AS threshold,
    count(*) FILTER (truth = 1) OVER (w ORDER BY pred DESC) AS tp,
    count(*) FILTER (truth = 0) OVER (w ORDER BY pred DESC) AS fp,
    tp / nullif(count(*) FILTER (truth = 1) OVER w, 0) AS tpr, fp / nullif(count(*) FILTER (truth = 0) OVER w, 0) AS fpr
FROM latest
WHERE truth IN (0, 1) AND isfinite(pred)
WINDOW w AS (PARTITION BY model_name)
