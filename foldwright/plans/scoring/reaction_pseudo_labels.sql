WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'reaction'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cells AS (
    SELECT item_id, target_name, count(*) FILTER (isfinite(truth)) OVER (PARTITION BY item_id) < 3 AS is_pseudo,
        if(is_pseudo, if(isfinite(pred), least(greatest(pred, 0), 1), NULL), truth) AS v
    FROM latest
    WHERE model_name = 'physics' AND target_name IN ('sm', 'product_2', 'product_3')
)
SELECT item_id, max(v) FILTER (target_name = 'sm') AS sm, max(v) FILTER (target_name = 'product_2') AS product_2,
    max(v) FILTER (target_name = 'product_3') AS product_3, is_pseudo,
    if(is_pseudo, avg(1 - 4 * v * (1 - v)), NULL) AS confidence
FROM cells
GROUP BY item_id, is_pseudo
HAVING count(v) = 3 AND (NOT is_pseudo OR confidence > 0.8)
