WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'reaction'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
offers AS (
    SELECT item_id, model_name, min(fold) AS fold, sum(if(target_name = 'sm', v, 0)) AS a,
        sum(if(target_name = 'product_2', v, 0)) AS b, sum(if(target_name = 'product_3', v, 0)) AS c
    FROM (SELECT *, if(isfinite(pred), least(greatest(pred, 0), 1), 0) AS v FROM latest)
    WHERE model_name IN ('boost', 'physics') AND target_name IN ('sm', 'product_2', 'product_3')
    GROUP BY 1, 2
    HAVING model_name = 'boost' OR count(*) FILTER (isfinite(pred)) = 3
),
patched AS (
    SELECT *, nullif(a + b + c, 0) AS total,
        CASE WHEN model_name = 'boost' THEN 'kept' WHEN count(*) OVER w = 2 THEN 'updated' ELSE 'inserted' END
            AS change_kind
    FROM offers
    WINDOW w AS (PARTITION BY item_id)
    QUALIFY model_name = max(model_name) OVER w
)
SELECT item_id, row_number() OVER (ORDER BY fold NULLS LAST, item_id) - 1 AS row_id, fold,
    coalesce(a / total, 1 / 3) AS sm, coalesce(b / total, 1 / 3) AS product_2, coalesce(c / total, 1 / 3) AS product_3,
    change_kind
FROM patched
