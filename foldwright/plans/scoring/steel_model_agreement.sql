WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'steel'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cases AS (
    SELECT * FROM latest
    WHERE model_name IN ('boost', 'extra', 'forest', 'linear', 'net') AND isfinite(pred)
    QUALIFY count(*) OVER (PARTITION BY item_id, target_name) = 5
)
SELECT a.model_name AS feature_a, b.model_name AS feature_b, count(*) AS n_pairs,
    nullif(corr(a.pred, b.pred), 'NaN') AS correlation
FROM cases a
JOIN cases b USING (item_id, target_name)
GROUP BY 1, 2
