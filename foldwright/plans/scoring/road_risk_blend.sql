WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'road'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cases AS (
    SELECT item_id, target_name, model_name, pred,
        max(truth) FILTER (model_name = 'boost' AND isfinite(truth)) OVER w AS y
    FROM latest
    WHERE model_name IN ('boost', 'forest', 'linear') AND isfinite(pred)
    WINDOW w AS (PARTITION BY item_id, target_name)
    QUALIFY count(*) OVER w = 3
),
weights AS (
    SELECT model_name,
        exp(-5 * (0.7 * sqrt(avg((pred - y) ** 2)) + 0.3 * avg(abs(pred - y)))) AS w FROM cases GROUP BY 1
)
SELECT item_id, target_name, y AS truth, least(greatest(sum(w * pred) / sum(w), 0), 1) AS blended_risk
FROM cases
JOIN weights USING (model_name)
GROUP BY 1, 2, 3
