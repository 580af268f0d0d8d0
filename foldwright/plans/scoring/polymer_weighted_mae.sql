WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'polymer'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
targets AS (
    SELECT model_name, target_name, count(y) AS n_labels, avg(abs(pred - y)) AS mae, max(y) - min(y) AS truth_range,
        if(truth_range > 0, 1 / (truth_range * sqrt(n_labels)), 0) AS raw
    FROM (SELECT *, if(isfinite(truth) AND isfinite(pred), truth, NULL) AS y FROM latest)
    GROUP BY 1, 2
),
weighted AS (
    SELECT * EXCLUDE (raw), coalesce(raw * count(*) OVER w / nullif(sum(raw) OVER w, 0), 0) AS weight
    FROM targets
    WINDOW w AS (PARTITION BY model_name)
)
SELECT *, sum(weight * coalesce(mae, 0)) OVER (PARTITION BY model_name) AS model_wmae FROM weighted
