WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'road'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cases AS (
    SELECT model_name, pred, truth,
        nullif(stddev_samp(pred) OVER w, 0) * pow(count(*) OVER w, -0.2) AS hp,
        nullif(stddev_samp(truth) OVER w, 0) * pow(count(*) OVER w, -0.2) AS ht
    FROM latest
    WHERE isfinite(truth) AND isfinite(pred)
    WINDOW w AS (PARTITION BY model_name)
)
SELECT model_name, grid_no, grid_no / 100 AS grid_value,
    avg(exp(-pow((grid_no / 100 - pred) / hp, 2) / 2) / (hp * sqrt(2 * pi()))) AS pred_density,
    avg(exp(-pow((grid_no / 100 - truth) / ht, 2) / 2) / (ht * sqrt(2 * pi()))) AS truth_density
FROM (SELECT *, unnest(range(101))::INT AS grid_no FROM cases)
GROUP BY 1, 2
