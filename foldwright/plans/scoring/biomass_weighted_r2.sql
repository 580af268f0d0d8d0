WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'biomass'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
weights(target_name, w) AS (VALUES ('green', 1e-1), ('dead', 1e-1), ('clover', 1e-1), ('gdm', 2e-1), ('total', 5e-1)),
cases AS (
    SELECT *, sum(w * truth) OVER model / sum(w) OVER model AS center
    FROM latest
    JOIN weights USING (target_name)
    WHERE isfinite(truth) AND isfinite(pred)
    WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, count(*) AS n_rows, max(center) AS weighted_mean, sum(w * (truth - pred) ** 2) AS ss_res,
    sum(w * (truth - center) ** 2) AS ss_tot, if(max(truth) > min(truth), 1 - ss_res / ss_tot, NULL) AS weighted_r2
FROM cases
GROUP BY 1
