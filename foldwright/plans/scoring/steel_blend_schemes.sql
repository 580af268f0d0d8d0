WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'steel'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cases AS (
    SELECT item_id, target_name, model_name, pred, max(truth) FILTER (model_name = 'boost') OVER w AS y
    FROM latest
    WHERE model_name IN ('boost', 'extra', 'forest', 'linear', 'net') AND isfinite(pred)
    WINDOW w AS (PARTITION BY item_id, target_name)
    QUALIFY count(*) OVER w = 5 AND isfinite(y)
),
models AS (
    SELECT model_name, sqrt(avg((pred - y) ** 2)) AS model_rmse, greatest(model_rmse, 1e-12) AS r,
        0.7 * r + 0.3 * avg(abs(pred - y)) AS mixed, row_number() OVER (ORDER BY model_rmse, model_name) AS place
    FROM cases
    GROUP BY 1
),
raw AS (
    SELECT model_name, model_rmse,
        unnest(['inverse', 'inverse_square', 'softmax', 'rank', 'top3', 'combined']) AS scheme,
        unnest([
            1 / r, 1 / r ** 2, exp((best_r - r) / 10), 1 / place, if(place <= 3, 1 / r ** 2, 0),
            exp(5 * (best_mixed - mixed))
        ]) AS w
    FROM models, (SELECT min(r) AS best_r, min(mixed) AS best_mixed FROM models)
),
weights AS (SELECT scheme, model_name, model_rmse, w / sum(w) OVER (PARTITION BY scheme) AS weight FROM raw),
errors AS (
    SELECT scheme, sum(weight * pred) - y AS e
    FROM cases
    JOIN weights USING (model_name)
    GROUP BY scheme, item_id, target_name, y
),
blends AS (
    SELECT scheme, sqrt(avg(e * e)) AS blend_rmse, row_number() OVER (ORDER BY blend_rmse, scheme) = 1 AS is_best
    FROM errors
    GROUP BY 1
)
SELECT * FROM weights JOIN blends USING (scheme)
