WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task IN ('road', 'steel')
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cases AS (SELECT *, pred - truth AS e FROM latest WHERE fold IS NOT NULL AND isfinite(truth) AND isfinite(pred)),
folds AS (SELECT task, model_name, fold, sqrt(avg(e * e)) AS rmse FROM cases GROUP BY ALL),
over_folds AS (
    SELECT task, model_name, avg(rmse) AS fold_rmse_mean, stddev_pop(rmse) AS fold_rmse_std FROM folds GROUP BY ALL
),
pooled AS (
    SELECT task, model_name, count(*) AS n_rows, count(DISTINCT fold)::INT AS n_folds, sqrt(avg(e * e)) AS rmse,
        avg(abs(e)) AS mae, if(max(truth) > min(truth), 1 - avg(e * e) / var_pop(truth), NULL) AS r2
    FROM cases
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (w ORDER BY fold_rmse_mean, model_name)::INT AS model_rank,
    100 - 100 * fold_rmse_mean / nullif(max(fold_rmse_mean) FILTER (model_name = 'linear') OVER w, 0) AS gain_pct
FROM pooled
JOIN over_folds USING (task, model_name)
WINDOW w AS (PARTITION BY task)
