WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task IN ('road', 'diabetes', 'reaction')
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
expected AS (SELECT task, item_id, target_name, true AS is_expected FROM latest WHERE model_name = 'boost'),
bad_sums AS (
    SELECT task, model_name, item_id
    FROM latest
    WHERE task = 'reaction' AND target_name IN ('sm', 'product_2', 'product_3') AND isfinite(pred)
    GROUP BY ALL
    HAVING count(*) = 3 AND abs(sum(pred) - 1) > 1e-6
),
sizes AS (SELECT task, model_name, count(*) AS n_rows FROM model_outputs GROUP BY ALL),
faults AS (
    SELECT task, model_name, n_rows, n_rows - count(*) AS n_duplicate,
        (SELECT count(*) FROM expected e WHERE e.task = latest.task) - count(is_expected) AS n_missing,
        count(*) - count(is_expected) AS n_extra, count(*) - count(*) FILTER (isfinite(pred)) AS n_not_finite,
        count(*) FILTER (isfinite(pred) AND pred NOT BETWEEN 0 AND 1) AS n_out_of_range,
        (SELECT count(*) FROM bad_sums b WHERE b.task = latest.task AND b.model_name = latest.model_name) AS n_bad_sum
    FROM latest
    JOIN sizes USING (task, model_name)
    LEFT JOIN expected USING (task, item_id, target_name)
    GROUP BY 1, 2, 3
)
SELECT *, n_duplicate + n_missing + n_extra + n_not_finite + n_out_of_range + n_bad_sum = 0 AS is_valid FROM faults
