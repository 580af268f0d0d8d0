WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'reaction'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
cases AS (
    SELECT item_id, target_name, max(truth) FILTER (model_name = 'boost') AS y,
        max(pred) FILTER (model_name = 'boost') AS boost, max(pred) FILTER (model_name = 'forest') AS forest,
        max(pred) FILTER (model_name = 'physics') AS physics
    FROM latest
    WHERE target_name IN ('sm', 'product_2', 'product_3')
    GROUP BY 1, 2
    HAVING isfinite(y) AND isfinite(boost) AND isfinite(forest) AND isfinite(physics)
    QUALIFY count(*) OVER (PARTITION BY item_id) = 3
),
steps AS (SELECT unnest(range(0, 101, 5))::INT AS pct),
mixed AS (
    SELECT a.pct AS boost_pct, b.pct AS forest_pct, 100 - a.pct - b.pct AS physics_pct, item_id, y,
        least(greatest((boost_pct * boost + forest_pct * forest + physics_pct * physics) / 100, 0), 1) AS v
    FROM cases, steps a, steps b
    WHERE a.pct + b.pct <= 100
),
scores AS (
    SELECT boost_pct, forest_pct, physics_pct, count(*) // 3 AS n_items,
        avg(abs(if(total = 0, 1 / 3, v / total) - y)) AS mae
    FROM (SELECT *, sum(v) OVER (PARTITION BY boost_pct, forest_pct, item_id) AS total FROM mixed)
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (ORDER BY mae > (SELECT min(mae) FROM scores) + 1e-9, boost_pct, forest_pct) = 1 AS is_best
FROM scores
