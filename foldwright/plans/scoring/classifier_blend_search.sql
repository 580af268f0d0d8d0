WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'diabetes'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
mixes AS (SELECT unnest(range(0, 101, 5))::INT AS net_pct),
scores AS (
    SELECT net_pct, b.truth, round((net_pct * n.pred + (100 - net_pct) * b.pred) / 100, 9) AS score
    FROM latest n
    JOIN latest b USING (item_id, target_name), mixes
    WHERE n.model_name = 'net' AND b.model_name = 'boost' AND isfinite(n.pred) AND isfinite(b.pred)
        AND b.truth IN (0, 1)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY net_pct ORDER BY score) + (count(*) OVER (PARTITION BY net_pct, score) - 1) / 2
            AS mid_rank
    FROM scores
),
areas AS (
    SELECT net_pct, count(truth) AS n_cases,
        (avg(mid_rank) FILTER (truth = 1) - (sum(truth) + 1) / 2) / nullif(sum(1 - truth), 0) AS auc
    FROM mixes
    LEFT JOIN ranked USING (net_pct)
    GROUP BY 1
)
SELECT *, auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, net_pct) = 1 AS is_best FROM areas
