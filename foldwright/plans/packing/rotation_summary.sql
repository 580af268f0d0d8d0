WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'packing'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
angles AS (
    SELECT item_id, model_name,
        try_cast(regexp_extract(placement.deg, '^s?([+-]?(\d+\.?\d*|\.\d+))$', 1) AS DOUBLE) AS deg
    FROM latest
)
SELECT item_id, model_name, avg(deg) AS mean_deg, stddev_samp(deg) AS std_deg, min(deg) AS min_deg,
    max(deg) AS max_deg, count(DISTINCT deg) AS distinct_deg
FROM angles
GROUP BY 1, 2
