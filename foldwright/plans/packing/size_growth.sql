WITH latest AS (
    SELECT * FROM model_outputs
    WHERE task = 'packing'
    QUALIFY row_number() OVER (PARTITION BY task, item_id, target_name, model_name ORDER BY output_id DESC) = 1
),
pieces AS (
    SELECT item_id, model_name, target_name,
        try_cast(regexp_extract(placement.x, '^s?([+-]?(\d+\.?\d*|\.\d+))$', 1) AS DOUBLE) AS x,
        try_cast(regexp_extract(placement.y, '^s?([+-]?(\d+\.?\d*|\.\d+))$', 1) AS DOUBLE) AS y,
        radians(try_cast(regexp_extract(placement.deg, '^s?([+-]?(\d+\.?\d*|\.\d+))$', 1) AS DOUBLE)) AS turn,
        x + y + turn IS NOT NULL AS is_good,
        [x - 0.8 * sin(turn), x - 0.3 * cos(turn), x + 0.3 * cos(turn)] AS xs,
        [y + 0.8 * cos(turn), y - 0.3 * sin(turn), y + 0.3 * sin(turn)] AS ys
    FROM latest
),
boxes AS (
    SELECT item_id, model_name, count(*) AS n_pieces,
        greatest(max(list_max(xs)) - min(list_min(xs)), max(list_max(ys)) - min(list_min(ys))) AS size
    FROM pieces
    WHERE is_good
    GROUP BY 1, 2
)
SELECT model_name, n_pieces, count(*) AS n_layouts, min(size) AS side,
    100 * side / lag(side) OVER (PARTITION BY model_name ORDER BY n_pieces) - 100 AS growth_pct
FROM boxes
GROUP BY 1, 2
