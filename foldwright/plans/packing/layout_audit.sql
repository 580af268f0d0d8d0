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
    SELECT item_id, model_name, count(*) FILTER (is_good) AS n_pieces, count(*) FILTER (NOT is_good) AS n_bad,
        max(list_max(xs)) FILTER (is_good) - min(list_min(xs)) FILTER (is_good) AS width,
        max(list_max(ys)) FILTER (is_good) - min(list_min(ys)) FILTER (is_good) AS height,
        greatest(width, height) AS side, side * side / n_pieces AS area_per_piece
    FROM pieces
    GROUP BY 1, 2
)
SELECT *, 100 - 100 * side / max(side) FILTER (model_name = 'grid') OVER (PARTITION BY item_id) AS gain_pct FROM boxes
