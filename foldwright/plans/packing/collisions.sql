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
axes AS (
    SELECT item_id, model_name, a.target_name AS piece_a, b.target_name AS piece_b,
        sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance,
        a.xs AS axs, a.ys AS ays, b.xs AS bxs, b.ys AS bys,
        unnest(flatten(list_transform(
            [a.turn, b.turn], lambda t: [t + pi() / 2, t + atan2(0.3, 0.8), t - atan2(0.3, 0.8)]
        ))) AS normal
    FROM pieces a
    JOIN pieces b USING (item_id, model_name)
    WHERE a.is_good AND b.is_good AND a.target_name < b.target_name
),
shadows AS (
    SELECT *, list_transform([1, 2, 3], lambda i: axs[i] * cos(normal) + ays[i] * sin(normal)) AS of_a,
        list_transform([1, 2, 3], lambda i: bxs[i] * cos(normal) + bys[i] * sin(normal)) AS of_b
    FROM axes
)
SELECT item_id, model_name, piece_a, piece_b, distance, distance < 0.5 AS is_close,
    min(least(list_max(of_a) - list_min(of_b), list_max(of_b) - list_min(of_a))) > 1e-9 AS is_overlap
FROM shadows
GROUP BY 1, 2, 3, 4, 5
HAVING is_close OR is_overlap
