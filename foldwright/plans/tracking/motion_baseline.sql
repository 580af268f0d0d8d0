WITH last_seen AS (
    SELECT game_id, play_id, player_id, frame_id AS seen, if(isfinite(x), x, NULL) AS x0,
        if(isfinite(y), y, NULL) AS y0,
        if(isfinite(s), s, 0) AS speed, if(isfinite(a), a, 0) AS push, radians(if(isfinite(dir), dir, 0)) AS heading
    FROM tracking_frames
    WHERE phase = 'input'
    QUALIFY row_number() OVER (PARTITION BY game_id, play_id, player_id ORDER BY frame_id DESC) = 1
),
future AS (
    SELECT DISTINCT *, if(frame_id < seen, 0, frame_id - seen) AS delta_frames,
        speed * delta_frames / 10 + push * (delta_frames / 10) ** 2 / 2 AS travel
    FROM tracking_frames
    LEFT JOIN last_seen USING (game_id, play_id, player_id)
    WHERE phase = 'output'
)
SELECT game_id, play_id, player_id, frame_id, delta_frames,
    if(x0 IS NULL, NULL, least(greatest(x0 + travel * sin(heading), 0), 120)) AS base_x,
    if(y0 IS NULL, NULL, least(greatest(y0 + travel * cos(heading), 0), 53.3)) AS base_y,
    if(isfinite(x), x, NULL) - base_x AS residual_x, if(isfinite(y), y, NULL) - base_y AS residual_y,
    if(seen IS NULL, NULL, 1 + 3e-1 * least(greatest(delta_frames, 1), 5)) AS row_weight
FROM future
