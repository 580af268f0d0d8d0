WITH observed AS (SELECT DISTINCT * FROM tracking_frames WHERE phase = 'input'),
parts AS (
    SELECT game_id, play_id, player_id, frame_id,
        if(
            regexp_full_match(player_height, '(\d+\.?\d*|\.\d+)-(\d+\.?\d*|\.\d+)'),
            12 * split_part(player_height, '-', 1)::DOUBLE + split_part(player_height, '-', 2)::DOUBLE,
            72
        ) AS height,
        if(regexp_full_match(player_weight, '[+-]?(\d+\.?\d*|\.\d+)'), player_weight::DOUBLE, 200) AS weight,
        if(isfinite(s), s, 0) AS speed, if(isfinite(a), a, 0) AS push,
        radians(if(isfinite(dir), dir, 0)) AS heading, radians(if(isfinite(o), o, 0)) AS facing,
        if(isfinite(ball_land_x), ball_land_x, 0) - if(isfinite(x), x, 0) AS dx,
        if(isfinite(ball_land_y), ball_land_y, 0) - if(isfinite(y), y, 0) AS dy,
        sqrt(dx * dx + dy * dy) AS d, dx / (d + 1e-6) AS ux, dy / (d + 1e-6) AS uy,
        abs(if(isfinite(dir), dir, NULL) - if(isfinite(o), o, NULL)) AS gap
    FROM observed
)
SELECT game_id, play_id, player_id, frame_id, 703 * weight / (height * height + 1e-6) AS bmi,
    speed * sin(heading) AS vx, speed * cos(heading) AS vy, push * sin(heading) AS ax, push * cos(heading) AS ay,
    d AS ball_dist, atan2(dy, dx) AS ball_angle,
    vx * ux + vy * uy AS v_parallel, vy * ux - vx * uy AS v_perp,
    ax * ux + ay * uy AS a_parallel, ay * ux - ax * uy AS a_perp,
    sin(heading) * ux + cos(heading) * uy AS heading_align, sin(facing) * ux + cos(facing) * uy AS orient_align,
    weight * abs(speed) AS momentum, weight * speed * speed / 2 AS energy, least(gap, 360 - gap) AS angle_gap
FROM parts
