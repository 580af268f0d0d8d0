WITH observed AS (
    SELECT DISTINCT game_id, play_id, player_id, frame_id, player_side,
        if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y,
        if(isfinite(ball_land_x), ball_land_x, 0) AS ball_x, if(isfinite(ball_land_y), ball_land_y, 0) AS ball_y
    FROM tracking_frames
    WHERE phase = 'input'
),
teams AS (
    SELECT game_id, play_id, frame_id, player_side, avg(x) AS centroid_x, avg(y) AS centroid_y,
        stddev_samp(x) AS std_x, stddev_samp(y) AS std_y, max(x) - min(x) AS range_x, max(y) - min(y) AS range_y
    FROM observed
    GROUP BY ALL
)
SELECT game_id, play_id, player_id, frame_id, centroid_x, centroid_y,
    coalesce(std_x, 0) AS spread_x, coalesce(std_y, 0) AS spread_y, spread_x * spread_y AS compactness,
    coalesce(range_x, 0) AS team_length, coalesce(range_y, 0) AS team_width,
    x - centroid_x AS rel_x, y - centroid_y AS rel_y, sqrt(rel_x * rel_x + rel_y * rel_y) AS centroid_dist,
    sin(atan2(ball_y - centroid_y, ball_x - centroid_x)) AS bearing_sin,
    cos(atan2(ball_y - centroid_y, ball_x - centroid_x)) AS bearing_cos
FROM observed
LEFT JOIN teams USING (game_id, play_id, frame_id, player_side)
