WITH observed AS (
    SELECT DISTINCT game_id, play_id, player_id, frame_id, coalesce(player_side, '') AS side, x, y,
        if(isfinite(s), s, 0) * sin(radians(if(isfinite(dir), dir, 0))) AS vx,
        if(isfinite(s), s, 0) * cos(radians(if(isfinite(dir), dir, 0))) AS vy
    FROM tracking_frames
    WHERE phase = 'input'
),
last_seen AS (SELECT * FROM observed QUALIFY frame_id = max(frame_id) OVER (PARTITION BY game_id, play_id, player_id)),
pairs AS (
    SELECT game_id, play_id, me.player_id, other.player_id AS other_id, me.side = other.side AS ally,
        other.x - me.x AS dx, other.y - me.y AS dy, other.vx - me.vx AS dvx, other.vy - me.vy AS dvy,
        sqrt(dx * dx + dy * dy) AS d
    FROM last_seen me
    JOIN observed other USING (game_id, play_id, frame_id)
    WHERE d > 1e-6 AND d <= 35
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, play_id, player_id ORDER BY d, other_id) AS k
    FROM pairs
    QUALIFY k <= 8
),
weighted AS (
    SELECT *, exp(-d / 8) / sum(exp(-d / 8)) OVER (PARTITION BY game_id, play_id, player_id) AS w FROM nearest
)
SELECT game_id, play_id, player_id,
    count(*) FILTER (ally)::INT AS ally_count, count(*) FILTER (NOT ally)::INT AS opp_count,
    sum(if(ally, w * dx, 0)) AS ally_dx, sum(if(ally, w * dy, 0)) AS ally_dy,
    sum(if(ally, w * dvx, 0)) AS ally_dvx, sum(if(ally, w * dvy, 0)) AS ally_dvy,
    min(if(ally, d, 35)) AS ally_min_dist, coalesce(avg(d) FILTER (ally), 35) AS ally_mean_dist,
    sum(if(NOT ally, w * dx, 0)) AS opp_dx, sum(if(NOT ally, w * dy, 0)) AS opp_dy,
    sum(if(NOT ally, w * dvx, 0)) AS opp_dvx, sum(if(NOT ally, w * dvy, 0)) AS opp_dvy,
    min(if(NOT ally, d, 35)) AS opp_min_dist, coalesce(avg(d) FILTER (NOT ally), 35) AS opp_mean_dist,
    min(if(k = 1, d, 35)) AS d1, min(if(k = 2, d, 35)) AS d2, min(if(k = 3, d, 35)) AS d3
FROM last_seen
LEFT JOIN weighted USING (game_id, play_id, player_id)
GROUP BY 1, 2, 3
