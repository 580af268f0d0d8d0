WITH observed AS (
    SELECT DISTINCT game_id, play_id, player_id, frame_id, if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y,
        if(isfinite(s), s, NULL) AS s, if(isfinite(a), a, NULL) AS a
    FROM tracking_frames
    WHERE phase = 'input'
)
SELECT game_id, play_id, player_id, frame_id,
    lag(x, 1) OVER w AS x_lag1, lag(x, 2) OVER w AS x_lag2, lag(x, 3) OVER w AS x_lag3, lag(x, 5) OVER w AS x_lag5,
    avg(x) OVER w3 AS x_mean3, avg(x) OVER w5 AS x_mean5, avg(x) OVER w7 AS x_mean7,
    stddev_samp(x) OVER w3 AS x_std3, stddev_samp(x) OVER w5 AS x_std5, stddev_samp(x) OVER w7 AS x_std7,
    lag(y, 1) OVER w AS y_lag1, lag(y, 2) OVER w AS y_lag2, lag(y, 3) OVER w AS y_lag3, lag(y, 5) OVER w AS y_lag5,
    avg(y) OVER w3 AS y_mean3, avg(y) OVER w5 AS y_mean5, avg(y) OVER w7 AS y_mean7,
    stddev_samp(y) OVER w3 AS y_std3, stddev_samp(y) OVER w5 AS y_std5, stddev_samp(y) OVER w7 AS y_std7,
    lag(s, 1) OVER w AS s_lag1, lag(s, 2) OVER w AS s_lag2, lag(s, 3) OVER w AS s_lag3, lag(s, 5) OVER w AS s_lag5,
    avg(s) OVER w3 AS s_mean3, avg(s) OVER w5 AS s_mean5, avg(s) OVER w7 AS s_mean7,
    stddev_samp(s) OVER w3 AS s_std3, stddev_samp(s) OVER w5 AS s_std5, stddev_samp(s) OVER w7 AS s_std7,
    s - s_lag1 AS s_delta, s - 2 * s_lag1 + s_lag2 AS s_delta2, abs(a) - abs(lag(a) OVER w) AS jerk
FROM observed
WINDOW w AS (PARTITION BY game_id, play_id, player_id ORDER BY frame_id),
    w3 AS (w ROWS 2 PRECEDING), w5 AS (w ROWS 4 PRECEDING), w7 AS (w ROWS 6 PRECEDING)
