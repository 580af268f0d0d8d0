WITH deliveries AS (
    SELECT * FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC) = 1
),
bars AS (
    SELECT *, close_price AS p, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS i
    FROM deliveries
    WHERE isfinite(close_price) AND close_price > 0
),
moves AS (
    SELECT *, p / lag(p) OVER w - 1 AS r, abs(p / lag(p, 14) OVER w - 1) AS swing,
        if(
            isfinite(high_price) AND isfinite(low_price) AND high_price > 0 AND low_price > 0,
            abs(ln(high_price / low_price)) / sqrt(4 * ln(2)),
            NULL
        ) AS spread
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY i)
)
SELECT symbol, bar_time,
    if(i > 10, stddev_samp(r) OVER (w ROWS 9 PRECEDING), NULL) * sqrt(252) AS vol_10,
    if(i > 20, stddev_samp(r) OVER (w ROWS 19 PRECEDING), NULL) * sqrt(252) AS vol_20,
    if(i > 50, stddev_samp(r) OVER (w ROWS 49 PRECEDING), NULL) * sqrt(252) AS vol_50,
    vol_10 / nullif(vol_50, 0) AS vol_ratio,
    if(count(spread) OVER (w ROWS 19 PRECEDING) = 20, avg(spread) OVER (w ROWS 19 PRECEDING), NULL) AS parkinson,
    abs(p / lag(p, 20) OVER w - 1) AS trend_strength,
    if(i >= 28, 100 * avg(swing) OVER (w ROWS 13 PRECEDING), NULL) AS trend_index,
    (i >= 50 AND p - avg(p) OVER (w ROWS 49 PRECEDING) > 1e-9)::INT AS above_sma_50,
    (i >= 200 AND p - avg(p) OVER (w ROWS 199 PRECEDING) > 1e-9)::INT AS above_sma_200,
    if(i >= 252, 100 * (p / max(p) OVER (w ROWS 251 PRECEDING) - 1), NULL) AS dist_from_high,
    100 * (p / max(p) OVER w - 1) AS drawdown
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY i)
