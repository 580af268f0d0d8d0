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
    SELECT *, if(isfinite(high_price), high_price, 1.005 * p) AS h, if(isfinite(low_price), low_price, 0.995 * p) AS l,
        lag(p) OVER (PARTITION BY symbol ORDER BY i) AS previous
    FROM bars
),
rolled AS (
    SELECT symbol, bar_time, i, p,
        if(i >= 14, avg(greatest(p - previous, 0)) OVER short, NULL) AS gain,
        avg(greatest(previous - p, 0)) OVER short AS loss,
        if(i >= 20, avg(p) OVER long, NULL) AS middle,
        if(max(p) OVER long > min(p) OVER long, stddev_samp(p) OVER long, 0) AS std,
        if(i >= 14, avg(greatest(h - l, abs(h - previous), abs(l - previous))) OVER short, NULL) AS atr,
        if(i >= 14, 100 * (p - min(l) OVER short) / nullif(max(h) OVER short - min(l) OVER short, 0), NULL) AS stoch_k,
        if(i >= 14, -100 * (max(p) OVER short - p) / nullif(max(p) OVER short - min(p) OVER short, 0), NULL)
            AS williams_r
    FROM moves
    WINDOW short AS (PARTITION BY symbol ORDER BY i ROWS 13 PRECEDING),
        long AS (PARTITION BY symbol ORDER BY i ROWS 19 PRECEDING)
)
SELECT symbol, bar_time, 100 * gain / nullif(gain + loss, 0) AS rsi,
    middle + 2 * std AS bb_upper, middle - 2 * std AS bb_lower, (bb_upper - bb_lower) / middle AS bb_width,
    (p - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_position, atr, stoch_k,
    (stoch_k + lag(stoch_k) OVER w + lag(stoch_k, 2) OVER w) / 3 AS stoch_d, williams_r
FROM rolled
WINDOW w AS (PARTITION BY symbol ORDER BY i)
