WITH deliveries AS (
    SELECT * FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC) = 1
),
bars AS (
    SELECT *, close_price AS p, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS i
    FROM deliveries
    WHERE isfinite(close_price) AND close_price > 0
),
kept AS (
    SELECT symbol, bar_time, lead(p) OVER (PARTITION BY symbol ORDER BY i) / p - 1 AS next_return,
        if(isfinite(volume), volume, NULL) AS a, if(isfinite(vix_close), vix_close, NULL) AS b,
        if(isfinite(dxy_close), dxy_close, NULL) AS c, if(isfinite(tnx_close), tnx_close, NULL) AS d
    FROM bars
    QUALIFY next_return IS NOT NULL
)
SELECT symbol, bar_time, next_return,
    coalesce(last_value(a IGNORE NULLS) OVER past, first_value(a IGNORE NULLS) OVER future, 0) AS volume,
    coalesce(last_value(b IGNORE NULLS) OVER past, first_value(b IGNORE NULLS) OVER future, 0) AS vix_close,
    coalesce(last_value(c IGNORE NULLS) OVER past, first_value(c IGNORE NULLS) OVER future, 0) AS dxy_close,
    coalesce(last_value(d IGNORE NULLS) OVER past, first_value(d IGNORE NULLS) OVER future, 0) AS tnx_close,
    4 - list_count([a, b, c, d])::INT AS n_filled
FROM kept
WINDOW past AS (PARTITION BY symbol ORDER BY bar_time),
    future AS (PARTITION BY symbol ORDER BY bar_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
