WITH deliveries AS (
    SELECT * FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC) = 1
),
bars AS (
    SELECT *, close_price AS p, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS i
    FROM deliveries
    WHERE isfinite(close_price) AND close_price > 0
)
SELECT symbol, lag(bar_time, 11) OVER w AS start_time, bar_time AS end_time,
    list(p) OVER (w ROWS 11 PRECEDING) AS closes,
    list(if(isfinite(volume), volume, NULL)) OVER (w ROWS 11 PRECEDING) AS volumes,
    lead(p) OVER w AS next_close
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY i)
QUALIFY i >= 12 AND next_close IS NOT NULL
