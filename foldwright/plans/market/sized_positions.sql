WITH deliveries AS (
    SELECT * FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC) = 1
),
bars AS (
    SELECT *, close_price AS p, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS i
    FROM deliveries
    WHERE isfinite(close_price) AND close_price > 0
),
returns AS (
    SELECT *, p / lag(p) OVER w - 1 AS r, lead(p) OVER w / p - 1 AS b,
        if(isfinite(vendor_forecast), vendor_forecast, NULL) AS f
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY i)
),
risk AS (
    SELECT *,
        if(
            i > 20,
            stddev_samp(r) OVER (PARTITION BY symbol ORDER BY i ROWS 19 PRECEDING),
            stddev_samp(r) OVER (PARTITION BY symbol)
        ) AS vol
    FROM returns
),
sizes AS (
    SELECT *,
        if(vol > 0 AND f IS NOT NULL, least(greatest(0.25 * f / (vol * vol), 0), 2), 1) AS kelly_size,
        if(vol > 0 AND f IS NOT NULL, least(if(f > 0, 0.16, 0.08) / vol, 2), 1) AS target_size,
        if(vol IS NOT NULL AND f <> 0, least(greatest(if(f > 0, 1, 0.5) + 20 * f, 0), 2), 1) AS threshold_size,
        0.3 * kelly_size + 0.3 * target_size + 0.4 * threshold_size AS allocation
    FROM risk
)
SELECT symbol, bar_time, vol, kelly_size, target_size, threshold_size, allocation FROM sizes
