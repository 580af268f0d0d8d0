WITH deliveries AS (
    SELECT * FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC) = 1
),
bars AS (
    SELECT *, close_price AS p, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS i
    FROM deliveries
    WHERE isfinite(close_price) AND close_price > 0
)
SELECT symbol, bar_time,
    p / lag(p, 5) OVER w - 1 AS return_5, p / lag(p, 10) OVER w - 1 AS return_10,
    p / lag(p, 20) OVER w - 1 AS return_20, p / lag(p, 50) OVER w - 1 AS return_50,
    p / lag(p, 100) OVER w - 1 AS return_100, p / lag(p, 200) OVER w - 1 AS return_200,
    p - lag(p, 10) OVER w AS momentum_10, p - lag(p, 20) OVER w AS momentum_20, p - lag(p, 50) OVER w AS momentum_50,
    ln(p / lag(p) OVER w) AS log_return,
    if(i >= 10, avg(p) OVER (w ROWS 9 PRECEDING), NULL) AS sma_10,
    if(i >= 20, avg(p) OVER (w ROWS 19 PRECEDING), NULL) AS sma_20,
    if(i >= 50, avg(p) OVER (w ROWS 49 PRECEDING), NULL) AS sma_50,
    if(i >= 100, avg(p) OVER (w ROWS 99 PRECEDING), NULL) AS sma_100,
    if(i >= 200, avg(p) OVER (w ROWS 199 PRECEDING), NULL) AS sma_200,
    p / sma_10 - 1 AS price_to_sma_10, p / sma_20 - 1 AS price_to_sma_20, p / sma_50 - 1 AS price_to_sma_50,
    p / sma_100 - 1 AS price_to_sma_100, p / sma_200 - 1 AS price_to_sma_200,
    sma_10 / sma_50 - 1 AS cross_10_50, sma_20 / sma_200 - 1 AS cross_20_200,
    if(
        count(*) FILTER (isfinite(volume)) OVER (w ROWS 19 PRECEDING) = 20,
        volume / nullif(avg(volume) OVER (w ROWS 19 PRECEDING), 0),
        NULL
    ) AS volume_ratio,
    isodow(bar_time)::INT - 1 AS day_of_week, month(bar_time)::INT AS month_no, quarter(bar_time)::INT AS quarter_no,
    (day(bar_time) = 1)::INT AS is_month_start, (bar_time::DATE = last_day(bar_time))::INT AS is_month_end,
    if(month_no % 3 = 1, is_month_start, 0) AS is_quarter_start, if(month_no % 3 = 0, is_month_end, 0) AS is_quarter_end
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY i)
