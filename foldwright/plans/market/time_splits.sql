WITH deliveries AS (
    SELECT * FROM market_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY received_at DESC) = 1
),
bars AS (
    SELECT *, close_price AS p, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS i
    FROM deliveries
    WHERE isfinite(close_price) AND close_price > 0
),
series AS (SELECT symbol, count(*) AS n, list(bar_time ORDER BY i) AS times FROM bars GROUP BY 1 HAVING n >= 6),
folds AS (SELECT *, unnest(range(6))::INT AS fold FROM series)
SELECT symbol, fold, if(fold = 0, 4 * n // 5, n - (6 - fold) * (n // 6)) AS n_train,
    if(fold = 0, n - n_train, n // 6) AS n_valid,
    times[n_train] AS train_end, times[n_train + 1] AS valid_start, times[n_train + n_valid] AS valid_end
FROM folds
