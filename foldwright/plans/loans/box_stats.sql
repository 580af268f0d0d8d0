WITH cells AS (
    SELECT loan_paid_back, feature, v
    FROM loan_applications
    UNPIVOT INCLUDE NULLS (
        v FOR feature IN (annual_income, debt_to_income_ratio, credit_score, loan_amount, interest_rate)
    )
),
used AS (SELECT * FROM cells WHERE loan_paid_back IN (0, 1) AND isfinite(v)),
boxes AS (
    SELECT feature, loan_paid_back,
        quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75
    FROM used
    GROUP BY ALL
),
judged AS (
    SELECT *, v BETWEEN q25 - 1.5 * (q75 - q25) - 1e-9 AND q75 + 1.5 * (q75 - q25) + 1e-9 AS inside
    FROM used
    JOIN boxes USING (feature, loan_paid_back)
)
SELECT feature, loan_paid_back, count(*) AS n_values, q25, q50, q75,
    min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM judged
GROUP BY ALL
