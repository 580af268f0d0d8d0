WITH cells AS (
    SELECT loan_paid_back, feature, v
    FROM loan_applications
    UNPIVOT INCLUDE NULLS (
        v FOR feature IN (annual_income, debt_to_income_ratio, credit_score, loan_amount, interest_rate)
    )
),
measured AS (SELECT feature, v AS raw, if(isfinite(v), v, NULL) AS x FROM cells)
SELECT feature, count(x) AS n_values, count(*) - count(raw) AS n_null, count(raw) - count(x) AS n_not_finite,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value,
    if(max(x) > min(x), skewness(x), NULL) AS skew, if(max(x) > min(x), kurtosis(x), NULL) AS excess_kurtosis
FROM measured
GROUP BY 1
