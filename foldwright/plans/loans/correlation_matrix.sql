WITH cells AS (
    SELECT loan_id, feature, if(isfinite(v), v, NULL) AS v
    FROM (SELECT * REPLACE (loan_paid_back::DOUBLE AS loan_paid_back) FROM loan_applications)
    UNPIVOT INCLUDE NULLS (
        v FOR feature IN (loan_paid_back, annual_income, debt_to_income_ratio, credit_score, loan_amount, interest_rate)
    )
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.v + b.v) AS n_pairs,
    nullif(corr(a.v, b.v), 'NaN') AS correlation
FROM cells a
JOIN cells b USING (loan_id)
GROUP BY 1, 2
