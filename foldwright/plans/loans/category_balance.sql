SELECT feature, value, count(*) AS n_rows, n_rows / sum(n_rows) OVER w AS share,
    max(n_rows) OVER w / min(n_rows) OVER w AS imbalance
FROM (SELECT * REPLACE (loan_paid_back::VARCHAR AS loan_paid_back) FROM loan_applications)
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (
        gender, marital_status, education_level, employment_status, loan_purpose, grade_subgrade, loan_paid_back
    )
)
GROUP BY 1, 2
WINDOW w AS (PARTITION BY feature)
