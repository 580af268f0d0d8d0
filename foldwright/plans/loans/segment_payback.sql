WITH banded AS (
    SELECT *,
        CASE WHEN credit_score <= 0 THEN NULL WHEN credit_score <= 600 THEN '0-600'
            WHEN credit_score <= 650 THEN '600-650' WHEN credit_score <= 700 THEN '650-700'
            WHEN credit_score <= 750 THEN '700-750' WHEN credit_score <= 850 THEN '750-850' END AS credit_band
    FROM loan_applications
    WHERE loan_paid_back IN (0, 1)
),
rates AS (
    SELECT dimension, segment, count(*) AS n_loans, sum(loan_paid_back)::BIGINT AS n_paid,
        100 * n_paid / n_loans AS payback_pct
    FROM banded
    UNPIVOT INCLUDE NULLS (
        segment FOR dimension IN (
            gender, marital_status, education_level, employment_status, loan_purpose, grade_subgrade, credit_band
        )
    )
    GROUP BY 1, 2
)
SELECT *,
    segment IS NOT NULL AND row_number() OVER (w ORDER BY payback_pct DESC, segment) = 1 AS is_best,
    segment IS NOT NULL AND row_number() OVER (w ORDER BY payback_pct, segment) = 1 AS is_worst
FROM rates
WINDOW w AS (PARTITION BY dimension, segment IS NULL)
