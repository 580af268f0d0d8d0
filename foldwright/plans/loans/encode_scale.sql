WITH numbers AS (
    SELECT loan_id, loan_paid_back, feature, if(isfinite(v), v, NULL) AS v
    FROM loan_applications
    UNPIVOT INCLUDE NULLS (
        v FOR feature IN (annual_income, debt_to_income_ratio, credit_score, loan_amount, interest_rate)
    )
),
texts AS (
    SELECT loan_id, loan_paid_back, feature, level
    FROM loan_applications
    UNPIVOT INCLUDE NULLS (
        level FOR feature IN (gender, marital_status, education_level, employment_status, loan_purpose, grade_subgrade)
    )
),
fitted AS (
    SELECT feature, avg(v) AS mean, stddev_pop(v) AS std, quantile_cont(v, [0.25, 0.5, 0.75]) AS q
    FROM numbers
    WHERE loan_paid_back IN (0, 1)
    GROUP BY 1
),
codes AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level)::INT - 1 AS code
    FROM texts
    WHERE loan_paid_back IN (0, 1) AND level IS NOT NULL
    GROUP BY 1, 2
),
coded AS (
    SELECT loan_id, map(list(feature), list(coalesce(code, -1))) AS code
    FROM texts
    LEFT JOIN codes USING (feature, level)
    GROUP BY 1
),
scaled AS (
    SELECT loan_id, map(list(feature), list((v - mean) / if(std = 0, 1, std))) AS z,
        map(list(feature), list((v - q[2]) / if(q[3] = q[1], 1, q[3] - q[1]))) AS robust
    FROM numbers
    LEFT JOIN fitted USING (feature)
    GROUP BY 1
)
SELECT loan_id, code['gender'] AS gender_code, code['marital_status'] AS marital_status_code,
    code['education_level'] AS education_level_code, code['employment_status'] AS employment_status_code,
    code['loan_purpose'] AS loan_purpose_code, code['grade_subgrade'] AS grade_subgrade_code,
    z['annual_income'] AS annual_income_z, z['debt_to_income_ratio'] AS debt_to_income_ratio_z,
    z['credit_score'] AS credit_score_z, z['loan_amount'] AS loan_amount_z, z['interest_rate'] AS interest_rate_z,
    robust['annual_income'] AS annual_income_robust, robust['debt_to_income_ratio'] AS debt_to_income_ratio_robust,
    robust['credit_score'] AS credit_score_robust, robust['loan_amount'] AS loan_amount_robust,
    robust['interest_rate'] AS interest_rate_robust
FROM coded
JOIN scaled USING (loan_id)
