WITH loans AS (
    SELECT loan_id, grade_subgrade,
        if(isfinite(annual_income), annual_income, NULL) AS income,
        if(isfinite(debt_to_income_ratio), debt_to_income_ratio, NULL) AS ratio,
        if(isfinite(credit_score), credit_score, NULL) AS score,
        if(isfinite(loan_amount), loan_amount, NULL) AS amount,
        if(isfinite(interest_rate), interest_rate, NULL) AS rate
    FROM loan_applications
)
SELECT loan_id, income / nullif(amount + 1, 0) AS income_to_loan,
    100 * amount / nullif(income, 0) AS loan_to_income_pct, ratio * income AS debt_burden,
    CASE WHEN score < 580 THEN 'Poor' WHEN score < 670 THEN 'Fair' WHEN score < 740 THEN 'Good'
        WHEN score < 800 THEN 'Very Good' WHEN score >= 800 THEN 'Excellent' END AS credit_category,
    CASE WHEN rate <= 0 THEN NULL WHEN rate <= 8 THEN 'Low' WHEN rate <= 12 THEN 'Medium'
        WHEN rate <= 16 THEN 'High' WHEN rate <= 20 THEN 'Very High' END AS interest_category,
    nullif(left(grade_subgrade, 1), '') AS grade,
    nullif(strpos('ABCDEF', grade), 0)::INT AS grade_score,
    if(score < 650 AND ratio > 0.3, 1, 0) AS high_risk
FROM loans
