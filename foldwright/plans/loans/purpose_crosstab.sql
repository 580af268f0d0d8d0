SELECT loan_purpose, count(*) AS n_loans,
    count(*) FILTER (grade = 'A') AS n_a, count(*) FILTER (grade = 'B') AS n_b, count(*) FILTER (grade = 'C') AS n_c,
    count(*) FILTER (grade = 'D') AS n_d, count(*) FILTER (grade = 'E') AS n_e, count(*) FILTER (grade = 'F') AS n_f,
    100 * n_a / n_loans AS pct_a, 100 * n_b / n_loans AS pct_b, 100 * n_c / n_loans AS pct_c,
    100 * n_d / n_loans AS pct_d, 100 * n_e / n_loans AS pct_e, 100 * n_f / n_loans AS pct_f
FROM (SELECT loan_purpose, left(grade_subgrade, 1) AS grade FROM loan_applications)
WHERE loan_purpose IS NOT NULL AND grade BETWEEN 'A' AND 'F'
GROUP BY 1
