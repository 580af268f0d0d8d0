WITH cells AS (
    SELECT loan_paid_back, feature, v
    FROM loan_applications
    UNPIVOT INCLUDE NULLS (
        v FOR feature IN (annual_income, debt_to_income_ratio, credit_score, loan_amount, interest_rate)
    )
),
used AS (SELECT * FROM cells WHERE loan_paid_back IN (0, 1) AND isfinite(v)),
ranges AS (SELECT feature, min(v) AS low, (max(v) - min(v)) / 50 AS width FROM used GROUP BY 1),
bins AS (SELECT *, unnest(generate_series(1, if(width > 0, 50, 1)))::INT AS bin_no FROM ranges),
placed AS (
    SELECT feature, loan_paid_back, if(width > 0, least(floor((v - low) / width + 1e-9) + 1, 50), 1)::INT AS bin_no
    FROM used
    JOIN ranges USING (feature)
)
SELECT feature, bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high,
    count(*) FILTER (loan_paid_back = 1) AS n_paid, count(*) FILTER (loan_paid_back = 0) AS n_default
FROM bins
LEFT JOIN placed USING (feature, bin_no)
GROUP BY ALL
