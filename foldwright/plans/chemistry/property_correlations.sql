WITH cells AS (
    SELECT record_id, feature, if(isfinite(v), v, NULL) AS v
    FROM molecule_records UNPIVOT INCLUDE NULLS (v FOR feature IN (density, tc, tg, rg, ffv))
    WHERE family = 'polymer'
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.v + b.v) AS n_pairs,
    nullif(corr(a.v, b.v), 'NaN') AS correlation
FROM cells a
JOIN cells b USING (record_id)
GROUP BY 1, 2
