WITH labels AS (
    SELECT descriptors, property_name, if(isfinite(y), y, NULL) AS y
    FROM molecule_records UNPIVOT INCLUDE NULLS (y FOR property_name IN (density, tc, tg, rg, ffv))
    WHERE family = 'polymer' AND descriptors IS NOT NULL
),
cells AS (
    SELECT property_name, y, feature_no, descriptors[feature_no + 1] AS entry, if(isfinite(entry), entry, 0) AS x
    FROM (SELECT *, unnest(range(32))::INT AS feature_no FROM labels)
),
measured AS (
    SELECT property_name, feature_no, var_pop(x) AS variance, count(y) AS n_labels,
        if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND max(y) > min(y), corr(x, y), NULL) AS correlation
    FROM cells
    GROUP BY 1, 2
)
SELECT property_name, feature_no, variance,
    row_number() OVER (w ORDER BY round(variance, 9) DESC NULLS LAST, feature_no)::INT AS variance_rank,
    n_labels, correlation,
    row_number() OVER (w ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature_no)::INT AS correlation_rank,
    correlation_rank <= 10 AND correlation IS NOT NULL AS is_expanded
FROM measured
WINDOW w AS (PARTITION BY property_name)
