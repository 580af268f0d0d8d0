WITH houses AS (SELECT *, isfinite(sale_price) AND sale_price > 0 AS is_priced FROM house_records),
numbers AS (
    SELECT * FROM (
        SELECT house_id, is_priced,
            COLUMNS('_(frontage|area|sf|bath|grd)$|^(overall|year|yr)_|fireplaces')::DOUBLE
        FROM houses
    ) UNPIVOT (v FOR feature IN (COLUMNS(* EXCLUDE (house_id, is_priced))))
    WHERE isfinite(v)
),
deviations AS (SELECT feature, v - avg(v) OVER (PARTITION BY feature) AS d FROM numbers WHERE is_priced),
skews AS (
    SELECT feature, if(max(d) > min(d), avg(d * d * d) / pow(avg(d * d), 1.5), 0) AS skew FROM deviations GROUP BY 1
),
texts AS (
    SELECT house_id, is_priced, name, level
    FROM houses
    UNPIVOT (level FOR name IN (neighborhood, ms_zoning, utilities, kitchen_qual, bsmt_qual, garage_type, pool_qc))
),
levels AS (
    SELECT name, level FROM texts WHERE is_priced GROUP BY 1, 2 QUALIFY level > min(level) OVER (PARTITION BY name)
)
SELECT house_id, feature, if(abs(skew) > 0.75, if(v > -1, ln(1 + v), NULL), v) AS feature_value
FROM numbers
LEFT JOIN skews USING (feature)
WHERE feature_value <> 0
UNION ALL
SELECT house_id, name || '=' || level, 1 FROM texts JOIN levels USING (name, level)
