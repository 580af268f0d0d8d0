WITH cells AS (
    SELECT sale_price, feature, if(isfinite(v), v, NULL) AS v
    FROM (
        SELECT sale_price, COLUMNS('_(frontage|area|sf|bath|grd)$|^(overall|year|yr)_|fireplaces')::DOUBLE
        FROM house_records
        WHERE isfinite(sale_price) AND sale_price > 0
    ) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (sale_price))))
),
screen AS (
    SELECT feature, count(v) AS n_values, 1 - count(v) / count(*) AS null_share, stddev_samp(v) AS std_value,
        coalesce(null_share < 0.5 AND std_value > 1e-10, false) AS is_kept,
        nullif(corr(v, sale_price), 'NaN') AS correlation
    FROM cells
    GROUP BY 1
)
SELECT *,
    if(n_values >= 3 AND correlation ** 2 <= 1 - 1e-12, n_values - 2, NULL) * correlation ** 2 / (1 - correlation ** 2)
        AS f_score,
    row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature)::INT AS feature_rank
FROM screen
