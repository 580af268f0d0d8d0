WITH bands(band, low, high) AS (
    VALUES ('0-50', 0, 5e4), ('50-100', 5e4, 1e5), ('100-200', 1e5, 2e5), ('200-500', 2e5, 5e5),
        ('500-1000', 5e5, 1e6), ('1000+', 1e6, 1.7e308)
),
banded AS (SELECT * FROM bands LEFT JOIN orders ON o_totalprice > low AND o_totalprice <= high),
priorities AS (
    SELECT band, o_orderpriority AS priority
    FROM banded
    WHERE o_orderpriority IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY band ORDER BY count(*) DESC, o_orderpriority) = 1
)
SELECT band, count(o_orderkey) AS n_orders, count(DISTINCT o_custkey) AS n_customers,
    coalesce(sum(o_totalprice), 0) AS total_value, avg(o_totalprice) AS mean_value,
    stddev_samp(o_totalprice) AS std_value, min(o_totalprice) AS min_value, max(o_totalprice) AS max_value,
    coalesce(min(priority), 'N/A') AS top_priority
FROM banded
LEFT JOIN priorities USING (band)
GROUP BY 1
