WITH located AS (
    SELECT o_custkey, n_name, c_mktsegment
    FROM orders
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
),
areas AS (
    SELECT 'nation' AS area_level, n_name AS nation_name, NULL AS segment, o_custkey FROM located
    UNION ALL
    SELECT 'segment', n_name, c_mktsegment, o_custkey FROM located WHERE c_mktsegment IS NOT NULL
),
activity AS (
    SELECT area_level, nation_name, segment, count(*) AS n_orders, count(DISTINCT o_custkey) AS n_customers
    FROM areas
    GROUP BY ALL
)
SELECT area_level,
    row_number() OVER (PARTITION BY area_level ORDER BY n_orders DESC, nation_name, segment)::INT AS area_rank,
    nation_name, segment, n_orders, n_customers, n_orders / n_customers AS orders_per_customer
FROM activity
QUALIFY area_level = 'nation' OR area_rank <= 20
