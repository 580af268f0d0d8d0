WITH baskets AS (
    SELECT l_orderkey,
        sum(if(isfinite(l_extendedprice), l_extendedprice, 0) * (1 + if(isfinite(l_tax), l_tax, 0))) AS value
    FROM lineitem
    GROUP BY ALL
)
SELECT date_trunc('month', o_orderdate)::DATE AS order_month, n_name AS nation_name,
    count(*) AS n_orders,
    count(DISTINCT o_custkey) AS n_customers,
    sum(if(isfinite(o_totalprice), o_totalprice, 0)) AS paid_value,
    sum(coalesce(value, 0)) AS item_value,
    paid_value / n_orders AS avg_order_value
FROM orders
LEFT JOIN baskets ON l_orderkey = o_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY 1, 2
