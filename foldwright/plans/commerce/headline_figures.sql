WITH lines AS (
    SELECT l_orderkey, if(isfinite(l_extendedprice), l_extendedprice, 0) AS price, if(isfinite(l_tax), l_tax, 0) AS tax
    FROM lineitem
),
baskets AS (
    SELECT l_orderkey, count(*) AS n, sum(price * tax) AS freight, sum(price + price * tax) AS value
    FROM lines
    GROUP BY ALL
)
SELECT count(*) AS n_orders, count(DISTINCT o_custkey) AS n_customers,
    coalesce(sum(if(isfinite(o_totalprice), o_totalprice, 0)), 0) AS paid_value,
    coalesce(sum(freight), 0) AS freight_value,
    count(n) AS n_baskets, avg(value) AS avg_basket_value, avg(n) AS avg_basket_lines,
    avg(if(o_orderpriority = '1-URGENT', 100, 0)) AS urgent_pct
FROM orders
LEFT JOIN baskets ON l_orderkey = o_orderkey
