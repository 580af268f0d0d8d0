WITH parents AS (
    SELECT 'order_items' AS relation, o_orderkey AS k FROM orders
    UNION
    SELECT 'customer_orders', c_custkey FROM customer
),
children AS (
    SELECT 'order_items' AS relation, l_orderkey AS k FROM lineitem
    UNION ALL
    SELECT 'customer_orders', o_custkey FROM orders
)
SELECT coalesce(p.relation, c.relation) AS relation,
    count(DISTINCT p.k) AS parent_keys,
    count(DISTINCT c.k) AS child_keys,
    count(DISTINCT p.k) FILTER (c.k IS NOT NULL) AS matched_keys,
    count(DISTINCT p.k) FILTER (c.k IS NULL) AS parent_only,
    count(DISTINCT c.k) FILTER (p.k IS NULL) AS child_only,
    count(*) FILTER (p.k = c.k) AS matched_child_rows,
    count(c.relation) FILTER (c.k IS NULL) AS null_child_rows
FROM parents p
FULL JOIN children c ON p.relation = c.relation AND p.k = c.k
GROUP BY 1
