WITH buckets AS (
    SELECT unnest(['month', 'month_of_year', 'quarter', 'status']) AS breakdown,
        unnest([
            strftime(o_orderdate, '%Y-%m'), strftime(o_orderdate, '%m'), 'Q' || quarter(o_orderdate), o_orderstatus
        ]) AS bucket
    FROM orders
)
SELECT breakdown, bucket, count(*) AS n_orders,
    n_orders / sum(n_orders) OVER w AS order_share,
    max(n_orders) OVER w / min(n_orders) OVER w AS imbalance
FROM buckets
GROUP BY 1, 2
WINDOW w AS (PARTITION BY breakdown)
