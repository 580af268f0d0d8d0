WITH facts AS (
    SELECT o_orderpriority, if(isfinite(o_totalprice), o_totalprice, 0) AS paid,
        nullif((SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey), 0) AS lines
    FROM orders
)
SELECT o_orderpriority, count(*) AS n_orders, sum(paid) AS total_value, avg(paid) AS mean_value,
    stddev_samp(paid) AS std_value, avg(lines) AS mean_lines, max(lines) AS max_lines
FROM facts
GROUP BY 1
