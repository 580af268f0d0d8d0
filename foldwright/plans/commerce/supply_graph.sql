WITH nodes AS (
    SELECT node_type, node_id, CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS value_0
    FROM (
        SELECT 'part' AS node_type, p_partkey AS node_id, p_retailprice::DOUBLE AS amount FROM part
        UNION ALL
        SELECT 'supplier', s_suppkey, s_acctbal FROM supplier
    )
), links AS (
    SELECT DISTINCT l_partkey, l_suppkey
    FROM lineitem JOIN part ON p_partkey = l_partkey JOIN supplier ON s_suppkey = l_suppkey
), senders AS (
    -- Every node also sends to itself.
    SELECT node_type AS to_type, node_id AS to_id, node_type, node_id FROM nodes
    UNION ALL
    SELECT 'part', l_partkey, 'supplier', l_suppkey FROM links
    UNION ALL
    SELECT 'supplier', l_suppkey, 'part', l_partkey FROM links
), hop_1 AS (
    SELECT to_type AS node_type, to_id AS node_id, count(*) - 1 AS degree, sum(value_0) AS value_1
    FROM senders JOIN nodes USING (node_type, node_id) GROUP BY to_type, to_id
), hop_2 AS (
    SELECT to_type AS node_type, to_id AS node_id, sum(value_1) AS value_2
    FROM senders JOIN hop_1 USING (node_type, node_id) GROUP BY to_type, to_id
), hop_3 AS (
    SELECT to_type AS node_type, to_id AS node_id, sum(value_2) AS value_3
    FROM senders JOIN hop_2 USING (node_type, node_id) GROUP BY to_type, to_id
)
SELECT * FROM hop_1 JOIN hop_2 USING (node_type, node_id) JOIN hop_3 USING (node_type, node_id)
