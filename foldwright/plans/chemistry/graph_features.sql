WITH nodes AS (
    SELECT record_id, unnest(range(len(atoms))) AS node, coalesce(unnest(atoms), 0)::BIGINT AS v FROM molecule_records
),
edges AS (
    SELECT DISTINCT record_id, least(bond.a, bond.b) AS low, greatest(bond.a, bond.b) AS high
    FROM (SELECT record_id, len(atoms) AS n, unnest(bonds) AS bond FROM molecule_records)
    WHERE bond.a <> bond.b AND low >= 0 AND high < n
),
links AS (
    SELECT record_id, low AS node, high AS receiver FROM edges
    UNION ALL
    SELECT record_id, high, low FROM edges
    UNION ALL
    SELECT record_id, node, node FROM nodes
),
hop1 AS (SELECT record_id, receiver AS node, sum(v) AS v FROM nodes JOIN links USING (record_id, node) GROUP BY 1, 2),
hop2 AS (SELECT record_id, receiver AS node, sum(v) AS v FROM hop1 JOIN links USING (record_id, node) GROUP BY 1, 2),
hop3 AS (SELECT record_id, receiver AS node, sum(v) AS v FROM hop2 JOIN links USING (record_id, node) GROUP BY 1, 2),
sizes AS (SELECT record_id, count(*) AS n FROM edges GROUP BY 1)
SELECT record_id, count(*)::INT AS n_atoms, coalesce(max(n), 0)::INT AS n_bonds,
    max(hop1.v)::BIGINT AS max_1, max(hop2.v)::BIGINT AS max_2, max(hop3.v)::BIGINT AS max_3,
    avg(hop1.v) AS mean_1, avg(hop2.v) AS mean_2, avg(hop3.v) AS mean_3
FROM hop1
JOIN hop2 USING (record_id, node)
JOIN hop3 USING (record_id, node)
LEFT JOIN sizes USING (record_id)
GROUP BY 1
