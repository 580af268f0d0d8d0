import math
import random
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from foldwright.operators import graphs
from foldwright.plans import commerce
from tests.support import assert_same_rows


def test_propagate_matches_brute_force(table, any_size):
    rng = random.Random(4)
    nodes = [
        (node_id, rng.choice([None, math.nan, math.inf, *[rng.uniform(-1, 1)] * 20]))
        for node_id in range(400)
    ]
    endpoints = [None, 999, *range(350)]
    edges = [(rng.choice(endpoints), rng.choice(endpoints)) for _ in range(600)] + [
        (7, node_id) for node_id in range(300)
    ]
    edges += [edge[::-1] for edge in edges[:100]] + edges[:100]

    neighbors = defaultdict(set)
    for a, b in edges:
        if a != b and {a, b}.isdisjoint({None, 999}):
            neighbors[a].add(b)
            neighbors[b].add(a)
    values = [
        {
            node_id: value if value is not None and math.isfinite(value) else 0.0
            for node_id, value in nodes
        }
    ]
    for _ in range(4):
        values.append(
            {
                node_id: value
                + sum(values[-1][neighbor] for neighbor in neighbors[node_id])
                for node_id, value in values[-1].items()
            }
        )

    result_df = graphs.propagate(
        table("id long, value double", nodes), table("a long, b long", edges), hops=4
    )
    expected = [
        (node_id, len(neighbors[node_id]), *(hop[node_id] for hop in values[1:]))
        for node_id, _ in nodes
    ]
    assert_same_rows(result_df.drop("value"), expected)


def test_high_degree_node_is_split_into_short_adjacency_lists(spark, as_if_huge):
    adjacency_df, hubs = graphs.build_adjacency_lists(
        spark.range(1, 3201).selectExpr("0L AS a", "id AS b")
    )
    assert_same_rows(hubs.table, [(0, 200)])
    total_size, max_size = (
        adjacency_df.where("id = 0")
        .agg(F.sum(F.size("neighbors")), F.max(F.size("neighbors")))
        .first()
    )
    assert total_size == 3200 and max_size < 40


def test_connected_components_propagate_min_label_along_long_chains(table, any_size):
    shuffled_ids = random.Random(5).sample(range(1000, 1040), 40)
    edges = [*pairwise(range(60)), *pairwise(shuffled_ids), (500, 500), (None, 3)]
    expected = [(node_id, 0) for node_id in range(1, 60)] + [
        (node_id, 1000) for node_id in range(1001, 1040)
    ]
    assert_same_rows(
        graphs.connected_components(table("a long, b long", edges)), expected
    )


def test_supply_graph_matches_hand_computed_values(spark, table, tmp_path):
    tables = {
        "part": table(
            "p_partkey long, p_retailprice double", [(1, 1.0), (2, 10.0), (3, 5.0)]
        ),
        "supplier": table("s_suppkey long, s_acctbal double", [(1, 100.0)]),
        "lineitem": table(
            "l_partkey long, l_suppkey long",
            [(1, 1), (1, 1), (2, 1), (3, 2), (None, 1)],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = [
        ("part", 1, 1, 101.0, 212.0, 534.0),
        ("part", 2, 1, 110.0, 221.0, 543.0),
        ("part", 3, 0, 5.0, 5.0, 5.0),
        ("supplier", 1, 2, 111.0, 322.0, 755.0),
    ]
    assert_same_rows(
        commerce.supply_graph(spark, str(tmp_path), str(tmp_path / "out")), expected
    )
    pooled_stats = spark.read.json(str(tmp_path / "out/graph_pools")).first()
    assert (pooled_stats.max_value, pooled_stats.mean_value) == (755.0, 459.25)
