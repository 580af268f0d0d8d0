"""Graph features for parts and the suppliers that have delivered them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.operators.graphs import pool_nodes, propagate
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

NUM_HOPS = 3


def supply_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute node features by propagating part prices and supplier balances along supply edges for three hops.

    Also writes the graph-level max and mean pooling of the values after the last hop.
    """
    parts = load(spark, data_dir, "part").select(
        _make_node_struct(True, "p_partkey"), "p_retailprice"
    )
    suppliers = load(spark, data_dir, "supplier").select(
        _make_node_struct(False, "s_suppkey"), "s_acctbal"
    )
    line_items = load(spark, data_dir, "lineitem").dropna(
        subset=["l_partkey", "l_suppkey"]
    )
    edges = line_items.select(
        _make_node_struct(True, "l_partkey").alias("a"),
        _make_node_struct(False, "l_suppkey").alias("b"),
    )

    nodes = propagate(parts.union(suppliers).toDF("id", "value"), edges, NUM_HOPS)
    OutputStore(spark, out_dir).json(
        "graph_pools", pool_nodes(nodes, f"value_{NUM_HOPS}")
    )
    node_type = (
        F.when(F.col("id.is_part"), "part").otherwise("supplier").alias("node_type")
    )
    return nodes.select(node_type, "id.node_id", "*").drop("id", "value")


def _make_node_struct(is_part: bool, key_col: str) -> Column:
    return F.struct(
        F.lit(is_part).alias("is_part"), F.col(key_col).cast("bigint").alias("node_id")
    )
