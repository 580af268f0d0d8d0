"""Graph features computed by message passing: in each hop, every node adds its neighbours' values to its own.

:func:`propagate` takes a graph of any size as node and edge tables, and :func:`graph_features` many small graphs, such
as molecules, stored one per row. :func:`connected_components` propagates ids instead of values to label components.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns, index_range
from foldwright.functions.numeric import finite
from foldwright.operators.joins import DimensionTable
from foldwright.runtime import checkpoint

# A hub's adjacency list is split into lists of about this length, so that different tasks can process them.
NEIGHBORS_PER_LIST = 4096


def propagate(nodes: DataFrame, edges: DataFrame, hops: int = 3) -> DataFrame:
    """Add ``degree``, and each node's value after every hop as ``value_1``, ``value_2`` and so on.

    ``nodes`` has a unique ``id`` of any type and an initial ``value``; null and non-finite values count as 0. ``edges``
    has the node ids ``a`` and ``b``. Edges are undirected; duplicates, self-loops and dangling edges are ignored.

    Each hop joins the nodes to their adjacency lists and sums the messages. A hub's value is therefore replicated once
    per list rather than once per edge, and messages to a hub are partially aggregated in each task before the shuffle.
    """
    adjacency, hubs = build_adjacency_lists(edges)
    state = hubs.attach(nodes.withColumn("value_0", finite("value", 0.0)))
    for hop in range(hops):
        value = F.col(f"value_{hop}")
        list_no = F.explode(index_range(F.coalesce("n_lists", F.lit(1)))).alias(
            "list_no"
        )
        senders = state.select("id", list_no, value.alias("message")).join(
            adjacency, ["id", "list_no"]
        )
        messages = senders.select(F.explode("neighbors").alias("id"), "message")
        message_sums = messages.groupBy("id").agg(
            F.count("*").alias("degree"), F.sum("message").alias("_received")
        )
        joined = state.drop("degree").join(message_sums, "id", "left")
        next_value = value + F.coalesce("_received", F.lit(0.0))
        updated = joined.withColumns(
            {"degree": F.coalesce("degree", F.lit(0)), f"value_{hop + 1}": next_value}
        )
        state = checkpoint(updated.drop("_received"))
    return state.select(
        *columns(nodes.columns), "degree", *(f"value_{hop + 1}" for hop in range(hops))
    )


def build_adjacency_lists(edges: DataFrame) -> tuple[DataFrame, DimensionTable]:
    """Return the distinct ``neighbors`` per ``id`` and ``list_no``, and ``n_lists`` for nodes with multiple lists."""
    unique_edges = _deduplicate_edges(edges)
    directions = (
        F.struct(F.col(src).alias("id"), F.col(dst).alias("neighbor"))
        for src, dst in ("ab", "ba")
    )
    directed_edges = unique_edges.select(F.inline(F.array(*directions)))

    n_lists = F.ceil(F.count("*") / NEIGHBORS_PER_LIST).alias("n_lists")
    hubs = DimensionTable(
        directed_edges.groupBy("id").agg(n_lists).where(F.col("n_lists") > 1), ["id"]
    )
    list_no = F.coalesce(F.pmod(F.xxhash64("neighbor"), "n_lists"), F.lit(0)).alias(
        "list_no"
    )
    adjacency = (
        hubs.attach(directed_edges)
        .groupBy("id", list_no)
        .agg(F.collect_list("neighbor").alias("neighbors"))
    )
    return checkpoint(adjacency), hubs


def pool_nodes(
    nodes: DataFrame, value: str, graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_nodes``, ``max_value`` and ``mean_value`` over all nodes, or per graph if given ``graph_keys``."""
    aggregates = F.max(column(value)).alias("max_value"), F.avg(column(value)).alias(
        "mean_value"
    )
    return nodes.groupBy(*columns(graph_keys)).agg(
        F.count("*").alias("n_nodes"), *aggregates
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``id`` with the minimum id of its connected component as ``label``, given edges ``a``, ``b``.

    The node with the minimum id is itself omitted. Each iteration points every node at its smallest neighbour, finds
    the roots by pointer jumping, and contracts the edges onto them. The number of joins needed for a chain therefore
    grows only logarithmically with its length.
    """

    def follow_pointers(
        df: DataFrame, id_col: str, pointers: DimensionTable
    ) -> DataFrame:
        return pointers.attach(df, [id_col], suffix="_next").withColumn(
            id_col, F.coalesce("label_next", id_col)
        )

    active_edges = _deduplicate_edges(edges)
    labels = active_edges.toDF("id", "label").limit(0)
    while not active_edges.isEmpty():
        parents = checkpoint(
            active_edges.groupBy(F.col("b").alias("id"))
            .agg(F.min("a").alias("label"))
            .union(labels)
        )
        has_changed = True
        while has_changed:
            pointers = DimensionTable(parents.select("id", "label"), ["id"])
            parents = checkpoint(follow_pointers(pointers.table, "label", pointers))
            has_changed = not parents.dropna(subset="label_next").isEmpty()
        labels = pointers.table
        active_edges = _deduplicate_edges(
            follow_pointers(
                follow_pointers(active_edges, "a", pointers).drop("label_next"),
                "b",
                pointers,
            )
        )
    return labels


def graph_feature_names(hops: int = 3) -> list[str]:
    """Return the names of the columns that :func:`graph_features` adds."""
    return [
        "n_nodes",
        "n_edges",
        *(f"{pool}_{hop}" for pool in ("max", "mean") for hop in range(1, hops + 1)),
    ]


def graph_features(df: DataFrame, nodes: str, edges: str, hops: int = 3) -> DataFrame:
    """Propagate integer node values along the edges, and apply max and mean pooling after each hop.

    ``nodes`` is an array of values (null counts as 0) and ``edges`` an array of structs of two node indices.
    In each hop, every node adds its neighbours' values to its own. Edges are undirected; duplicates, self-loops and
    dangling edges are ignored. The pooled features are null for rows without nodes.

    Each graph is contained in one row, so no shuffle is needed: each batch of rows is processed as one sparse graph.
    """
    names = graph_feature_names(hops)
    types = ["int", "int", *["bigint"] * hops, *["double"] * hops]

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in zip(names, types, strict=True))
    )
    def compute_features(node_lists: pa.Array, edge_lists: pa.Array) -> pa.Array:
        sizes = _list_lengths(node_lists)
        starts = np.cumsum(sizes) - sizes
        values = node_lists.flatten().fill_null(0).to_numpy().astype(np.int64)
        low, high = _extract_batch_edges(edge_lists, starts, sizes)
        edge_counts = np.searchsorted(low, starts + sizes) - np.searchsorted(
            low, starts
        )
        has_nodes = sizes > 0
        take_indices = pa.array(np.cumsum(has_nodes) - 1, mask=~has_nodes)
        maxima, means = [], []
        for _ in range(hops):
            low_values = values[low]
            high_values = values[high]
            np.add.at(values, low, high_values)
            np.add.at(values, high, low_values)
            maxima.append(
                pa.array(np.maximum.reduceat(values, starts[has_nodes])).take(
                    take_indices
                )
            )
            means.append(
                pa.array(
                    np.add.reduceat(values, starts[has_nodes]) / sizes[has_nodes]
                ).take(take_indices)
            )
        counts = [pa.array(sizes, pa.int32()), pa.array(edge_counts, pa.int32())]
        return pa.StructArray.from_arrays([*counts, *maxima, *means], names)

    return (
        df.withColumn("_pooled", compute_features(column(nodes), column(edges)))
        .select("*", "_pooled.*")
        .drop("_pooled")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalise edges so that ``a < b``, deduplicate them and checkpoint the result."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return checkpoint(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _extract_batch_edges(
    edge_lists: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's distinct valid edges as sorted pairs of indices into its flattened node array."""
    graph_index = np.repeat(np.arange(len(sizes)), _list_lengths(edge_lists))
    src, dst = (
        endpoint.fill_null(-1).to_numpy() for endpoint in edge_lists.flatten().flatten()
    )
    low = np.minimum(src, dst)
    high = np.maximum(src, dst)
    is_valid = (low >= 0) & (low < high) & (high < sizes[graph_index])
    offset = starts[graph_index[is_valid]]
    n_nodes = max(int(sizes.sum()), 1)
    return np.divmod(
        np.unique((low[is_valid] + offset) * n_nodes + high[is_valid] + offset), n_nodes
    )
