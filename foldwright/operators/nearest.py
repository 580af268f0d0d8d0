"""Exact k-nearest-neighbour (kNN) search for low-dimensional vectors.

A k-d tree built from sampled medians partitions the space into regions with similar row counts. Each vector is first
queried against its own region, which gives an upper bound on its neighbour distances, and then only against the
regions within that bound. Each task prunes the same way with a local k-d tree, so cost is roughly linear in row count.

The tree is held in memory, which limits its depth. If regions are still too large for a task at the maximum depth,
each is hash-partitioned into buckets (the ``layer`` column), and a task searches one bucket of a region's points for
one bucket of its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, index_range
from foldwright.operators.cleaning import sample_rows
from foldwright.operators.ordering import top_k
from foldwright.runtime import checkpoint, repartition_by_key

REGION_ROWS = 4096
MAX_DEPTH = 16
LAYER_ROWS = 2**18
_SAMPLE_PER_REGION = 16
_TILE_ROWS = 128
_QUERY_CHUNK_SIZE = 2048

# One (split axes, split thresholds) pair of arrays per level of a complete binary tree.
KDTree = list[tuple[np.ndarray, np.ndarray]]


def nearest_vectors(df: DataFrame, row_id: str, vector: str, k: int) -> DataFrame:
    """Return the ids of the ``k`` nearest rows for each distinct vector as ``nearest``, sorted by distance.

    Rows equal to the query vector are included. Ids must be integers and vectors must be finite.
    """
    points = df.select(
        column(row_id).cast("bigint").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    points = checkpoint(top_k(points, ["id"], k, by=["vector"], rank="copy"))
    n_points = points.count()
    depth = min(MAX_DEPTH, _tree_depth(n_points, REGION_ROWS))
    n_buckets = max(math.ceil(n_points / (LAYER_ROWS << depth)), 1)
    sample = (
        sample_rows(points, _SAMPLE_PER_REGION << depth, ["id"]).toArrow()
        if depth
        else None
    )
    tree = _build_kd_tree(_to_matrix(sample), depth) if depth else []

    @F.arrow_udf("bigint")
    def assign_region(vectors: pa.Array) -> pa.Array:
        return pa.array(_assign_leaves(tree, _to_matrix(pa.table({"vector": vectors}))))

    def search_local(candidates: pa.Table) -> pa.Table:
        queries = candidates.filter(candidates["copy"].to_numpy() == 1).sort_by("id")
        neighbours, bounds = _search_region(queries, candidates, k)
        query_idx, region_ids = _find_candidate_leaves(
            tree, _to_matrix(queries), bounds
        )
        probe_regions = pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(queries) + 1)), region_ids
        )
        return neighbours.append_column("home", queries["region"]).append_column(
            "visits", probe_regions
        )

    def search_remote(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_region(queries, candidates, k, queries["bound"].to_numpy())[0]

    schema = "vector array<double>, found array<struct<distance: double, id: bigint>>"
    hash_bucket = F.pmod(F.hash("vector"), F.lit(n_buckets))
    all_buckets = F.explode(index_range(F.lit(n_buckets)))
    partition_keys = ["region", "layer"]
    bucketed = points.withColumns(
        {"region": assign_region("vector"), "layer": hash_bucket}
    )
    local_groups = repartition_by_key(bucketed, partition_keys).groupBy(*partition_keys)
    results = checkpoint(
        local_groups.applyInArrow(
            search_local, f"{schema}, home bigint, visits array<bigint>"
        )
    )
    if depth or n_buckets > 1:
        bound = F.coalesce(F.get("found.distance", k - 1), F.lit(math.inf)).alias(
            "bound"
        )
        probes = results.select(
            "vector",
            bound,
            "home",
            hash_bucket.alias("origin"),
            F.explode("visits").alias("region"),
        )
        remote_queries = probes.withColumn("layer", all_buckets).where(
            "region != home OR layer != origin"
        )
        cogroup_keys = [*partition_keys, "origin"]
        query_groups, candidate_groups = (
            repartition_by_key(side, cogroup_keys).groupBy(*cogroup_keys)
            for side in (remote_queries, bucketed.withColumn("origin", all_buckets))
        )
        remote_results = query_groups.cogroup(candidate_groups).applyInArrow(
            search_remote, schema
        )
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k)
        results = (
            results.drop("home", "visits")
            .unionByName(remote_results)
            .groupBy("vector")
            .agg(merged.alias("found"))
        )
    return results.select(
        F.col("vector").alias(vector), F.col("found.id").alias("nearest")
    )


def _search_region(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    bounds: np.ndarray | float = math.inf,
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's neighbours in one region and its k-th squared distance (infinite if fewer were found)."""
    candidates = candidates.sort_by("id")
    distances = np.full((len(queries), k), math.inf)
    indices = np.zeros((len(queries), k), int)
    if len(queries) and len(candidates):
        _knn_search(
            _to_matrix(candidates), _to_matrix(queries), bounds, distances, indices
        )
    is_found = np.isfinite(distances)
    entries = pa.StructArray.from_arrays(
        [distances[is_found], candidates["id"].to_numpy()[indices[is_found]]],
        ["distance", "id"],
    )
    neighbours = pa.ListArray.from_arrays(
        np.concatenate([[0], is_found.sum(axis=1).cumsum()]), entries
    )
    return (
        pa.table({"vector": queries["vector"], "found": neighbours}),
        distances[:, -1],
    )


def _knn_search(
    points: np.ndarray,
    queries: np.ndarray,
    bounds: np.ndarray | float,
    distances: np.ndarray,
    indices: np.ndarray,
) -> None:
    """Fill ``distances`` (squared, ascending) and ``indices`` with each query's nearest points within its bound."""
    tree = _build_kd_tree(points, _tree_depth(len(points), _TILE_ROWS))
    points_by_leaf = dict(
        _group_by_label(_assign_leaves(tree, points), np.arange(len(points)))
    )

    def scan_leaves(query_indices: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, group in _group_by_label(leaves, query_indices):
            if leaf not in points_by_leaf:
                continue
            point_idx = points_by_leaf[leaf]
            for chunk in np.array_split(
                group, math.ceil(len(group) / _QUERY_CHUNK_SIZE)
            ):
                diffs = queries[chunk, None, :] - points[None, point_idx, :]
                candidate_distances = np.hstack(
                    [distances[chunk], np.einsum("qpd,qpd->qp", diffs, diffs)]
                )
                candidate_indices = np.hstack(
                    [indices[chunk], np.broadcast_to(point_idx, diffs.shape[:2])]
                )
                nearest = np.argsort(candidate_distances, axis=1)[
                    :, : distances.shape[1]
                ]
                distances[chunk] = np.take_along_axis(
                    candidate_distances, nearest, axis=1
                )
                indices[chunk] = np.take_along_axis(candidate_indices, nearest, axis=1)

    query_leaves = _assign_leaves(tree, queries)
    scan_leaves(np.arange(len(queries)), query_leaves)
    query_idx, leaf_ids = _find_candidate_leaves(
        tree, queries, np.minimum(bounds, distances[:, -1])
    )
    is_other_leaf = leaf_ids != query_leaves[query_idx]
    scan_leaves(query_idx[is_other_leaf], leaf_ids[is_other_leaf])


def _build_kd_tree(points: np.ndarray, depth: int) -> KDTree:
    """Build a k-d tree of ``depth`` levels, splitting each node at the median of its widest axis.

    Values above the split threshold go to the right child.
    """
    tree, node = [], np.zeros(len(points), int)
    for level in range(depth):
        axes = np.zeros(2**level, int)
        thresholds = np.full(2**level, math.inf)
        for index, node_points in _group_by_label(node, points):
            sorted_coords = np.sort(node_points, axis=0)
            iqr = (
                sorted_coords[3 * len(node_points) // 4]
                - sorted_coords[len(node_points) // 4]
            )
            axes[index] = np.argmax(
                iqr if iqr.any() else sorted_coords[-1] - sorted_coords[0]
            )
            values = sorted_coords[:, axes[index]]
            thresholds[index] = values[
                min(
                    (len(node_points) - 1) // 2, np.searchsorted(values, values[-1]) - 1
                )
            ]
        tree.append((axes, thresholds))
        node = 2 * node + (
            points[np.arange(len(points)), axes[node]] > thresholds[node]
        )
    return tree


def _assign_leaves(tree: KDTree, points: np.ndarray) -> np.ndarray:
    node = np.zeros(len(points), int)
    for axes, thresholds in tree:
        node = 2 * node + (
            points[np.arange(len(points)), axes[node]] > thresholds[node]
        )
    return node


def _find_candidate_leaves(
    tree: KDTree, queries: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, leaf) pairs whose squared query-to-box distance is within the bound, sorted by query."""
    query_idx = np.arange(len(queries))
    node = np.zeros(len(queries), int)
    offsets = np.zeros(queries.shape)
    for axes, thresholds in tree:
        split_offset = queries[query_idx, axes[node]] - thresholds[node]
        far_offsets = offsets.copy()
        far_offsets[np.arange(len(query_idx)), axes[node]] = split_offset
        crosses_split = (
            np.einsum("qd,qd->q", far_offsets, far_offsets) <= bounds[query_idx]
        )
        query_idx = np.concatenate([query_idx, query_idx[crosses_split]])
        offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        node = np.concatenate(
            [
                2 * node + (split_offset > 0),
                (2 * node + (split_offset <= 0))[crosses_split],
            ]
        )
    order = np.argsort(query_idx, kind="stable")
    return query_idx[order], node[order]


def _group_by_label(
    labels: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(
        unique_labels.tolist(), np.split(values[order], starts[1:]), strict=False
    )


def _tree_depth(n_rows: int, leaf_size: int) -> int:
    return math.ceil(math.log2(max(n_rows / leaf_size, 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
