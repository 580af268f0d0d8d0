"""Connected components of an edge list with integer node ids, computed by local contraction.

Each task runs union-find on a bounded partition of the edges and assigns a local root to each of its nodes. A node
that appears in several partitions produces edges between its local roots, and only these contracted edges go to the
next pass. The edge count shrinks with every pass, and a star of any size leaves at most one edge per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.llm.batches import GOLDEN_RATIO_64
from foldwright.llm.frames import partition_count, task_count
from foldwright.operators.joins import lookup_join
from foldwright.runtime import checkpoint

# 16 MB of edges.
LINKS_PER_TASK = 1_000_000
# Size of a Spark row holding two ids.
_PAIR_BYTES = 24


def connected_components(links: DataFrame) -> DataFrame:
    """Return each node ``id`` in the edges (``a``, ``b``) with its ``component``, the smallest reachable id.

    Duplicate edges and self-loops have no effect, and edges with a null endpoint are ignored. Edge direction does not
    affect the result, but fewer passes are needed if ``a`` is the higher-degree endpoint.
    """
    links = checkpoint(
        links.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()
    )
    n_edges = links.count()
    roots = _roots(links, task_count(links, n_edges, LINKS_PER_TASK))
    min_ids = roots.groupBy("root").agg(F.min("id").alias("component"))
    return checkpoint(
        lookup_join(roots, min_ids, ["root"], max_bytes=n_edges * _PAIR_BYTES).select(
            "id", "component"
        )
    )


def _roots(links: DataFrame, tasks: int) -> DataFrame:
    """Map each ``id`` to the ``root`` of its component.

    Range partitioning colocates a node's edges unless they overflow a partition.
    """
    schema = "id long, root long, rank long"
    if tasks == 1:
        # Base case: a single task needs no range partitioning and leaves no cross-partition edges.
        return checkpoint(
            links.repartition(1).mapInArrow(_find_local_roots, schema).drop("rank")
        )
    local_roots = links.repartitionByRange(tasks, "a", "b").mapInArrow(
        _find_local_roots, schema
    )
    min_rank_root = F.min_by("root", "rank").alias("root")
    nodes = checkpoint(
        local_roots.groupBy("id").agg(min_rank_root, F.collect_set("root").alias("all"))
    )
    root_edges = checkpoint(
        nodes.select(F.col("root").alias("a"), F.explode("all").alias("b"))
        .where("a != b")
        .distinct()
    )
    roots = nodes.select("id", "root")
    n_root_edges = root_edges.count()
    if not n_root_edges:
        return roots
    merged_roots = _roots(
        root_edges, partition_count(n_root_edges, LINKS_PER_TASK)
    ).toDF("root", "merged")
    joined = lookup_join(
        roots, merged_roots, ["root"], max_bytes=2 * n_root_edges * _PAIR_BYTES
    )
    return joined.select("id", F.coalesce("merged", "root").alias("root"))


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, attaching higher-ranked roots to lower-ranked ones with path compression."""
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    ranks, first_indices, endpoints = np.unique(
        _rank(edges), return_index=True, return_inverse=True
    )
    ids = edges.ravel()[first_indices]
    parent = np.arange(len(ranks))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"id": ids, "root": ids[parent], "rank": ranks[parent]})


def _rank(ids: np.ndarray) -> np.ndarray:
    """Rank ids by a bijective hash. With raw ids, a chain of increasing ids could shrink by only one node per pass."""
    mixed = ids.view(np.uint64) * GOLDEN_RATIO_64
    return ((mixed ^ mixed >> 32) * GOLDEN_RATIO_64).view(np.int64)
