"""Exact top-k inner product search with block-max pruning.

Each vector dimension is treated as a term. Documents with adjacent ids are grouped into blocks, each storing a forward
index (its vectors) and the maximum and minimum weight of every term. These give an upper bound on a query's score for
any document in the block. Blocks are scored in descending order of bound until a bound falls below the k-th best score.

Neither input has to fit on one machine. Documents are partitioned into segments and queries into groups. Each task
searches one segment for one group and emits at most k hits per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foldwright.functions.columns import ColumnRef, column, index_range
from foldwright.functions.numeric import is_finite
from foldwright.llm.batches import run_offsets
from foldwright.llm.frames import hash_partition_id, partition_count, task_count
from foldwright.operators.ordering import sort_and_number, top_k

# Maximum number of vector components per task from each input.
TILE_VALUES = 2**22
DOCS_PER_BLOCK = 32
# Maximum number of (query, block) pairs searched in one batch.
MAX_BOUNDS_PER_BATCH = 2**19
# Integer sums below this limit are exact in float64. Larger sums are computed with Python integers.
_EXACT_FLOAT_LIMIT = 2.0**52
_INT64_INFO = np.iinfo(np.int64)
# Relative margin added to the upper bounds so that floating-point rounding cannot underestimate them.
_ROUNDING_MARGIN = 1e-9


def quantize(vector: ColumnRef, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, as doubles to avoid overflow; null if any is null or non-finite."""
    scaled = F.transform(column(vector), lambda x: x.cast("double") * scale)
    floors = F.transform(
        scaled, lambda x: F.when(F.abs(x) < _EXACT_FLOAT_LIMIT, F.floor(x)).otherwise(x)
    )
    return F.when(F.forall(scaled, is_finite), floors)


def top_k_search(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    skip_own: bool = True,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents per query as ``query_id``, 1-based ``rank``, ``key`` and ``score``.

    Both inputs need an integer ``key`` and an array ``vector`` of integer values of any sign and magnitude. Ties are
    broken by ascending key. ``skip_own`` excludes documents with the same key as the query. Shorter vectors are
    zero-padded. Duplicate documents produce separate hits, while queries are deduplicated. Rows with a null key, a null
    vector, or a null or non-finite component are ignored. The search fails only if a returned score overflows a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (docs, queries)
    )
    kind = "long" if is_integral else "double"
    docs, queries = (
        _filter_valid_vectors(docs, key, vector, kind),
        _filter_valid_vectors(queries, key, vector, kind).distinct(),
    )
    (n_docs, doc_terms), (n_queries, query_terms) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (docs, queries)
    )
    n_terms = max(min(doc_terms or 0, query_terms or 0), 1)
    n_segments = task_count(docs, n_docs * n_terms, TILE_VALUES)
    n_groups = partition_count(n_queries * (n_terms + k), TILE_VALUES)

    segmented_docs = _assign_segments(docs, n_segments, k)
    grouped_queries = queries.withColumn("group", hash_partition_id(n_groups, "id"))
    tile = (F.col("group") * n_segments + F.col("segment")).alias("tile")
    replicated = [
        segmented_docs.withColumn(
            "group", F.explode(index_range(F.lit(n_groups)))
        ).withColumn("is_query", F.lit(False)),
        grouped_queries.withColumn(
            "segment", F.explode(index_range(F.lit(n_segments)))
        ).withColumn("is_query", F.lit(True)),
    ]
    tiles = (
        replicated[0]
        .unionByName(replicated[1])
        .select(tile, "is_query", "id", F.slice("vector", 1, n_terms).alias("vector"))
    )

    def search_tile(rows: pa.Table) -> pa.Table:
        index = BlockIndex(
            *_to_dense_matrix(rows.filter(pc.invert(rows["is_query"])), n_terms)
        )
        query_ids, weights = _to_dense_matrix(rows.filter(rows["is_query"]), n_terms)
        hits = [np.zeros((4, 0), np.int64)]
        for start in range(0, len(query_ids), index.queries_at_once):
            batch = slice(start, start + index.queries_at_once)
            query_idx, ids, scores = index.best(
                weights[batch], k, query_ids[batch] if skip_own else None
            )
            clipped = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
            hits.append(
                np.array(
                    [
                        query_ids[batch][query_idx],
                        ids,
                        clipped,
                        np.sign(scores - clipped),
                    ],
                    np.int64,
                )
            )
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "id", "score", "overflow"]
        )

    by_tile = tiles.repartitionById(n_segments * n_groups, "tile").groupBy("tile")
    hits = by_tile.applyInArrow(
        search_tile, "query_id long, id long, score long, overflow long"
    )
    top_hits = top_k(
        hits,
        [F.desc("overflow"), F.desc("score"), "id"],
        k,
        by=["query_id"],
        rank="rank",
    )
    overflow_error = F.raise_error(
        F.format_string(
            "the score of %d for query %d does not fit a long", "id", "query_id"
        )
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(overflow_error)
    return top_hits.select(
        "query_id", "rank", F.col("id").alias(key), score.alias("score")
    )


class BlockIndex:
    """Block-max index over one segment's documents, sorted by ascending id, in blocks of ``DOCS_PER_BLOCK``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Pad the last block by repeating its last document, which leaves its per-term min and max unchanged.
        slots = np.arange(len(ids) + -len(ids) % DOCS_PER_BLOCK).reshape(
            -1, DOCS_PER_BLOCK
        )
        doc_idx = np.minimum(slots, len(ids) - 1)
        self.is_filled = slots < len(ids)
        self.ids = ids[doc_idx]
        self.forward = vectors[doc_idx]
        self.extremes = np.hstack(
            [self.forward.max(axis=1), self.forward.min(axis=1)]
        ).astype(np.float64)
        self.magnitudes = np.abs(self.extremes).max(axis=1)
        self.queries_at_once = max(MAX_BOUNDS_PER_BATCH // max(len(slots), 1), 1)

    def best(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return each query's top ``k`` documents, best first, as arrays of query index, document id and score.

        Each query visits blocks in its own order and terminates independently. Queries advance in lockstep, so one
        matrix multiplication scores a block for all queries that reach it in the same step.
        """
        bounds = self.upper_bounds(queries)
        order = np.argsort(-bounds, axis=1)
        top_hits, kth_score = [np.zeros(0, np.int64)] * 3, np.full(
            (len(queries), 1), -np.inf
        )
        for batch in _iter_doubling_slices(order.shape[1]):
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            query_idx, offsets = np.nonzero(
                np.take_along_axis(bounds, order[:, batch], axis=1) >= kth_score
            )
            if not len(query_idx):
                break
            blocks = order[:, batch][query_idx, offsets]
            block_scores = self.score_blocks(blocks, queries, query_idx)
            pairs, slots = np.nonzero(
                block_scores.astype(np.float64) >= kth_score[query_idx]
            )
            candidates = (
                query_idx[pairs],
                self.ids[blocks[pairs], slots],
                block_scores[pairs, slots],
            )
            is_valid = self.is_filled[blocks[pairs], slots]
            if excluded_ids is not None:
                is_valid &= candidates[1] != excluded_ids[candidates[0]]
            query_idx, ids, scores = (
                np.append(old, new[is_valid])
                for old, new in zip(top_hits, candidates, strict=True)
            )
            ranked = np.lexsort((ids, -scores, query_idx))
            ranks = np.arange(len(ranked)) - np.searchsorted(
                query_idx[ranked], query_idx[ranked]
            )
            top_hits, kth_idx = [
                field[ranked[ranks < k]] for field in (query_idx, ids, scores)
            ], ranked[ranks == k - 1]
            kth_score[query_idx[kth_idx], 0] = scores[kth_idx]
        return top_hits

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Bound the score per (query, block), using term maxima for positive weights and minima for negative ones."""
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(
            np.float64
        )
        return weights @ self.extremes.T + _ROUNDING_MARGIN * np.outer(
            np.abs(weights).sum(axis=1), self.magnitudes
        )

    def score_blocks(
        self, blocks: np.ndarray, queries: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the exact score of every document in the block for each (block, query index) pair."""
        weights = queries.astype(np.float64)
        fits_float = (
            self.magnitudes[blocks] * np.abs(weights).sum(axis=1)[query_idx]
            < _EXACT_FLOAT_LIMIT
        )
        scores = np.zeros((len(blocks), DOCS_PER_BLOCK), np.int64)
        by_block = np.flatnonzero(fits_float)[np.argsort(blocks[fits_float])]
        for start, stop in pairwise(run_offsets(blocks[by_block]).tolist()):
            pairs = by_block[start:stop]
            scores[pairs] = weights[query_idx[pairs]] @ self.forward[blocks[pairs[0]]].T
        if fits_float.all():
            return scores
        scores = scores.astype(object)
        to_python_ints = np.frompyfunc(int, 1, 1)
        for pair in np.flatnonzero(~fits_float):
            scores[pair] = to_python_ints(self.forward[blocks[pair]]) @ to_python_ints(
                queries[query_idx[pair]]
            )
        return scores


def _iter_doubling_slices(n_blocks: int) -> Iterator[slice]:
    """Yield slices of 1, 2, 4, ... up to 512 blocks, so early exits waste little and long searches need few calls."""
    start, size = 0, 1
    while start < n_blocks:
        yield slice(start, start + size)
        start, size = start + size, min(2 * size, 512)


def _assign_segments(docs: DataFrame, n_segments: int, k: int) -> DataFrame:
    """Add a ``segment`` column by distributing whole blocks round-robin.

    Blocks are based on row number in id order, so gaps between ids do not separate adjacent documents and heavily
    duplicated ids do not cause skew. Identical rows are capped at ``k``, since no query can return more.
    """
    candidates = top_k(docs, ["id"], k, by=["id", "vector"])
    numbered = sort_and_number(candidates, ["id", F.xxhash64("vector")], "place")
    block = F.floor(F.col("place") / DOCS_PER_BLOCK)
    return numbered.select(
        "id", "vector", (block % n_segments).cast("int").alias("segment")
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str, kind: str) -> DataFrame:
    rows = df.select(
        column(key).cast("long").alias("id"),
        column(vector).cast(f"array<{kind}>").alias("vector"),
    )
    return rows.where(F.col("id").isNotNull() & F.forall("vector", is_finite))


def _to_dense_matrix(rows: pa.Table, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a zero-padded matrix."""
    rows = rows.sort_by("id")
    components = pc.list_flatten(rows["vector"]).to_numpy()
    matrix = np.zeros((rows.num_rows, n_terms), components.dtype)
    has_value = (
        np.arange(n_terms) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = components
    return rows["id"].to_numpy(), matrix
