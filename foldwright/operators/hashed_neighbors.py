"""Approximate nearest neighbour search for high-dimensional vectors, using locality-sensitive hashing (LSH).

Each hash table assigns vectors to buckets by random hyperplane hashing, and rows are compared only within a bucket.
The hyperplanes pass through the centroid of the rows that they split. An oversized bucket is rehashed around its own
centroid, so even a dense cluster is split by locality rather than at random.

The number of tables needed depends on the data. Tables are added until the recall on a sample of rows, measured
against an exact search, reaches the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column
from foldwright.functions.seeded import DEFAULT_SEED, choice
from foldwright.operators.cleaning import sample_rows
from foldwright.operators.joins import (
    DimensionTable,
    lookup_join,
    with_group_aggregates,
)
from foldwright.operators.ordering import top_k
from foldwright.runtime import checkpoint, repartition_by_key

ROWS_PER_BUCKET = 1024
# Number of rows sampled to estimate recall. They are broadcast and compared with every row in their groups.
RECALL_SAMPLE_SIZE = 512
# Tables are built in small batches, since each table shuffles one copy of the vectors.
FIRST_TABLES, MOST_TABLES_AT_ONCE = 4, 16
# Buckets that are still oversized after this many rounds of hashing are split by row id instead.
_MAX_REHASHES = 8
_COMPARISON_BATCH_ROWS = 4096
_BUCKET_KEY = ("group", "table", "bucket")
_NEIGHBOR_SCHEMA = "id long, neighbor long, distance double"


@dataclass(frozen=True)
class NeighborSearchResult:
    """Each row's ``id`` and ``neighbors`` (nearest first), the number of hash tables used, and the estimated recall."""

    neighbors: DataFrame
    n_tables: int
    recall: float


def find_lsh_neighbors(
    df: DataFrame,
    row_id: str,
    vector: str,
    k: int,
    within: str | None = None,
    min_recall: float = 0.95,
    bucket_rows: int = ROWS_PER_BUCKET,
    max_tables: int = 4096,
    seed: int = DEFAULT_SEED,
) -> NeighborSearchResult:
    """Find each row's ``k`` approximate nearest neighbours by Euclidean distance, optionally ``within`` its group.

    If there are fewer than ``k`` other rows, all are returned. Recall is the fraction of returned neighbours that are
    no farther than the true k-th nearest. A group that fits in one bucket is searched exactly. Ids must be unique
    integers, and vectors finite and of equal length; duplicate vectors are each other's nearest neighbours.
    Raises ValueError if ``min_recall`` is not reached with ``max_tables`` tables.
    """
    if bucket_rows <= 4 * k:
        raise ValueError("a bucket must hold more than four times k rows")
    group = F.xxhash64(column(within)) if within else F.lit(0).cast("bigint")
    # Adding zero normalises -0.0 to 0.0, so that both have the same hash.
    values = F.transform(column(vector), lambda x: x.cast("double") + 0.0)
    rows = df.select(
        column(row_id).cast("bigint").alias("id"),
        group.alias("group"),
        values.alias("vector"),
    )
    rows = rows.withColumn("spot", F.xxhash64("vector"))
    # Keep at most k + 1 rows per duplicate vector, which is enough to give every row its k neighbours.
    points = checkpoint(top_k(rows, ["id"], k + 1, by=["group", "spot"], rank="copy"))
    points = with_group_aggregates(points, ["group"], {"group_size": F.count("*")})

    kth_distances = _sample_exact_kth_distances(
        points.where(F.col("group_size") > bucket_rows), k, seed
    )
    candidates = _get_fallback_candidates(points, k)
    n_tables = 0
    n_new_tables = FIRST_TABLES
    while n_new_tables:
        tables = range(n_tables, n_tables + n_new_tables)
        candidates = checkpoint(
            _top_k_neighbors(
                candidates.union(_search_tables(points, tables, k, bucket_rows, seed)),
                k,
            )
        )
        n_tables = tables.stop
        recall = _estimate_recall(candidates, kth_distances)
        n_new_tables = _estimate_additional_tables(n_tables, recall, min_recall)
        if n_new_tables and n_tables >= max_tables:
            raise ValueError(
                f"{n_tables} tables reach a recall of only {recall:.2f}; allow more, or larger buckets"
            )

    sorted_neighbors = F.sort_array(F.collect_list(F.struct("distance", "neighbor")))[
        "neighbor"
    ]
    neighbor_lists = candidates.groupBy("id").agg(
        F.concat(F.array("id"), sorted_neighbors).alias("nearest")
    )
    lists_by_vector = (
        points.where(F.col("copy") == 1)
        .join(neighbor_lists, "id")
        .select("group", "spot", "nearest")
    )
    neighbors = F.coalesce(
        F.slice(F.array_remove("nearest", F.col("id")), 1, k), F.array()
    )
    joined = lookup_join(rows.drop("vector"), lists_by_vector, ["group", "spot"])
    return NeighborSearchResult(
        joined.select("id", neighbors.alias("neighbors")), n_tables, recall
    )


def assign_lsh_buckets(
    points: DataFrame, tables: range, bucket_rows: int, seed: int
) -> DataFrame:
    """Replicate each point per hash ``table`` and assign its ``bucket``. Small groups need only the first table."""
    replicas = points.withColumn("table", F.explode(F.lit(list(tables))))
    replicas = replicas.where(
        (F.col("table") == 0) | (F.col("group_size") > bucket_rows)
    )
    replicas = replicas.select(
        "id", "vector", "group", "table", F.lit(0).cast("bigint").alias("bucket")
    )
    for level in range(_MAX_REHASHES + 1):
        centroid = vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias(
            "centre"
        )
        bucket_stats = replicas.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), centroid
        )
        oversized = DimensionTable(
            bucket_stats.where(F.col("size") > bucket_rows), _BUCKET_KEY
        )
        if oversized.table.isEmpty():
            break
        # Bucket sizes are uneven, so target half the limit.
        n_splits = F.ceil(2 * F.col("size") / bucket_rows)
        if level < _MAX_REHASHES:
            hash_code = _hyperplane_hash(F.ceil(F.log2(n_splits)), [seed, level])
        else:
            hash_code = choice(n_splits, seed, "bucket", "table", "id")
        bucket = F.when(F.isnull("size"), F.col("bucket")).otherwise(
            F.xxhash64("bucket", hash_code)
        )
        replicas = (
            oversized.attach(replicas)
            .withColumn("bucket", bucket)
            .drop("size", "centre")
        )
    return replicas


def _hyperplane_hash(n_planes: Column, entropy: list[int]) -> Column:
    """Hash each vector to one bit per hyperplane, using its table's first ``n_planes`` planes through ``centre``."""

    @F.arrow_udf("long")
    def hash_vectors(
        vectors: pa.Array, centroids: pa.Array, tables: pa.Array, n_bits: pa.Array
    ) -> pa.Array:
        codes = np.zeros(len(vectors), np.int64)
        tables = tables.to_numpy()
        n_bits = n_bits.fill_null(0).to_numpy()
        for table in np.unique(tables[n_bits > 0]):
            mask = (tables == table) & (n_bits > 0)
            offsets = _to_matrix(vectors.filter(mask)) - _to_matrix(
                centroids.filter(mask)
            )
            planes = np.random.default_rng([*entropy, table]).normal(
                size=(n_bits[mask].max(), offsets.shape[1])
            )
            codes[mask] = (offsets @ planes.T > 0) @ (1 << np.arange(len(planes)))
        return pa.array(codes & (1 << n_bits) - 1)

    return hash_vectors("vector", "centre", "table", n_planes)


def _search_tables(
    points: DataFrame, tables: range, k: int, bucket_rows: int, seed: int
) -> DataFrame:
    buckets = repartition_by_key(
        assign_lsh_buckets(points, tables, bucket_rows, seed), _BUCKET_KEY
    ).groupBy(*_BUCKET_KEY)
    return buckets.applyInArrow(
        lambda bucket: _brute_force_knn(bucket, bucket, k), _NEIGHBOR_SCHEMA
    )


def _get_fallback_candidates(points: DataFrame, k: int) -> DataFrame:
    """Pair each point with its group's first k + 1 rows, so points in sparse buckets still get enough candidates."""
    fallbacks = (
        top_k(points, ["id"], k + 1, by=["group"])
        .select("group", "id", "vector")
        .toDF("group", "neighbor", "far")
    )
    squared_diffs = F.zip_with("vector", "far", lambda x, y: (x - y) * (x - y))
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
    return (
        lookup_join(points, fallbacks, ["group"])
        .where("id != neighbor")
        .select("id", "neighbor", distance)
    )


def _sample_exact_kth_distances(
    points: DataFrame, k: int, seed: int
) -> DataFrame | None:
    """Return each sampled point's exact squared distance to its k-th nearest neighbour, or None for empty input."""
    queries = (
        sample_rows(points, RECALL_SAMPLE_SIZE, ["id"], seed)
        .select("id", "group", "vector")
        .toArrow()
    )
    if not len(queries):
        return None
    broadcast_queries = points.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_groups = broadcast_queries.value["group"].to_numpy()
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_COMPARISON_BATCH_ROWS):
                groups = chunk["group"].to_numpy()
                for group in np.intersect1d(query_groups, groups):
                    candidates = pa.table(chunk.filter(groups == group))
                    yield from _brute_force_knn(
                        broadcast_queries.value.filter(query_groups == group),
                        candidates,
                        k,
                    ).to_batches()

    exact_knn = top_k(
        points.select("id", "group", "vector").mapInArrow(
            search_partition, _NEIGHBOR_SCHEMA
        ),
        ["distance"],
        k,
        by=["id"],
    )
    return checkpoint(exact_knn.groupBy("id").agg(F.max("distance").alias("radius")))


def _top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        candidates.repartition("id")
        .groupBy("id", "neighbor")
        .agg(F.min("distance").alias("distance"))
    )
    return top_k(deduplicated, ["distance", "neighbor"], k, by=["id"])


def _estimate_recall(candidates: DataFrame, kth_distances: DataFrame | None) -> float:
    if kth_distances is None:
        return 1.0
    is_true_neighbor = F.col("distance") <= F.col("radius") * (1 + 1e-12)
    return (
        candidates.join(F.broadcast(kth_distances), "id")
        .agg(F.avg(is_true_neighbor.cast("int")))
        .first()[0]
    )


def _estimate_additional_tables(n_tables: int, recall: float, min_recall: float) -> int:
    """Estimate how many tables to add next. Tables are independent, so the miss rate decays roughly geometrically."""
    if recall >= min_recall:
        return 0
    n_required = (
        n_tables * math.log(max(1 - min_recall, 1e-9)) / math.log1p(-max(recall, 1e-9))
    )
    return min(max(math.ceil(n_required) - n_tables, FIRST_TABLES), MOST_TABLES_AT_ONCE)


def _brute_force_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the nearest candidates for each query as rows of ``_NEIGHBOR_SCHEMA``, excluding self-matches.

    One matrix product ranks the candidates, and squared distances are then computed directly for the top k + 1.
    """
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_vectors, candidate_vectors = (
        _to_matrix(table["vector"].combine_chunks()) for table in (queries, candidates)
    )
    centroid = candidate_vectors.mean(axis=0)
    scores = (
        np.square(candidate_vectors - centroid).sum(axis=1)
        - 2 * (query_vectors - centroid) @ (candidate_vectors - centroid).T
    )
    top_indices = np.argpartition(scores, min(k, len(candidate_vectors) - 1), axis=1)[
        :, : k + 1
    ]
    query_index = np.repeat(np.arange(len(query_vectors)), top_indices.shape[1])
    neighbor_index = top_indices.ravel()
    distances = np.square(
        query_vectors[query_index] - candidate_vectors[neighbor_index]
    ).sum(axis=1)
    pairs = pa.table(
        {
            "id": query_ids[query_index],
            "neighbor": candidate_ids[neighbor_index],
            "distance": distances,
        }
    )
    return pairs.filter(query_ids[query_index] != candidate_ids[neighbor_index])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
