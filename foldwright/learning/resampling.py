"""Augment a training set with SMOTE oversampling or pseudo-labelling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns, named, index_range
from foldwright.functions.numeric import (
    all_not_null,
    clip,
    finite,
    population_std,
    row_sum,
)
from foldwright.functions.seeded import DEFAULT_SEED, choice, uniform
from foldwright.operators.hashed_neighbors import (
    ROWS_PER_BUCKET,
    NeighborSearchResult,
    find_lsh_neighbors,
)
from foldwright.operators.joins import (
    DimensionTable,
    semi_join,
    lookup_join,
    with_group_aggregates,
)
from foldwright.operators.nearest import nearest_vectors
from foldwright.operators.ordering import sort_and_number
from foldwright.operators.projection import drop_missing
from foldwright.runtime import checkpoint, repartition_by_key

_SAMPLES_PER_TASK = 2_000_000
_SAMPLES_PER_BATCH = 10_000


def smote(
    df: DataFrame,
    row_id: str,
    label: str,
    numeric: Sequence[str],
    ratio: Fraction = Fraction(4, 5),
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic rows to bring the minority class of a binary label up to ``ratio`` of the majority class.

    Each row is interpolated at a random fraction ``gap`` between a random minority row (``base_id``) and one of its
    exact ``k`` nearest minority neighbors (``neighbor_id``). Distances use the ``numeric`` columns scaled by their
    standard deviations. Other columns are copied from the base row. Rows with a missing numeric value or label are
    excluded. ``sample_no`` starts at 1.
    """
    valid_df = drop_missing(df, [label, *numeric])
    class_counts = (
        valid_df.groupBy(column(label))
        .count()
        .orderBy("count", column(label))
        .limit(3)
        .collect()
    )
    if len(class_counts) > 2:
        raise ValueError(f"{label} has more than two classes")
    (minority_label, n_minority), (_, n_majority) = (
        class_counts if len(class_counts) == 2 else ((None, 0), (None, 0))
    )
    n_synthetic = (
        max(math.floor(ratio * n_majority) - n_minority, 0) if n_minority >= 2 else 0
    )

    (stds,) = valid_df.agg(*map(population_std, numeric)).collect()
    scaled_vector = F.array(
        *(
            column(name) / (std or 1.0) + 0.0
            for name, std in zip(numeric, stds, strict=True)
        )
    )
    minority_df = sort_and_number(
        valid_df.where(column(label) == minority_label).withColumn(
            "_at", scaled_vector
        ),
        [row_id],
        "_index",
    )
    base_df = lookup_join(
        minority_df, nearest_vectors(minority_df, row_id, "_at", k + 1), ["_at"]
    ).drop("_at")

    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_synthetic // _SAMPLES_PER_TASK
    )
    sample_ids_df = spark.range(1, n_synthetic + 1, numPartitions=n_partitions).toDF(
        "sample_no"
    )
    sampled_df = lookup_join(
        sample_ids_df.withColumn(
            "_index", choice(max(n_minority, 1), seed, "base", "sample_no")
        ),
        base_df,
        ["_index"],
    )
    neighbor_ids = F.slice(
        F.array_remove("nearest", column(row_id).cast("bigint")), 1, k
    )
    neighbor_id = F.get(
        neighbor_ids,
        choice(F.size(neighbor_ids), seed, "neighbor", "sample_no").cast("int"),
    )
    neighbors_df = minority_df.select(
        column(row_id).alias("neighbor_id"), F.struct(*columns(numeric)).alias("_far")
    )
    pairs_df = lookup_join(
        sampled_df.withColumn("neighbor_id", neighbor_id), neighbors_df, ["neighbor_id"]
    )

    gap = uniform(seed, "gap", "sample_no")
    interpolated = {
        name: column(name) + gap * (F.col("_far")[name] - column(name))
        for name in numeric
    }
    values = {
        name: interpolated.get(name, column(name))
        for name in df.columns
        if name != row_id
    }
    return pairs_df.select(
        "sample_no",
        column(row_id).alias("base_id"),
        "neighbor_id",
        gap.alias("gap"),
        *named(values),
    )


def smote_vectors(
    df: DataFrame,
    row_id: str,
    label: str,
    vector: str,
    k: int = 5,
    bucket_rows: int = ROWS_PER_BUCKET,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, NeighborSearchResult]:
    """Generate synthetic high-dimensional vectors to bring every class up to the size of the largest.

    Returns the synthetic rows and the neighbor search result. Each vector is interpolated at a random fraction ``gap``
    between a random row of its class (``base_id``) and one of that row's ``k`` nearest same-class neighbors found by
    LSH (``neighbor_id``). ``sample_no`` starts at 1 per class, and single-row classes are skipped. IDs must be unique,
    labels non-null, and vectors finite and of equal length.
    """
    input_df = df.select(
        column(row_id).cast("bigint"),
        column(label),
        column(vector).cast("array<double>"),
    )
    input_df = input_df.toDF("id", "label", "vector")
    indexed_df = sort_and_number(
        input_df.select("label", "id"), ["label", "id"], "index"
    )
    classes_df = indexed_df.groupBy("label").agg(
        F.count("*").alias("size"), F.min("index").alias("first_index")
    )
    classes_df = with_group_aggregates(
        classes_df, [], {"largest": F.max("size")}
    ).where("size > 1 AND size < largest")
    classes_df = checkpoint(
        classes_df.withColumn("wanted", F.col("largest") - F.col("size"))
    )
    minority_df = semi_join(input_df, classes_df, ["label"])
    search_result = find_lsh_neighbors(
        minority_df, "id", "vector", k, "label", bucket_rows=bucket_rows, seed=seed
    )

    batches_df = classes_df.withColumn(
        "lot", F.explode(index_range(F.ceil(F.col("wanted") / _SAMPLES_PER_BATCH)))
    )
    batch_offset = F.col("lot") * _SAMPLES_PER_BATCH
    sample_numbers = F.sequence(
        batch_offset + 1, F.least(batch_offset + _SAMPLES_PER_BATCH, "wanted")
    )
    sample_key = ("label", "sample_no")
    sample_ids_df = repartition_by_key(batches_df, ["label", "lot"]).withColumn(
        "sample_no", F.explode(sample_numbers)
    )
    sample_ids_df = sample_ids_df.select(
        *sample_key,
        (F.col("first_index") + choice(F.col("size"), seed, "base", *sample_key)).alias(
            "index"
        ),
    )

    sampled_df = lookup_join(
        sample_ids_df,
        indexed_df.drop("label").join(search_result.neighbors, "id"),
        ["index"],
    )
    neighbor_id = F.get(
        "neighbors",
        choice(F.size("neighbors"), seed, "neighbor", *sample_key).cast("int"),
    )
    pairs_df = checkpoint(
        sampled_df.select(
            *sample_key, F.col("id").alias("base_id"), neighbor_id.alias("neighbor_id")
        )
    )
    vector_lookup = DimensionTable(minority_df.select("id", "vector"), ["id"])
    pairs_df = vector_lookup.attach(
        vector_lookup.attach(pairs_df, ["base_id"]), ["neighbor_id"], suffix="_far"
    )
    pairs_df = pairs_df.withColumn("gap", uniform(seed, "gap", *sample_key))
    interpolated = F.zip_with(
        "vector",
        "vector_far",
        lambda base, neighbor: base + F.col("gap") * (neighbor - base),
    )
    lineage_cols = ("sample_no", "base_id", "neighbor_id", "gap")
    return (
        pairs_df.select(
            F.col("label").alias(label), *lineage_cols, interpolated.alias(vector)
        ),
        search_result,
    )


def pseudo_label(
    df: DataFrame,
    ids: Sequence[str],
    targets: Sequence[str],
    predictions: Sequence[str],
    threshold: float = 0.8,
) -> DataFrame:
    """Return the fully labelled rows, plus any others whose predictions are confident enough to use as labels.

    ``confidence`` is the mean of ``1 - 4p(1 - p)`` over the predictions clipped to [0, 1] and must exceed
    ``threshold``. ``is_pseudo`` flags the pseudo-labelled rows.
    """
    probs = [clip(finite(name), 0.0, 1.0) for name in predictions]
    is_pseudo = ~all_not_null(map(finite, targets))
    confidence = F.when(
        is_pseudo, row_sum(1 - 4 * prob * (1 - prob) for prob in probs) / len(probs)
    )
    labels = {
        name: F.when(is_pseudo, prob).otherwise(column(name))
        for name, prob in zip(targets, probs, strict=True)
    }
    labelled_df = df.select(
        *columns(ids),
        *named(labels),
        is_pseudo.alias("is_pseudo"),
        confidence.alias("confidence"),
    )
    return labelled_df.where(~F.col("is_pseudo") | (F.col("confidence") > threshold))
