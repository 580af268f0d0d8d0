"""Ordering operators: consecutive row numbering, top-k selection and the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns, constant
from foldwright.runtime import checkpoint

# Up to this rank, Spark prunes each group before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
_RANK_PUSHDOWN_LIMIT = 1000
_TOP_K_SALTS = 1024


def sort_and_number(
    df: DataFrame,
    order_by: Sequence[ColumnRef],
    output_col: str = "row_id",
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers sorted by ``order_by``, which should have no ties.

    Rows are range-partitioned and numbered within each partition; only one summary row per partition is collected
    to compute the global offsets. The sorted rows are checkpointed, so executor loss cannot change the numbering.
    """
    sorted_df = df.repartitionByRange(*columns(order_by)).sortWithinPartitions(
        *columns(order_by)
    )
    checkpointed = checkpoint(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        checkpointed.groupBy("_part").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_number = start
    for partition_id, row_count, min_id in partition_stats:
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    row_number = F.col("_serial") + F.get(constant(offsets, "array<bigint>"), "_part")
    return checkpointed.withColumn(output_col, row_number).drop("_part", "_serial")


def rank_report(
    df: DataFrame,
    order_by: Sequence[ColumnRef],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers to a small DataFrame, such as a report with one row per feature or model.

    Each group is sorted in a single task. For tables that grow with the data, use :func:`sort_and_number`.
    """
    return df.withColumn(
        output_col,
        F.row_number().over(
            Window.partitionBy(*columns(by)).orderBy(*columns(order_by))
        ),
    )


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnRef],
    k: int,
    by: Sequence[str] = (),
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, overall or per group, with an optional 1-based ``rank`` column.

    Each task keeps only its local top ``k`` before the final sort, so large or skewed groups are safe.
    """
    if not by:
        top_rows = df.orderBy(*columns(order_by)).limit(k)
        return rank_report(top_rows, order_by, rank) if rank else top_rows
    if k > _RANK_PUSHDOWN_LIMIT:
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*columns(df.columns)), F.lit(_TOP_K_SALTS))
        )
        df = (
            rank_report(salted, order_by, "_rank", [*by, "_salt"])
            .where(F.col("_rank") <= k)
            .drop("_salt", "_rank")
        )
    top_rows = rank_report(df, order_by, "_rank", by).where(F.col("_rank") <= k)
    return top_rows.withColumnRenamed("_rank", rank) if rank else top_rows.drop("_rank")


def get_latest_records(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Tied rows must be exact duplicates.

    Applying ``max_by`` per column allows map-side aggregation and lets Spark prune unused columns.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    latest_values = [
        F.max_by(column(name), column(order_col)).alias(name) for name in value_cols
    ]
    return (
        df.groupBy(*columns(keys))
        .agg(F.max(column(order_col)).alias(order_col), *latest_values)
        .select(*columns(df.columns))
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group. Only the key columns are read."""
    group_sizes = df.groupBy(*columns(keys)).agg(F.count("*").alias("_rows"))
    largest = group_sizes.select("_rows").orderBy(F.desc("_rows")).first()
    return largest[0] if largest else 0
