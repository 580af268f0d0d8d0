"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns
from foldwright.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_valid_text(col: ColumnRef) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(col).cast("string")), F.lit(""))


def word_count(col: ColumnRef) -> Column:
    """Count the words in a column, delimited by ASCII whitespace."""
    return F.regexp_count(to_valid_text(col), F.lit(WORD_PATTERN)).cast("long")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return F.struct(*columns(df.columns)).alias("row")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into top-level columns."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def partition_count(total: int | None, per_partition: int) -> int:
    """Return the number of partitions (at least one) needed to hold at most ``per_partition`` each."""
    return max(1, -(-(total or 0) // per_partition))


def task_count(df: DataFrame, total: int | None, per_task: int) -> int:
    """Like :func:`partition_count`, but at least one per core. Use when partitioning does not affect the result."""
    return max(
        partition_count(total, per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def hash_partition_id(n_partitions: Column | int, *keys: ColumnRef) -> Column:
    """Hash the keys to a partition id below ``n_partitions``. Deterministic, so task retries assign rows identically."""
    return F.pmod(F.xxhash64(*columns(keys)), F.lit(n_partitions)).cast("int")


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and remove its upstream shuffle files immediately instead of at a later garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting at creation, so derive a new one.
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
