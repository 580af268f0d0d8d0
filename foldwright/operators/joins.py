"""Skew-tolerant joins, for data where one join key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from foldwright.functions.columns import column, columns, named
from foldwright.functions.numeric import all_of, clip
from foldwright.functions.vectors import to_dense_array
from foldwright.operators.ordering import get_latest_records
from foldwright.runtime import checkpoint

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 250_000
# Only the most frequent keys are salted. Any other key then holds under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
MAX_SALTS = 20_000
_WORD_BYTES = 8


class DimensionTable:
    """A lookup table for joins with large fact tables, checkpointed once and sized to choose the join strategy.

    A small table is broadcast. Otherwise the hot keys of the fact table are salted across several tasks, and only
    their dimension rows are replicated. Spark's own skew join handling is not enough here, because it skips
    joins whose other side is an aggregate on the same key.

    Pass ``max_bytes`` if the table's size has a guaranteed upper bound, for example with one row per listed column.
    If that bound is within the broadcast threshold, the checkpoint and the size estimate are both skipped.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], max_bytes: int | None = None
    ):
        is_known_small = max_bytes is not None and max_bytes <= BROADCAST_BYTES
        self.keys = list(keys)
        self.table = table if is_known_small else checkpoint(table)
        self.is_small = (
            is_known_small or _estimate_table_bytes(self.table) <= BROADCAST_BYTES
        )

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str] | None = None,
        how: str = "left",
        suffix: str = "",
        match_nulls: bool = False,
        rows_per_task: int | None = None,
    ) -> DataFrame:
        """Join the dimension's non-key columns, renamed with ``suffix``, to ``facts``.

        ``on`` names the join keys in ``facts`` if they differ. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
        Lower ``rows_per_task`` when each fact row of a hot key also matches many dimension rows.
        """
        on = list(on or self.keys)
        keys = [f"_key_{index}" for index in range(len(on))]
        values = {
            name + suffix: column(name)
            for name in self.table.columns
            if name not in self.keys
        }
        table = self.table.select(
            *named(dict(zip(keys, columns(self.keys), strict=True))), *named(values)
        )
        join_condition = _build_join_condition(on, keys, match_nulls)
        if self.is_small:
            return facts.join(F.broadcast(table), join_condition, how).drop(*keys)

        hot_keys = checkpoint(
            _find_hot_keys(
                facts, on, min(rows_per_task or ROWS_PER_SALT, ROWS_PER_SALT)
            )
        )
        n_salts = F.col("_salts")
        # The partition id distinguishes duplicate rows and, unlike a random number, is stable across task retries.
        salt = F.pmod(
            F.xxhash64(*_hashable_columns(facts), F.spark_partition_id()), n_salts
        )
        salted = _with_salt_counts(facts, on, hot_keys).withColumn("_salt", salt)
        replicated = _with_salt_counts(table, keys, hot_keys).withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        joined = salted.drop("_salts").join(
            replicated.drop("_salts"),
            join_condition & (F.col("_salt") == F.col("_copy")),
            how,
        )
        return joined.drop(*keys, "_salt", "_copy")


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``table`` to ``facts`` through a single-use :class:`DimensionTable`."""
    return DimensionTable(table, on, max_bytes).attach(
        facts, how=how, match_nulls=match_nulls
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add each group's aggregates to all of its rows. Null is treated as a regular key value."""
    summary = df.groupBy(*columns(keys)).agg(*named(aggregates))
    if keys:
        return lookup_join(df, summary, keys, match_nulls=True)
    global_aggregates = summary.select(F.struct("*")).scalar()
    return df.withColumns({name: global_aggregates[name] for name in aggregates})


def enrich(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    suffix: str = "_right",
) -> DataFrame:
    """Equi-join two materialised tables, leaving the strategy to Spark. Conflicting ``other`` names get ``suffix``."""
    renames = {
        name: name + suffix
        for name in other.columns
        if name in df.columns and name not in on
    }
    return df.join(other.withColumnsRenamed(renames), list(on), how)


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key occurs in ``other``."""
    return lookup_join(df, other.select(*columns(on)).distinct(), on, how="semi")


def with_child_aggregates(
    parent: DataFrame, key: str, *children: tuple[DataFrame, str, Mapping[str, Column]]
) -> DataFrame:
    """Join aggregates of child tables, each given as (table, foreign key column, aggregates), to a parent table.

    Children are aggregated to the parent's grain first. Joining two of them directly would fan out their
    rows and inflate every sum. A parent row without children gets nulls.
    """
    for child, child_key, aggregates in children:
        parent = parent.join(
            child.groupBy(column(child_key).alias(key)).agg(*named(aggregates)),
            key,
            "left",
        )
    return parent


def lookup_pair(
    df: DataFrame, tables: Sequence[tuple[DataFrame, int]], key_a: str, key_b: str
) -> DataFrame:
    """Look up two components in descriptor tables, each given as (DataFrame of name and vector, vector width).

    Adds ``vector_a`` and ``vector_b``, the concatenated vectors from all tables with zeros for unmatched names, and
    ``known_a`` and ``known_b``, which are true if every table contains the name.
    """
    keys_by_suffix = {"_a": key_a, "_b": key_b}
    for index, (table, width) in enumerate(tables):
        vectors = table.toDF("name", "vector").select(
            "name", to_dense_array("vector", width).alias(f"_vector{index}")
        )
        dimension = DimensionTable(vectors, ["name"])
        for suffix, key in keys_by_suffix.items():
            df = dimension.attach(df, [key], suffix=suffix)
    for suffix in keys_by_suffix:
        widths = {
            f"_vector{index}{suffix}": width for index, (_, width) in enumerate(tables)
        }
        vector = F.concat(
            *(
                F.coalesce(name, F.array_repeat(F.lit(0.0), width))
                for name, width in widths.items()
            )
        )
        is_known = all_of(F.col(name).isNotNull() for name in widths)
        df = df.withColumns(
            {f"known{suffix}": is_known, f"vector{suffix}": vector}
        ).drop(*widths)
    return df


def attach_last_observation(
    future: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rate: float = 10.0,
) -> DataFrame:
    """Join each entity's latest record in ``history`` to its rows in ``future``.

    Both tables measure ``time_col`` on the same scale, at ``rate`` frames per second. Adds the time since the
    observation as ``delta_frames`` and ``delta_seconds``, clipped to a minimum of 0.
    """
    latest = get_latest_records(history, keys, time_col).withColumnRenamed(
        time_col, "_observed_at"
    )
    delta_frames = clip(column(time_col) - F.col("_observed_at"), low=0)
    joined = lookup_join(future, latest, keys)
    return joined.withColumns(
        {"delta_frames": delta_frames, "delta_seconds": delta_frames / rate}
    ).drop("_observed_at")


def check_referential_integrity(
    parent: DataFrame, parent_key: str, child: DataFrame, child_key: str
) -> DataFrame:
    """Return a one-row summary of the matched and unmatched distinct keys of a parent and a child table."""
    tagged = parent.select(
        column(parent_key).alias("key"), F.lit(True).alias("is_parent")
    ).unionByName(
        child.select(column(child_key).alias("key"), F.lit(False).alias("is_parent"))
    )
    key_stats = tagged.groupBy("key").agg(
        F.bool_or("is_parent").alias("in_parent"),
        F.count_if(~F.col("is_parent")).alias("child_rows"),
    )
    has_key = F.col("key").isNotNull()
    in_parent = has_key & F.col("in_parent")
    in_child = has_key & (F.col("child_rows") > 0)

    def count_child_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("child_rows"))), F.lit(0))

    return key_stats.agg(
        F.count_if(in_parent).alias("parent_keys"),
        F.count_if(in_child).alias("child_keys"),
        F.count_if(in_parent & in_child).alias("matched_keys"),
        F.count_if(in_parent & ~in_child).alias("parent_only"),
        F.count_if(in_child & ~in_parent).alias("child_only"),
        count_child_rows(in_parent).alias("matched_child_rows"),
        count_child_rows(~has_key).alias("null_child_rows"),
    )


def _build_join_condition(
    left: Sequence[str], right: Sequence[str], match_nulls: bool
) -> Column:
    pairs = zip(columns(left), columns(right), strict=True)
    return all_of(a.eqNullSafe(b) if match_nulls else a == b for a, b in pairs)


def _find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys with more than ``rows_per_task`` rows, and the number of salts for each."""
    key_counts = (
        facts.groupBy(*columns(keys))
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > rows_per_task)
    )
    n_salts = F.least(F.ceil(F.col("_rows") / rows_per_task), F.lit(MAX_SALTS))
    return (
        key_counts.orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .select(*columns(keys), n_salts)
    )


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    hot_key_cols = [f"_hot_{index}" for index in range(len(keys))]
    joined = df.join(
        F.broadcast(hot_keys.toDF(*hot_key_cols, "_salts")),
        _build_join_condition(keys, hot_key_cols, match_nulls=True),
        "left",
    )
    return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop(
        *hot_key_cols
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    return [
        column(field.name)
        for field in df.schema
        if "map<" not in field.dataType.simpleString()
    ]


def _estimate_table_bytes(table: DataFrame) -> int:
    row_bytes = F.lit(_estimate_value_bytes(F.col("row"), table.schema))
    ((total_bytes,),) = (
        table.select(F.struct("*").alias("row")).agg(F.sum(row_bytes)).collect()
    )
    return total_bytes or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes. Returns an int for fixed-width types and a Column otherwise."""
    if isinstance(data_type, StructType):
        sizes = [
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        ]
        fixed_bytes = sum(size for size in sizes if isinstance(size, int))
        return sum(
            (size for size in sizes if not isinstance(size, int)),
            _WORD_BYTES + fixed_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("bigint")
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_bytes = F.octet_length(F.to_json(value)) + 2 * _WORD_BYTES * F.size(
            value
        )
    else:
        return _WORD_BYTES
    return 2 * _WORD_BYTES + F.coalesce(payload_bytes.cast("bigint"), F.lit(0))
