"""Pivot, unpivot, union, key comparison and upsert operations on DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns, named
from foldwright.functions.numeric import all_not_null
from foldwright.runtime import create_literal_df


def to_long(
    df: DataFrame,
    ids: Sequence[ColumnRef],
    values: Sequence[str] | Mapping[str, Column],
    name: str = "feature",
    value: str = "value",
    data_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column (or named expression), keeping null values."""
    expressions = (
        values
        if isinstance(values, Mapping)
        else dict(zip(values, columns(values), strict=True))
    )
    entries = [
        F.struct(F.lit(key).alias(name), expr.cast(data_type).alias(value))
        for key, expr in expressions.items()
    ]
    return df.select(*columns(ids), F.inline(F.array(*entries)))


def array_to_long(
    df: DataFrame,
    ids: Sequence[ColumnRef],
    array: ColumnRef,
    position: str = "position",
    value: str = "value",
) -> DataFrame:
    """Explode an array column into one row per element, with its zero-based position."""
    return df.select(*columns(ids), F.posexplode(column(array)).alias(position, value))


def build_pivot_aggregates(
    name: ColumnRef,
    levels: Sequence | Mapping,
    value: ColumnRef,
    aggregate: Callable[[Column], Column] = F.avg,
) -> dict[str, Column]:
    """Build one aggregate of ``value`` per level of ``name``. ``levels`` may map each level to its output column."""
    output_names = (
        levels
        if isinstance(levels, Mapping)
        else {level: str(level) for level in levels}
    )
    return {
        output_name: aggregate(F.when(column(name) == level, column(value)))
        for level, output_name in output_names.items()
    }


def to_wide(
    df: DataFrame,
    index: Sequence[str],
    name: ColumnRef,
    levels: Sequence | Mapping,
    value: ColumnRef,
    aggregate: Callable[[Column], Column] = F.avg,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pivot ``levels`` into columns, placed after any ``extra`` aggregates. Rows with a null index are dropped."""
    groups = df.where(all_not_null(index)).groupBy(*columns(index))
    return groups.agg(
        *named(
            {**(extra or {}), **build_pivot_aggregates(name, levels, value, aggregate)}
        )
    )


def stack(
    frames: Iterable[DataFrame] | Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    If ``frames`` is a mapping, its keys are recorded in ``source_col``.
    """
    if isinstance(frames, Mapping):
        frames = [
            frame.select(F.lit(label).alias(source_col), "*")
            for label, frame in frames.items()
        ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def complete(
    report: DataFrame,
    keys: Sequence[str],
    expected: Iterable[Sequence],
    **defaults: object,
) -> DataFrame:
    """Left-join ``report`` onto the expected keys so each has a row, filling nulls from per-column ``defaults``."""
    expected_df = create_literal_df(
        report.sparkSession, expected, report.select(*columns(keys)).schema
    )
    filled = {
        name: F.coalesce(column(name), F.lit(default))
        for name, default in defaults.items()
    }
    return expected_df.join(report, list(keys), "left").withColumns(filled)


def key_diff(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the symmetric difference of the two key sets, with ``only_in`` set to ``left`` or ``right``."""
    tagged_keys = stack(
        {"left": left.select(*columns(keys)), "right": right.select(*columns(keys))},
        "_side",
    )
    key_presence = tagged_keys.groupBy(*columns(keys)).agg(
        F.bool_or(F.col("_side") == "left").alias("_left"),
        F.bool_or(F.col("_side") == "right").alias("_right"),
    )
    side = F.when(F.col("_left"), "left").otherwise("right")
    return key_presence.where(F.col("_left") != F.col("_right")).select(
        *columns(keys), side.alias("only_in")
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, overwriting only the columns present in ``updates``.

    Keys must be unique on both sides. ``change_kind`` marks each row as ``updated``, ``inserted`` or ``kept``.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    incoming = updates.select(
        *columns(keys), F.struct(*columns(update_cols)).alias("_update")
    )
    joined = target.withColumn("_stored", F.lit(True)).join(
        incoming, list(keys), "full"
    )
    update = F.col("_update")
    values = {
        name: F.when(update.isNotNull(), update[name]).otherwise(column(name))
        for name in update_cols
    }
    change_kind = (
        F.when(update.isNull(), "kept")
        .when(F.col("_stored"), "updated")
        .otherwise("inserted")
    )
    return joined.withColumns({**values, "change_kind": change_kind}).drop(
        "_update", "_stored"
    )
