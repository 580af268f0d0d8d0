"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns, named
from foldwright.functions.numeric import any_of, finite, to_indicator, row_sum
from foldwright.operators.joins import with_group_aggregates
from foldwright.operators.ordering import max_group_size
from foldwright.operators.sequences import build_sequences
from foldwright.runtime import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Spark's exact percentile buffers a group's distinct values in one task, so it is only used for groups up to this size.
IN_MEMORY_VALUES = 131_072
SKETCH_ACCURACY = 1000


def quantiles(
    df: DataFrame, value: ColumnRef, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles, returning one row per group that has a finite value and one column per named level.

    Level q is linearly interpolated at position ``q * (n - 1)`` of the sorted finite values.
    """
    values = df.select(*columns(by), finite(value).alias("_value")).where(
        F.col("_value").isNotNull()
    )
    if max_group_size(values, by) > IN_MEMORY_VALUES:
        return _interpolate_quantiles(
            _build_quantile_histogram(values, list(levels.values()), by), levels, by
        )
    return _in_memory_quantiles(values, F.lit(1), levels, by)


def weighted_quantiles(
    df: DataFrame,
    value: ColumnRef,
    count: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`quantiles` with each row weighted by the frequency in ``count``, which must be at least 1."""
    values = df.select(
        *columns(by), finite(value).alias("_value"), column(count).alias("_count")
    )
    value_counts = values.where(F.col("_value").isNotNull()).groupBy(
        *columns(by), "_value"
    )
    value_counts = checkpoint(value_counts.agg(F.sum("_count").alias("_count")))
    if max_group_size(value_counts, by) > IN_MEMORY_VALUES:
        bins = with_group_aggregates(value_counts, by, {"_size": F.sum("_count")})
        return _interpolate_quantiles(
            bins.withColumns(dict.fromkeys(("_low", "_high"), F.col("_value"))),
            levels,
            by,
        )
    return _in_memory_quantiles(value_counts, F.col("_count"), levels, by)


def _in_memory_quantiles(
    values: DataFrame, count: Column, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    result = values.groupBy(*columns(by)).agg(
        F.percentile("_value", list(levels.values()), count).alias("_found")
    )
    return result.select(
        *columns(by),
        *named({name: F.col("_found")[index] for index, name in enumerate(levels)}),
    )


def _build_quantile_histogram(
    values: DataFrame, levels: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Build a histogram with one bin per distinct value near each quantile level and coarse bins elsewhere.

    A sketch brackets each level with four times its guaranteed rank error, so under 1% of the values per level
    are shuffled. Groups too small for that margin to span two values get one bin per distinct value throughout.
    """
    margin = 4 / SKETCH_ACCURACY
    bracket_levels = [
        min(max(level + sign * margin, 0.0), 1.0)
        for level in levels
        for sign in (-1, 1)
    ]
    sketch_aggs = {
        "_size": F.count("*"),
        "_marks": F.percentile_approx("_value", bracket_levels, SKETCH_ACCURACY),
    }
    value, bounds = F.col("_value"), F.col("_marks")
    brackets = [
        (bounds[2 * index], bounds[2 * index + 1]) for index in range(len(levels))
    ]
    needs_exact_bin = (F.col("_size") <= 2 * SKETCH_ACCURACY) | any_of(
        value.between(low, high) for low, high in brackets
    )
    coarse_bin = row_sum(to_indicator(value > high) for _, high in brackets)
    grouped = with_group_aggregates(values, by, sketch_aggs).groupBy(
        *columns(by), "_size", F.when(needs_exact_bin, value), coarse_bin
    )
    bins = grouped.agg(
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        F.count("*").alias("_count"),
    )
    return checkpoint(bins.select(*columns(by), "_size", "_low", "_high", "_count"))


def _interpolate_quantiles(
    bins: DataFrame, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    cumulative = (
        build_sequences(bins, by, ["_low"]).running("sum", {"_reached": "_count"}).rows
    )
    exact_value = F.when(F.col("_low") == F.col("_high"), F.col("_low"))
    exact_value = exact_value.otherwise(
        F.raise_error("the quantile sketch missed its error bound")
    )

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                (F.col("_reached") - F.col("_count") <= rank)
                & (rank < F.col("_reached")),
                exact_value,
            )
        )

    def interpolate(level: float) -> Column:
        position = level * (F.col("_size") - 1)
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative.groupBy(*columns(by)).agg(
        *named({name: interpolate(level) for name, level in levels.items()})
    )
