"""Data profiling: nulls, duplicates, distributions and correlations. Non-finite values are ignored."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.bins import EDGE_TOLERANCE, equal_width_bin
from foldwright.functions.columns import ColumnRef, column, columns, constant, named
from foldwright.functions.numeric import (
    correlation,
    excess_kurtosis,
    finite,
    percent,
    sample_std,
    skewness,
    square,
)
from foldwright.operators.correlation import vector_correlations
from foldwright.operators.joins import lookup_join, with_group_aggregates
from foldwright.operators.quantiles import QUARTILES, quantiles
from foldwright.operators.reshape import complete, stack, to_long, to_wide
from foldwright.runtime import checkpoint


def null_profile(df: DataFrame, count_repeats: bool = False) -> DataFrame:
    """Return ``data_type``, ``n_rows``, ``n_null`` and ``null_pct`` for each column.

    ``count_repeats`` adds ``n_repeated`` in the same scan: the number of duplicate rows, excluding first occurrences.
    """
    weighted = (
        _copies(df, df.columns) if count_repeats else df.withColumn("_copies", F.lit(1))
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))

    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            count_where(F.lit(True)).alias("n_rows"),
            count_where(column(name).isNull()).alias("n_null"),
        )
        for name, data_type in df.dtypes
    ]
    profile = weighted.agg(
        F.array(*column_stats).alias("_columns"), F.count("*").alias("_distinct")
    )
    profile = profile.select(F.inline("_columns"), "_distinct").withColumn(
        "null_pct", percent("n_null", "n_rows")
    )
    if count_repeats:
        profile = profile.withColumn("n_repeated", F.col("n_rows") - F.col("_distinct"))
    return profile.drop("_distinct")


def count_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return one row with ``n_repeated``, the number of duplicates on ``cols``, excluding first occurrences."""
    duplicate_count = F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))
    return _copies(df, cols or df.columns).agg(duplicate_count.alias("n_repeated"))


def coverage_gain(
    before: DataFrame, after: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Count finite values per ``feature`` before and after a merge, with the percent gain (0 if the baseline is 0)."""
    long_df = to_long(
        stack({False: before, True: after}, "_after"),
        ["_after"],
        {name: finite(name) for name in cols},
    )
    counts = to_wide(
        long_df,
        ["feature"],
        "_after",
        {False: "n_before", True: "n_after"},
        "value",
        F.count,
    )
    gain = F.coalesce(
        percent(F.col("n_after") - F.col("n_before"), "n_before"), F.lit(0.0)
    )
    return complete(
        counts, ["feature"], product(cols), n_before=0, n_after=0
    ).withColumn("gain_pct", gain)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Summarise each ``feature``: value and missing counts, mean, std, range, exact quartiles, skew and kurtosis."""
    long_df = to_long(df, [], cols, value="raw").withColumn("value", finite("raw"))
    stats = long_df.groupBy("feature").agg(
        F.count("value").alias("n_values"),
        (F.count("*") - F.count("raw")).alias("n_null"),
        (F.count("raw") - F.count("value")).alias("n_not_finite"),
        F.avg("value").alias("mean_value"),
        sample_std("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        skewness("value").alias("skew"),
        excess_kurtosis("value").alias("excess_kurtosis"),
    )
    all_features = complete(
        stats, ["feature"], product(cols), n_values=0, n_null=0, n_not_finite=0
    )
    summary = all_features.join(
        quantiles(long_df, "value", QUARTILES, ["feature"]), "feature", "left"
    )
    trailing_cols = ["max_value", "skew", "excess_kurtosis"]
    return summary.select(
        *(name for name in stats.columns if name not in trailing_cols),
        *QUARTILES,
        *trailing_cols,
    )


def sketch_profile(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str],
    entity_col: str,
    rank_error: float = 0.002,
) -> DataFrame:
    """Profile each group and ``feature`` in one pass, with approximate quartiles and distinct entity counts."""
    long_df = _unpivot_finite_values(df, [*by, entity_col], cols)
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    return long_df.groupBy(*columns(by), "feature").agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        *named({name: approx_quartiles[index] for index, name in enumerate(QUARTILES)}),
        F.hll_sketch_estimate(F.hll_sketch_agg(column(entity_col), 14)).alias(
            "n_entities"
        ),
    )


def shape_stats(
    df: DataFrame, cols: Sequence[str], corrected: bool = True
) -> DataFrame:
    """Compute ``skew`` and ``excess_kurtosis`` per ``feature``, optionally corrected for sample bias."""
    agg_exprs = {
        "skew": skewness("value", corrected),
        "excess_kurtosis": excess_kurtosis("value", corrected),
    }
    return (
        _unpivot_finite_values(df, [], cols).groupBy("feature").agg(*named(agg_exprs))
    )


def histogram(
    df: DataFrame,
    cols: Sequence[str],
    bins: int = 50,
    classes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute an equal-width histogram per ``feature``, including empty bins, with one count column per class."""
    classes = classes or {"n_rows": F.lit(True)}
    long_df = _unpivot_finite_values(df, named(classes), cols)
    # One row per profiled column, so the ranges are safe to broadcast.
    ranges = checkpoint(
        long_df.groupBy("feature").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    binned = long_df.join(F.broadcast(ranges), "feature").withColumn(
        "bin_no", equal_width_bin("value", "low", "high", bins)
    )
    counts = binned.groupBy("feature", "bin_no").agg(
        *(F.count_if(column(name)).alias(name) for name in classes)
    )
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    bin_width = (high - low) / bins
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.when(high > low, bins).otherwise(1)))
    )
    return all_bins.join(counts, ["feature", "bin_no"], "left").select(
        "feature",
        "bin_no",
        (low + (bin_no - 1) * bin_width).alias("bin_low"),
        F.when(bin_no == bins, high)
        .otherwise(low + bin_no * bin_width)
        .alias("bin_high"),
        *(F.coalesce(column(name), F.lit(0)).alias(name) for name in classes),
    )


def box_stats(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compute box plot statistics per ``feature`` and group: quartiles, whiskers and outlier count."""
    keys = ["feature", *by]
    long_df = _unpivot_finite_values(df, by, cols)
    # Without grouping, the lookup table has one row per column: its name and three quartiles.
    max_bytes = None if by else sum(len(name.encode()) + 64 for name in cols)
    with_quartiles = lookup_join(
        long_df,
        quantiles(long_df, "value", QUARTILES, keys),
        keys,
        match_nulls=True,
        max_bytes=max_bytes,
    )
    value = F.col("value")
    fence_offset = iqr_multiplier * (F.col("q75") - F.col("q25")) + EDGE_TOLERANCE
    is_inlier = value.between(F.col("q25") - fence_offset, F.col("q75") + fence_offset)
    return with_quartiles.groupBy(*columns(keys)).agg(
        F.count("*").alias("n_values"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(F.when(is_inlier, value)).alias("whisker_low"),
        F.max(F.when(is_inlier, value)).alias("whisker_high"),
        F.count_if(~is_inlier).alias("n_outliers"),
    )


def density(
    df: DataFrame, cols: Sequence[str], grid: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) per column, as ``<name>_density``, at each ``grid_value``.

    The bandwidth follows Scott's rule: the sample standard deviation times ``n ** -0.2``. The density of a
    constant column is null.
    """
    values = df.select(*columns(by), *named({name: finite(name) for name in cols}))
    bandwidth_cols = {f"_width_{index}": name for index, name in enumerate(cols)}
    bandwidths = {
        key: sample_std(name) * F.pow(F.count(column(name)), -0.2)
        for key, name in bandwidth_cols.items()
    }
    grid_points = F.posexplode(constant(list(grid), "array<double>")).alias(
        "grid_no", "grid_value"
    )

    def estimate_density(name: str, bandwidth: Column) -> Column:
        kernel = F.exp(
            -square(F.try_divide(F.col("grid_value") - column(name), bandwidth)) / 2
        )
        return F.try_divide(F.avg(kernel), F.max(bandwidth) * math.sqrt(2 * math.pi))

    exploded = with_group_aggregates(checkpoint(values), by, bandwidths).select(
        "*", grid_points
    )
    estimates = {
        f"{name}_density": estimate_density(name, F.col(key))
        for key, name in bandwidth_cols.items()
    }
    return exploded.groupBy(*columns(by), "grid_no").agg(
        F.max("grid_value").alias("grid_value"), *named(estimates)
    )


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ordered column pair over its ``n_pairs`` pairwise-complete rows."""
    vectors = df.select(
        F.array(*(column(name).cast("double") for name in cols)).alias("vector")
    )
    labels = constant(list(cols), "array<string>")
    corr_by_index = vector_correlations(vectors, "vector", len(cols))
    return corr_by_index.withColumns(
        {
            index_col: F.get(labels, index_col)
            for index_col in ("feature_a", "feature_b")
        }
    )


def target_correlations(
    df: DataFrame, cols: Sequence[str], target: ColumnRef
) -> DataFrame:
    """Compute ``n_values``, ``null_share``, ``std_value`` and the ``correlation`` with the target per ``feature``."""
    long_df = to_long(
        df, [finite(target).alias("_target")], {name: finite(name) for name in cols}
    )
    stats = long_df.groupBy("feature").agg(
        F.count("value").alias("n_values"),
        (F.count_if(F.col("value").isNull()) / F.count("*")).alias("null_share"),
        sample_std("value").alias("std_value"),
        correlation("value", "_target").alias("correlation"),
    )
    return complete(stats, ["feature"], product(cols), n_values=0)


def _copies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns(cols)).agg(F.count("*").alias("_copies"))


def _unpivot_finite_values(
    df: DataFrame, id_cols: Sequence[ColumnRef], cols: Sequence[str]
) -> DataFrame:
    return to_long(df, id_cols, {name: finite(name) for name in cols}).where(
        F.col("value").isNotNull()
    )
