"""Impute, filter, deduplicate and sample data. Statistics come from ``fit_on`` to avoid leakage from unlabelled rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns
from foldwright.functions.numeric import finite
from foldwright.functions.seeded import DEFAULT_SEED, uniform
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import top_k
from foldwright.operators.profiling import target_correlations
from foldwright.operators.projection import feature_names
from foldwright.operators.quantiles import quantiles
from foldwright.operators.reshape import to_long
from foldwright.operators.summaries import group_mode
from foldwright.runtime import checkpoint, run_concurrently, make_thread_safe

MAX_NULL_FRACTION = 0.5
MIN_STD = 1e-10
_SAMPLE_MARGIN = 4


def replace_non_finite(
    df: DataFrame, names: Sequence[str], fill_value: float | None = None
) -> DataFrame:
    """Cast the columns to double and replace null, NaN and infinite values with ``fill_value``."""
    return df.withColumns({name: finite(name, fill_value) for name in names})


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls using a mapping from column name to fill value."""
    return df.withColumns(
        {name: F.coalesce(column(name), F.lit(value)) for name, value in values.items()}
    )


def compute_medians(df: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has at least one finite value."""
    return (
        dict(
            quantiles(
                to_long(df, [], names), "value", {"median": 0.5}, ["feature"]
            ).collect()
        )
        if names
        else {}
    )


def compute_modes(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Return the most frequent string in each column that has a non-null value, choosing the smallest on ties."""
    return (
        dict(
            group_mode(
                to_long(df, [], names, data_type="string"), ["feature"], "value"
            ).collect()
        )
        if names
        else {}
    )


def impute(
    df: DataFrame, names: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute missing values with the median for numeric columns and the mode for string columns."""
    fit_on = make_thread_safe(df if fit_on is None else fit_on)
    numeric_cols = [name for name in feature_names(df) if name in names]
    string_cols = [name for name in names if name not in numeric_cols]
    medians, modes = run_concurrently(
        lambda: compute_medians(fit_on, numeric_cols),
        lambda: compute_modes(fit_on, string_cols),
    )
    return fill_constant(replace_non_finite(df, numeric_cols), {**medians, **modes})


def impute_by_group(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    fit_on: DataFrame | None = None,
    fallback: bool = True,
) -> DataFrame:
    """Impute a numeric column with its group median. With ``fallback``, fill the rest with the global median."""
    fit_on = df if fit_on is None else fit_on
    joined_df = lookup_join(
        df, quantiles(fit_on, name, {"_group_median": 0.5}, keys), keys
    )
    imputed_df = joined_df.withColumn(
        name, F.coalesce(finite(name), "_group_median")
    ).drop("_group_median")
    return impute(imputed_df, [name], fit_on) if fallback else imputed_df


def is_informative(
    max_null_fraction: float = MAX_NULL_FRACTION, min_std: float = MIN_STD
) -> Column:
    """Return a predicate on ``target_correlations`` rows that matches mostly non-null, non-constant columns."""
    return F.coalesce(
        (F.col("null_share") < max_null_fraction) & (F.col("std_value") > min_std),
        F.lit(False),
    )


def get_informative_columns(
    df: DataFrame, names: Sequence[str], **thresholds: float
) -> list[str]:
    """Return the numeric columns that pass :func:`is_informative`, preserving input order."""
    profile_df = target_correlations(df, names, F.lit(None))
    informative_cols = {
        row.feature
        for row in profile_df.where(is_informative(**thresholds))
        .select("feature")
        .collect()
    }
    return [name for name in names if name in informative_cols]


def drop_uninformative_columns(
    df: DataFrame,
    names: Sequence[str],
    fit_on: DataFrame | None = None,
    **thresholds: float,
) -> DataFrame:
    """Drop any of the given numeric columns that are mostly missing or constant."""
    informative_cols = get_informative_columns(
        df if fit_on is None else fit_on, names, **thresholds
    )
    return df.drop(*(name for name in names if name not in informative_cols))


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnRef],
    count: str | None = None,
) -> DataFrame:
    """Keep the first row per key by ascending ``order_by``. ``count`` names an optional group size column."""
    first_row = F.min_by(F.struct(*columns(df.columns)), F.struct(*columns(order_by)))
    grouped_df = df.groupBy(*columns(keys)).agg(
        first_row.alias("_winner"), F.count("*").alias("_rivals")
    )
    return grouped_df.select(
        "_winner.*", *([F.col("_rivals").alias(count)] if count else [])
    )


def sample_rows(
    df: DataFrame, size: int, ids: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` rows without replacement, or all rows if fewer exist.

    Selects the rows with the lowest random values. Large inputs are first filtered by a threshold on that value,
    since otherwise every task would send ``size`` rows to the final merge.
    """
    sample_df = df.withColumn("_draw", uniform(seed, "sample", *ids))
    row_count = df.count()
    if row_count > _SAMPLE_MARGIN * size:
        prefiltered_df = checkpoint(
            sample_df.where(F.col("_draw") < _SAMPLE_MARGIN * size / row_count)
        )
        sample_df = prefiltered_df if prefiltered_df.count() >= size else sample_df
    return top_k(sample_df, ["_draw", *ids], size).drop("_draw")
