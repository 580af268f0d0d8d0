"""Feature encoding and scaling. ``fit_*`` functions return a DataFrame that can be saved and applied to new data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns
from foldwright.functions.numeric import finite, to_indicator, population_std
from foldwright.functions.seeded import DEFAULT_SEED
from foldwright.functions.vectors import to_dense_array
from foldwright.operators.joins import DimensionTable, lookup_join
from foldwright.operators.profiling import shape_stats
from foldwright.operators.quantiles import QUARTILES, quantiles
from foldwright.operators.reshape import complete, to_long
from foldwright.operators.sequences import build_sequences
from foldwright.runtime import checkpoint

SKEW_THRESHOLD = 0.75
MAX_INDICATOR_COLUMNS = 2000


def fit_label_codes(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assign a zero-based ``code`` to each distinct non-null ``level`` of each ``feature``, in sorted order."""
    levels_df = checkpoint(
        to_long(df, [], names, value="level", data_type="string").dropna().distinct()
    )
    numbered_df = (
        build_sequences(levels_df, ["feature"], ["level"]).numbered("code").rows
    )
    return numbered_df.withColumn("code", (F.col("code") - 1).cast("int"))


def label_encode(
    df: DataFrame, codes_df: DataFrame, names: Sequence[str], unseen_code: int = -1
) -> DataFrame:
    """Add ``<name>_code`` for each column. Nulls and levels not seen during fitting get ``unseen_code``."""
    code_lookup = DimensionTable(
        codes_df.withColumnRenamed("code", "_code"), ["feature", "level"]
    )
    for name in names:
        keyed_df = df.withColumns(
            {"_feature": F.lit(name), "_level": column(name).cast("string")}
        )
        joined_df = code_lookup.attach(keyed_df, ["_feature", "_level"])
        df = joined_df.select(
            *columns(df.columns),
            F.coalesce("_code", F.lit(unseen_code)).alias(f"{name}_code"),
        )
    return df


def one_hot_long(
    df: DataFrame,
    id_cols: Sequence[str],
    codes_df: DataFrame,
    names: Sequence[str],
    drop_first: bool = True,
) -> DataFrame:
    """One-hot encode in sparse long format, which supports any number of levels.

    Each indicator that equals 1 becomes a row with ``feature`` set to ``<column>=<level>``.
    """
    long_df = to_long(df, id_cols, names, value="level", data_type="string")
    matched_df = lookup_join(
        long_df,
        codes_df.where(F.col("code") >= int(drop_first)),
        ["feature", "level"],
        how="semi",
    )
    return matched_df.select(*columns(id_cols), indicator_name().alias("feature"))


def one_hot_encode(
    df: DataFrame, codes_df: DataFrame, drop_first: bool = True
) -> DataFrame:
    """One-hot encode in dense format, adding a 0/1 column ``<column>=<level>`` per fitted level.

    Spark column names are case-insensitive, so a name that collides with an earlier one gets the suffix ``#<code>``.
    """
    levels = (
        codes_df.where(F.col("code") >= int(drop_first))
        .orderBy("feature", "code")
        .limit(MAX_INDICATOR_COLUMNS + 1)
        .collect()
    )
    if len(levels) > MAX_INDICATOR_COLUMNS:
        raise ValueError(f"more than {MAX_INDICATOR_COLUMNS} levels; use one_hot_long")
    indicators, seen_names = {}, set()
    for row in levels:
        name = f"{row.feature}={row.level}"
        name += f"#{row.code}" if name.lower() in seen_names else ""
        seen_names.add(name.lower())
        indicators[name] = to_indicator(column(row.feature).cast("string") == row.level)
    return df.withColumns(indicators)


def indicator_name() -> Column:
    """Build the indicator name ``<feature>=<level>`` for a row returned by :func:`fit_label_codes`."""
    return F.concat("feature", F.lit("="), "level")


def fit_standard_scale(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the mean (``center``) and population standard deviation (``spread``) of each ``feature``."""
    value = finite("value")
    stats_df = (
        to_long(df, [], names)
        .groupBy("feature")
        .agg(F.avg(value).alias("center"), population_std(value).alias("spread"))
    )
    return complete(stats_df, ["feature"], product(names))


def fit_robust_scale(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the exact median (``center``) and interquartile range (``spread``) of each ``feature``."""
    quartiles_df = quantiles(to_long(df, [], names), "value", QUARTILES, ["feature"])
    stats_df = quartiles_df.select(
        "feature",
        F.col("q50").alias("center"),
        (F.col("q75") - F.col("q25")).alias("spread"),
    )
    return complete(stats_df, ["feature"], product(names))


def scale(
    df: DataFrame, stats_df: DataFrame, names: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Add ``<name><suffix>`` as ``(value - center) / spread``, treating a spread of 0 as 1."""
    stats = {row.feature: row for row in stats_df.collect()}
    return df.withColumns(
        {
            name
            + suffix: (finite(name) - stats[name].center) / (stats[name].spread or 1.0)
            for name in names
        }
    )


def find_skewed_columns(
    df: DataFrame, names: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> list[str]:
    """Return the columns whose absolute skewness, without bias correction, exceeds ``threshold``."""
    skewness = {
        row.feature: row.skew
        for row in shape_stats(df, names, corrected=False).collect()
    }
    return [name for name in names if abs(skewness.get(name) or 0.0) > threshold]


def log_transform_skewed(df: DataFrame, skewed_cols: Sequence[str]) -> DataFrame:
    """Replace each column from :func:`find_skewed_columns` with ``ln(1 + x)``, which is null for ``x <= -1``."""
    return df.withColumns({name: F.log1p(finite(name)) for name in skewed_cols})


def random_fourier_features(
    vector: ColumnRef,
    width: int,
    num_components: int = 300,
    gamma: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Compute random Fourier features whose dot products approximate the RBF kernel ``exp(-gamma * distance ** 2)``."""
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, math.sqrt(2 * gamma), (width, num_components))
    phases = rng.uniform(0, 2 * math.pi, num_components)

    @F.arrow_udf("array<double>")
    def compute_features(vectors: pa.Array) -> pa.Array:
        # Unlike BLAS, einsum sums in the same order for every batch, so identical rows give bit-identical results.
        angles = (
            np.einsum(
                "rw,ws->rs", vectors.flatten().to_numpy().reshape(-1, width), weights
            )
            + phases
        )
        features = math.sqrt(2 / num_components) * np.cos(angles)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_components, features.ravel()
        )

    return compute_features(to_dense_array(vector, width))
