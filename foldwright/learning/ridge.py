"""Closed-form ridge regression from the Gram matrix.

Gram matrices are additive, so a leave-one-group-out model is fitted by subtracting that group's matrix from the total.
A few scans are therefore enough to cross-validate every penalty and target, with one fold per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns, constant
from foldwright.functions.numeric import row_sum
from foldwright.learning.stages import LinearModel
from foldwright.operators.joins import lookup_join
from foldwright.runtime import checkpoint


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    alpha: float,
    output: str = "prediction",
) -> LinearModel:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared slopes (intercept unpenalised)."""
    means, centred = _center_columns(df, [*features, target])
    (gram,) = df.agg(_gram_upper_triangle(centred)).collect()[0]
    slopes = _solve_normal_equations(np.array([gram]), len(features), [alpha])[
        0, 0, 0, 1:
    ]
    intercept = means[-1] - float(slopes @ means[:-1])
    return LinearModel.of(
        output=output,
        intercept=intercept,
        slopes=dict(zip(features, slopes.tolist(), strict=True)),
    )


def ridge_leave_one_group_out(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    group: Sequence[str],
    alphas: Sequence[float],
) -> DataFrame:
    """Predict each row with ridge models trained on all other groups. The input must have no missing values.

    Returns one row per input row, ``alpha`` and ``target_name``, with the group columns, ``truth``, ``pred`` and the
    training row count ``n_train``. ``pred`` is null when ``n_train`` is 0.
    """
    n_weights = len(features) + 1
    means, centred = _center_columns(df, [*features, *targets])
    group_grams_df = checkpoint(
        df.groupBy(*columns(group)).agg(_gram_upper_triangle(centred).alias("_sums"))
    )
    gram_indices = range(len(centred) * (len(centred) + 1) // 2)
    total_gram = np.array(
        group_grams_df.agg(
            *(F.sum(F.col("_sums")[index]) for index in gram_indices)
        ).collect()[0],
        float,
    )

    @F.arrow_udf("array<double>")
    def fit_excluding_group(grams: pa.Array) -> pa.Array:
        weights = _solve_normal_equations(
            total_gram - grams.flatten().to_numpy().reshape(len(grams), -1),
            n_weights - 1,
            alphas,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(grams) + 1) * weights[0].size, weights.ravel()
        )

    n_train = (float(np.nan_to_num(total_gram[0])) - F.col("_sums")[0]).cast("bigint")
    models_df = group_grams_df.select(
        *columns(group),
        n_train.alias("n_train"),
        fit_excluding_group("_sums").alias("_weights"),
    )
    param_grid = [
        {
            "alpha": alpha,
            "target_name": targets[index],
            "_target": index,
            "_start": grid_index * n_weights,
            "_mean": means[n_weights - 1 + index],
        }
        for grid_index, (alpha, index) in enumerate(
            product(alphas, range(len(targets)))
        )
    ]
    grid_schema = "array<struct<alpha: double, target_name: string, _target: int, _start: int, _mean: double>>"
    exploded_df = lookup_join(df, models_df, group, match_nulls=True).select(
        "*", F.inline(constant(param_grid, grid_schema))
    )
    pred = row_sum(
        F.col("_weights")[F.col("_start") + index] * value
        for index, value in enumerate(centred[:n_weights])
    )
    return exploded_df.select(
        *columns(group),
        "n_train",
        "alpha",
        "target_name",
        F.array(*columns(targets))[F.col("_target")].alias("truth"),
        F.when(F.col("n_train") > 0, pred + F.col("_mean")).alias("pred"),
    )


def _center_columns(
    df: DataFrame, names: Sequence[str]
) -> tuple[list[float], list[Column]]:
    """Return the column means, and a constant 1 followed by the columns, mean-centred for numerical stability."""
    means = [
        mean or 0.0
        for mean in df.agg(*(F.avg(column(name)) for name in names)).collect()[0]
    ]
    return means, [
        F.lit(1.0),
        *(column(name) - mean for name, mean in zip(names, means, strict=True)),
    ]


def _gram_upper_triangle(values: Sequence[Column]) -> Column:
    return F.array(
        *(
            F.coalesce(F.sum(a * b), F.lit(0.0))
            for a, b in combinations_with_replacement(values, 2)
        )
    )


def _solve_normal_equations(
    grams: np.ndarray, n_features: int, alphas: Sequence[float]
) -> np.ndarray:
    """Solve one system per row of flattened Gram upper triangles. The result's axes are row, alpha, target, weight."""
    dim = int(np.sqrt(2 * grams.shape[1]))
    upper = np.triu_indices(dim)
    moments = np.zeros((len(grams), dim, dim))
    moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = grams
    n_weights = n_features + 1
    xtx = moments[:, None, :n_weights, :n_weights].copy()
    xty = moments[:, None, :n_weights, n_weights:]
    # Avoid a singular system when there are no training rows; that solution is never used.
    xtx[..., 0, 0] = np.maximum(xtx[..., 0, 0], 1)
    penalties = np.multiply.outer(alphas, np.diag([0.0] + [1.0] * n_features))
    return np.linalg.solve(xtx + penalties, xty).swapaxes(2, 3)
