"""Feature ranking and selection. Wide features are stored as arrays, indexed by a zero-based ``feature_no``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column
from foldwright.functions.features import power_features
from foldwright.functions.numeric import (
    correlation,
    finite,
    is_finite,
    population_std,
    square,
)
from foldwright.functions.vectors import to_dense_array, take
from foldwright.learning.boosting import BoostedTreesModel
from foldwright.learning.estimators import Learner, fit_models, get_fitted_model
from foldwright.operators.ordering import rank_report
from foldwright.operators.reshape import array_to_long, complete, to_long
from foldwright.runtime import checkpoint, create_literal_df

# Round scores to this precision before ranking so that floating-point error never breaks a tie.
_RANK_DECIMALS = 9


class FeatureSelectionResult(NamedTuple):
    """The :func:`select_by_model` iteration that dropped a feature, if any, and its last computed importance."""

    feature_no: int
    dropped_in: int | None
    importance: float


def regression_f_score(r: ColumnRef, n: ColumnRef) -> Column:
    """Return the F statistic of correlation ``r`` over ``n`` rows; null for fewer than three rows or a perfect fit."""
    r_squared, n = square(r), column(n)
    return F.when(
        (n >= 3) & (r_squared <= 1 - 1e-12),
        F.try_divide(r_squared * (n - 2), 1 - r_squared),
    )


def anova_scores(df: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """Compute the one-way ANOVA ``f_score`` of each feature, using only its finite values."""
    long_df = array_to_long(
        df.where(column(label_col).isNotNull()),
        [column(label_col).alias("_class")],
        vector_col,
        "feature_no",
    )
    value = F.col("value").cast("double")
    class_stats = (
        long_df.where(is_finite(value))
        .groupBy("feature_no", "_class")
        .agg(
            F.count("*").alias("_n"),
            F.avg(value).alias("_mean"),
            square(population_std(value)).alias("_variance"),
        )
    )
    class_stats = checkpoint(class_stats)
    class_size = F.col("_n")
    grand_means = class_stats.groupBy("feature_no").agg(
        (F.sum(class_size * F.col("_mean")) / F.sum(class_size)).alias("_center")
    )
    n_values = F.sum(class_size)
    n_classes = F.count("*")
    ms_between = F.try_divide(
        F.sum(class_size * square(F.col("_mean") - F.col("_center"))), n_classes - 1
    )
    ms_within = F.try_divide(
        F.sum(class_size * F.col("_variance")), n_values - n_classes
    )
    return (
        class_stats.join(grand_means, "feature_no")
        .groupBy("feature_no")
        .agg(
            n_values.alias("n_values"),
            n_classes.cast("int").alias("n_classes"),
            F.try_divide(ms_between, ms_within).alias("f_score"),
        )
    )


def select_k_best(
    scores: DataFrame,
    k: int,
    feature_col: str = "feature_no",
    score_col: str = "f_score",
) -> DataFrame:
    """Given one row per feature, add ``feature_rank`` and flag the top ``k`` non-null scores as ``is_selected``."""
    ranked = rank_report(
        scores, [column(score_col).desc_nulls_last(), feature_col], "feature_rank"
    )
    return ranked.withColumn(
        "is_selected", (F.col("feature_rank") <= k) & column(score_col).isNotNull()
    )


def variance_ranking(df: DataFrame, vector_col: str, num_features: int) -> DataFrame:
    """Compute the population ``variance`` and ``variance_rank`` of each feature, treating missing values as 0."""
    long_df = array_to_long(
        df, [], to_dense_array(vector_col, num_features), "feature_no"
    )
    variances = long_df.groupBy("feature_no").agg(
        square(population_std("value")).alias("variance")
    )
    order_by = [F.round("variance", _RANK_DECIMALS).desc_nulls_last(), "feature_no"]
    return rank_report(
        complete(variances, ["feature_no"], product(range(num_features))),
        order_by,
        "variance_rank",
    )


def correlation_ranking(
    df: DataFrame, vector_col: str, num_features: int, target_cols: Sequence[str]
) -> DataFrame:
    """Rank features by absolute correlation with each target.

    Returns ``n_labels``, ``correlation`` and ``correlation_rank`` per ``target_name`` and feature.
    """
    labels = to_long(
        df,
        [to_dense_array(vector_col, num_features).alias("_vector")],
        {name: finite(name) for name in target_cols},
        "target_name",
        "_label",
    )
    long_df = array_to_long(
        labels.where(F.col("_label").isNotNull()),
        ["target_name", "_label"],
        "_vector",
        "feature_no",
    )
    correlations = long_df.groupBy("target_name", "feature_no").agg(
        F.count("*").alias("n_labels"),
        correlation("value", "_label").alias("correlation"),
    )
    all_pairs = complete(
        correlations,
        ["target_name", "feature_no"],
        product(target_cols, range(num_features)),
        n_labels=0,
    )
    order_by = [
        F.round(F.abs("correlation"), _RANK_DECIMALS).desc_nulls_last(),
        "feature_no",
    ]
    return rank_report(all_pairs, order_by, "correlation_rank", ["target_name"])


def collect_selected_indices(ranking: DataFrame, is_selected: ColumnRef) -> list[int]:
    """Collect the distinct feature indices of the selected rows of a ranking, in ascending order."""
    return sorted(
        {
            row.feature_no
            for row in ranking.where(column(is_selected)).select("feature_no").collect()
        }
    )


def select_by_variance(
    df: DataFrame, vector_col: str, num_features: int, k: int = 1000
) -> DataFrame:
    """Reduce a vector column to its ``k`` highest-variance features."""
    selected_indices = collect_selected_indices(
        variance_ranking(df, vector_col, num_features), F.col("variance_rank") <= k
    )
    return df.withColumn(vector_col, take(vector_col, selected_indices))


def add_power_features(
    df: DataFrame, vector_col: str, indices: Sequence[int]
) -> DataFrame:
    """Add the square and the square root of the absolute value of the given features, treating missing values as 0."""
    base_features = {
        f"{vector_col}_{index}": finite(F.get(column(vector_col), index), 0)
        for index in indices
    }
    return (
        df.withColumns(base_features)
        .withColumns(power_features(list(base_features), ["sq", "abs_sqrt"]))
        .drop(*base_features)
    )


def importances(models: PipelineModel, name: str, num_features: int) -> list[float]:
    """Return the impurity-based feature importances of a tree model from ``fit_models``; zeros for a constant model."""
    for stage in models.stages:
        if isinstance(stage, BoostedTreesModel) and (
            scores := stage.importances.get(name)
        ):
            return scores[:num_features]
    model = get_fitted_model(models, name)
    return (
        model.featureImportances.toArray().tolist()[:num_features]
        if model
        else [0.0] * num_features
    )


def select_by_model(
    df: DataFrame,
    vector_col: str,
    num_features: int,
    learner: Learner,
    k: int,
    step: int | None = None,
) -> list[FeatureSelectionResult]:
    """Select the ``k`` most important features according to a tree model. The vector must have no missing values.

    With ``step``, run recursive feature elimination: drop that many of the least important features (highest
    index first on ties) and refit, until ``k`` remain.
    """
    remaining = list(range(num_features))
    results = {}
    iteration = 0
    while not iteration or len(remaining) > k:
        iteration += 1
        train_df = df.withColumn(
            learner.features, array_to_vector(take(vector_col, remaining))
        )
        scores = importances(
            fit_models(train_df, {"_selector": learner}), "_selector", len(remaining)
        )
        by_importance = sorted(
            zip(scores, remaining, strict=True), key=lambda entry: (entry[0], -entry[1])
        )
        n_to_drop = max(min(step or num_features, len(remaining) - k), 0)
        for rank, (importance, index) in enumerate(by_importance):
            results[index] = FeatureSelectionResult(
                index, iteration if rank < n_to_drop else None, importance
            )
        remaining = sorted(index for _, index in by_importance[n_to_drop:])
    return [results[index] for index in range(num_features)]


def importance_report(
    spark: SparkSession,
    model_importances: Mapping[str, Mapping[str, float]],
    features: Sequence[str],
) -> DataFrame:
    """Rank features by mean importance across models. Each ``<model>_importance`` is scaled by that model's maximum."""
    rows = []
    for feature in features:
        scaled = [
            scores.get(feature, 0.0) / (max(scores.values(), default=0.0) or 1.0)
            for scores in model_importances.values()
        ]
        rows.append((feature, *scaled, fmean(scaled)))
    ranked = [
        (*row, rank)
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[-1], row[0])), 1)
    ]
    model_fields = ", ".join(
        f"{model}_importance double" for model in model_importances
    )
    return create_literal_df(
        spark,
        ranked,
        f"feature string, {model_fields}, mean_importance double, feature_rank int",
    )
