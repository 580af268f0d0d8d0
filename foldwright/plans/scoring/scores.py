"""Evaluation of logged numeric predictions. Metrics use only the latest output when a model was rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import is_finite
from foldwright.learning import metrics
from foldwright.operators.profiling import density
from foldwright.operators.projection import drop_missing
from foldwright.operators.reshape import to_wide
from foldwright.plans.scoring.log import load_latest_outputs, load_logged_outputs
from foldwright.runtime import checkpoint
from foldwright.sources.outputs import OutputStore

# Weight of each biomass target in the overall score.
BIOMASS_WEIGHTS = {"green": 0.1, "dead": 0.1, "clover": 0.1, "gdm": 0.2, "total": 0.5}
ROAD_FEATURES = ("speed_limit", "curvature", "num_lanes")
_MODEL_KEY = ["model_name"]


def regression_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank road and steel models by cross-validated RMSE, with its standard deviation and gain over the linear baseline."""
    predictions_df = drop_missing(
        load_latest_outputs(spark, data_dir, "road", "steel"), ["fold", "truth", "pred"]
    )
    predictions_df = checkpoint(
        predictions_df.select("task", "model_name", "fold", "truth", "pred")
    )
    group_keys = ["task", "model_name"]
    fold_metrics = metrics.regression_metrics(predictions_df, [*group_keys, "fold"])
    OutputStore(spark, out_dir).json("fold_scores", fold_metrics)
    leaderboard_df = metrics.leaderboard(
        fold_metrics, "rmse", ["task"], baseline="linear"
    ).join(metrics.regression_metrics(predictions_df, group_keys), group_keys)
    cv_cols = ["fold_rmse_mean", "fold_rmse_std", "model_rank", "gain_pct"]
    return leaderboard_df.select(
        *group_keys, "n_rows", "n_folds", "rmse", "mae", "r2", *cv_cols
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall, F1 and AUC for each diagnosis model."""
    return metrics.classification_metrics(
        load_latest_outputs(spark, data_dir, "diabetes"), _MODEL_KEY
    )


def classifier_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for each diagnosis model, and rank the models by accuracy."""
    return metrics.classification_report(
        load_latest_outputs(spark, data_dir, "diabetes")
    )


def classifier_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each diagnosis model's ROC curve, using every distinct score as a threshold."""
    return metrics.roc_curve(
        load_latest_outputs(spark, data_dir, "diabetes"), _MODEL_KEY
    )


def biomass_weighted_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single weighted R² across all five targets for each biomass model."""
    return metrics.weighted_r2(
        load_latest_outputs(spark, data_dir, "biomass"),
        _MODEL_KEY,
        "target_name",
        BIOMASS_WEIGHTS,
    )


def biomass_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per image and model with a column per biomass target, averaging reruns."""
    predictions_df = load_logged_outputs(spark, data_dir, "biomass").where(
        F.col("target_name").isin(*BIOMASS_WEIGHTS) & is_finite("pred")
    )
    return to_wide(
        predictions_df,
        ["item_id", "model_name"],
        "target_name",
        list(BIOMASS_WEIGHTS),
        "pred",
        extra={"n_rows": F.count("*")},
    )


def polymer_weighted_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each polymer model's MAE per property and the total weighted by property range and rarity."""
    scores = metrics.weighted_mae(
        load_latest_outputs(spark, data_dir, "polymer"), _MODEL_KEY, "target_name"
    )
    return scores.withColumnRenamed("wmae", "model_wmae")


def road_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accident risk model's error per bin of each road feature, and the error trend along the feature."""
    features = {name: F.col("road")[name] for name in ROAD_FEATURES}
    return metrics.error_by_feature_bin(
        load_latest_outputs(spark, data_dir, "road"), _MODEL_KEY, features
    )


def road_prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of predicted and true accident risk for each model."""
    predictions_df = drop_missing(
        load_latest_outputs(spark, data_dir, "road"), ["truth", "pred"]
    )
    return density(
        predictions_df,
        ["pred", "truth"],
        [step / 100 for step in range(101)],
        _MODEL_KEY,
    )
