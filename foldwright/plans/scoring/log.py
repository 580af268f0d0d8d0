"""Helpers for loading and pivoting the log of model and solver outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import named
from foldwright.functions.numeric import finite
from foldwright.operators.ordering import get_latest_records
from foldwright.operators.reshape import build_pivot_aggregates
from foldwright.sources.tables import load

CASE_KEY = ("item_id", "target_name")
# The model whose rows define the expected cases and their ground truth.
PRIMARY_MODEL = "boost"
REACTION_TARGETS = ("sm", "product_2", "product_3")


def load_logged_outputs(spark: SparkSession, data_dir: str, *tasks: str) -> DataFrame:
    """Load all logged outputs for the given tasks, including reruns."""
    return load(spark, data_dir, "model_outputs").where(F.col("task").isin(*tasks))


def load_latest_outputs(spark: SparkSession, data_dir: str, *tasks: str) -> DataFrame:
    """Load the latest output per model and case for the given tasks."""
    return get_latest_records(
        load_logged_outputs(spark, data_dir, *tasks),
        ["task", *CASE_KEY, "model_name"],
        "output_id",
    )


def pivot_predictions_by_model(
    outputs_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot to one column per model, keeping only the cases predicted by all ``models``.

    ``truth`` comes from the primary model and is null if unknown.
    """
    truth_aggs = build_pivot_aggregates(
        "model_name", {PRIMARY_MODEL: "truth"}, finite("truth"), F.max
    )
    prediction_aggs = build_pivot_aggregates(
        "model_name", models, finite("pred"), F.max
    )
    pivoted_df = (
        outputs_df.where(F.col("model_name").isin(*models))
        .groupBy(*CASE_KEY)
        .agg(*named(truth_aggs | prediction_aggs))
    )
    return pivoted_df.dropna(subset=list(models))


def pivot_reaction_predictions(
    outputs_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per reaction item with a ``<model>_<target>`` column for each prediction.

    Also includes the first model's ground truth and the item's minimum fold.
    """
    aggs = {"fold": F.min("fold")}
    for model in models:
        model_target = F.when(F.col("model_name") == model, F.col("target_name"))
        if model == models[0]:
            aggs |= build_pivot_aggregates(
                model_target, REACTION_TARGETS, finite("truth"), F.max
            )
        aggs |= build_pivot_aggregates(
            model_target,
            {target: f"{model}_{target}" for target in REACTION_TARGETS},
            finite("pred"),
            F.max,
        )
    filtered_df = outputs_df.where(
        F.col("model_name").isin(*models) & F.col("target_name").isin(*REACTION_TARGETS)
    )
    return filtered_df.groupBy("item_id").agg(*named(aggs))
