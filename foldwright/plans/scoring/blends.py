"""Blend weight selection for ensembles of logged model predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import named
from foldwright.functions.numeric import clip, row_sum, shares
from foldwright.learning.blending import (
    blend,
    error_weights,
    grid_blend,
    search_weights,
    try_weights,
    weight_grid,
)
from foldwright.learning.metrics import (
    auc,
    unpivot_by_model,
    mark_best_trial,
    regression_metrics,
    rmse,
)
from foldwright.operators.profiling import corr_matrix
from foldwright.operators.reshape import complete
from foldwright.plans.scoring.log import (
    CASE_KEY,
    REACTION_TARGETS,
    load_latest_outputs,
    pivot_reaction_predictions,
    pivot_predictions_by_model,
)
from foldwright.runtime import checkpoint, repartition_by_key, create_literal_df, spread
from foldwright.sources.outputs import OutputStore

STEEL_MODELS = ("boost", "extra", "forest", "linear", "net")
ROAD_MODELS = ("boost", "forest", "linear")
REACTION_MODELS = ("boost", "forest", "physics")
DIAGNOSIS_MODELS = ("net", "boost")
# Blended scores that match to this many decimal places are treated as ties.
_DECIMALS = 9


def steel_blend_schemes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare six error-based weighting schemes for the steel models and apply the best blend to the test items."""
    schema = "scheme string, model_name string, model_rmse double, weight double, blend_rmse double, is_best boolean"
    predictions_df = checkpoint(
        pivot_predictions_by_model(
            load_latest_outputs(spark, data_dir, "steel"), STEEL_MODELS
        )
    )
    model_errors = _compute_model_errors(predictions_df, STEEL_MODELS)
    if not model_errors:
        _write_blended_submission(
            OutputStore(spark, out_dir), predictions_df, STEEL_MODELS
        )
        return create_literal_df(spark, [], schema)

    schemes = error_weights(model_errors)
    (blend_errors,) = predictions_df.agg(
        *named(
            {name: rmse("truth", blend(weights)) for name, weights in schemes.items()}
        )
    ).collect()
    best_scheme = min(schemes, key=lambda name: (blend_errors[name], name))
    _write_blended_submission(
        OutputStore(spark, out_dir), predictions_df, schemes[best_scheme]
    )
    rows = [
        (
            name,
            model.model_name,
            model.rmse,
            weights[model.model_name],
            blend_errors[name],
            name == best_scheme,
        )
        for name, weights in schemes.items()
        for model in model_errors
    ]
    return create_literal_df(spark, rows, schema)


def steel_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the steel models' predictions. Less correlated models gain more from blending."""
    return corr_matrix(
        pivot_predictions_by_model(
            load_latest_outputs(spark, data_dir, "steel"), STEEL_MODELS
        ),
        STEEL_MODELS,
    )


def road_risk_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend three models' accident risk predictions for each road, weighted by RMSE and MAE and clipped to [0, 1]."""
    predictions_df = checkpoint(
        pivot_predictions_by_model(
            load_latest_outputs(spark, data_dir, "road"), ROAD_MODELS
        )
    )
    model_errors = _compute_model_errors(predictions_df, ROAD_MODELS)
    weights = error_weights(model_errors)["combined"] if model_errors else ROAD_MODELS
    return predictions_df.select(
        *CASE_KEY, "truth", clip(blend(weights), 0.0, 1.0).alias("blended_risk")
    )


def reaction_blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search blend weights for three yield models in 5% steps, computing every blend's MAE in a single pass."""
    predictions_df = (
        pivot_reaction_predictions(
            load_latest_outputs(spark, data_dir, "reaction"), REACTION_MODELS
        )
        .drop("fold")
        .dropna()
    )
    blended_cols = [
        grid_blend({model: f"{model}_{target}" for model in REACTION_MODELS})
        for target in REACTION_TARGETS
    ]
    abs_errors = [
        F.abs(share - F.col(target))
        for share, target in zip(shares(blended_cols), REACTION_TARGETS, strict=True)
    ]
    trials_df = search_weights(
        repartition_by_key(predictions_df, ["item_id"]),
        REACTION_MODELS,
        F.avg(row_sum(abs_errors) / len(abs_errors)),
    )
    return trials_df.withColumnsRenamed({"n_rows": "n_items", "loss": "mae"})


def classifier_blend_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid search blends of two diagnosis models by exact AUC in 5% steps and apply the best to the test items."""
    predictions_df = checkpoint(
        pivot_predictions_by_model(
            load_latest_outputs(spark, data_dir, "diabetes"), DIAGNOSIS_MODELS
        )
    )
    blended_score = F.round(
        grid_blend({model: model for model in DIAGNOSIS_MODELS}), _DECIMALS
    )
    blended_df = try_weights(
        spread(predictions_df.where(F.col("truth").isin(0, 1))), DIAGNOSIS_MODELS
    ).withColumn("pred", blended_score)
    auc_df = auc(blended_df, ["net_pct"]).withColumnRenamed("n_rows", "n_cases")
    full_grid_df = complete(
        auc_df,
        ["net_pct"],
        ([grid_point["net_pct"]] for grid_point in weight_grid(DIAGNOSIS_MODELS)),
        n_cases=0,
    )
    trials_df = checkpoint(
        mark_best_trial(full_grid_df, -F.col("auc"), prefer=["net_pct"])
    )

    best_trial = trials_df.where("is_best").first()
    weights = (
        {"net": best_trial.net_pct, "boost": 100 - best_trial.net_pct}
        if best_trial
        else DIAGNOSIS_MODELS
    )
    _write_blended_submission(OutputStore(spark, out_dir), predictions_df, weights)
    return trials_df


def _compute_model_errors(
    predictions_df: DataFrame, models: Sequence[str]
) -> list[Row]:
    """Collect one row of regression metrics per model, or an empty list if no case has ground truth."""
    return regression_metrics(
        unpivot_by_model(predictions_df, "truth", models), ["model_name"]
    ).collect()


def _write_blended_submission(
    outputs: OutputStore,
    predictions_df: DataFrame,
    weights: Mapping[str, float] | Sequence[str],
) -> None:
    outputs.csv(
        "submission",
        predictions_df.where(F.col("truth").isNull()).select(
            *CASE_KEY, blend(weights).alias("pred")
        ),
    )
