"""Forecast player positions after the throw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import columns
from foldwright.functions.features import rule_indicators
from foldwright.functions.fields import composite_id
from foldwright.functions.numeric import all_not_null, is_finite, square
from foldwright.learning.crossval import cross_validate, has_fold
from foldwright.learning.estimators import (
    REGRESSION,
    boosted,
    residual,
    repartition_for_training,
)
from foldwright.learning.metrics import rmse_2d
from foldwright.learning.splits import group_fold
from foldwright.learning.stages import TREE_FEATURES, ZeroFillAssembler, chain_stages
from foldwright.operators.joins import semi_join
from foldwright.operators.ordering import top_k
from foldwright.operators.projection import feature_names, select_features
from foldwright.operators.sequences import Sequences
from foldwright.operators.tracking import FORMATION_COLUMNS, formation
from foldwright.plans.tracking import features
from foldwright.plans.tracking.features import (
    FIELD_SIZE,
    FRAME_KEY,
    MOTION_COLUMNS,
    ROW_KEY,
    TRACK_KEY,
)
from foldwright.runtime import checkpoint, parallel_map, run_concurrently
from foldwright.sources.outputs import OutputStore

NUM_FOLDS = 5
GBT_REGRESSOR = boosted(REGRESSION, trees=15, featureSubsetStrategy="0.5").on(
    weight="row_weight"
)
ROLE_FLAGS = {
    "is_receiver": "Targeted Receiver",
    "is_coverage": "Defensive Coverage",
    "is_passer": "Passer",
}
SIDE_FLAGS = {"is_offense": "Offense", "is_defense": "Defense"}
# Maximum number of rows that a row's temporal features depend on.
_LOOKBACK_ROWS = 7
_TARGET_COLUMNS = ("true_x", "true_y", "residual_x", "residual_y")


def position_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast positions with a per-axis residual model on top of a baseline extrapolated from each player's motion.

    Folds are grouped by track to prevent leakage between adjacent frames. Also writes per-fold scores and models,
    and a submission with the predictions for unlabelled rows.
    """
    outputs = OutputStore(spark, out_dir)
    dataset_df = _build_forecast_dataset(spark, data_dir)
    feature_cols = feature_names(
        dataset_df, exclude=[*ROW_KEY, *_TARGET_COLUMNS, "row_weight"]
    )
    assembler = ZeroFillAssembler.of(inputs=feature_cols, output=TREE_FEATURES)
    fold = F.when(all_not_null(["true_x", "true_y"]), group_fold(TRACK_KEY, NUM_FOLDS))
    output_cols = [*ROW_KEY, "fold", "true_x", "true_y", "base_x", "base_y"]
    assembled_df = assembler.transform(dataset_df).withColumn("fold", fold)
    model_input_df = repartition_for_training(
        assembled_df.select(*output_cols, "row_weight", TREE_FEATURES), ROW_KEY
    )

    learners = {
        f"pred_{axis}": residual(
            GBT_REGRESSOR, f"true_{axis}", f"base_{axis}", bounds=(0.0, size)
        )
        for axis, size in zip("xy", FIELD_SIZE, strict=True)
    }
    models = cross_validate(model_input_df, learners, NUM_FOLDS)
    forecast_df = checkpoint(
        models.predict(model_input_df).select(*output_cols, *learners)
    )

    def save_fold_model(fold_index: int) -> None:
        outputs.model(
            f"model_fold_{fold_index}",
            chain_stages(assembler, models.without_fold[fold_index]),
        )

    submission_df = (
        forecast_df.where(~has_fold())
        .select(composite_id(*ROW_KEY), *learners)
        .toDF("id", "x", "y")
    )
    run_concurrently(
        lambda: outputs.json("fold_scores", _compute_cv_scores(forecast_df)),
        lambda: outputs.csv("submission", submission_df),
        lambda: parallel_map(save_fold_model, range(NUM_FOLDS)),
    )
    return forecast_df


def _compute_cv_scores(forecast_df: DataFrame) -> DataFrame:
    def compute_rmse(prefix: str) -> Column:
        return rmse_2d(
            F.col(f"{prefix}_x") - F.col("true_x"),
            F.col(f"{prefix}_y") - F.col("true_y"),
        )

    by_fold = forecast_df.where(has_fold()).groupBy("fold")
    return by_fold.agg(
        compute_rmse("pred").alias("rmse"), compute_rmse("base").alias("baseline_rmse")
    )


def _build_forecast_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    future_df = checkpoint(features.load_future_frames(spark, data_dir))
    last_observed_df = _get_last_observations(
        features.load_phase_rows(spark, data_dir, "input"), future_df
    )
    baseline_df = features.add_baseline_forecast(future_df, last_observed_df)
    return baseline_df.where(all_not_null(["base_x", "base_y"])).withColumns(
        _build_horizon_features()
    )


def _get_last_observations(observed_df: DataFrame, future_df: DataFrame) -> DataFrame:
    """Return the last observed row, with all features, for each track that has future frames.

    The input is first filtered to the last few rows of each track and the frames in which tracks end. String columns
    are read only from those frames, because aggregating them forces a sort-based aggregation.
    """
    motion_df = semi_join(
        observed_df.select(*ROW_KEY, *MOTION_COLUMNS), future_df, TRACK_KEY
    ).dropDuplicates(list(ROW_KEY))
    recent_df = top_k(
        motion_df, [F.desc("frame_id")], _LOOKBACK_ROWS, by=TRACK_KEY, rank="age"
    )
    track_ends_df = (
        features.add_history_features(Sequences(recent_df, TRACK_KEY, ("frame_id",)))
        .where(F.col("age") == 1)
        .drop("age")
    )
    track_ends_df = checkpoint(track_ends_df.where(is_finite("x") & is_finite("y")))
    players_df = checkpoint(
        semi_join(observed_df, track_ends_df, FRAME_KEY).dropDuplicates(list(ROW_KEY))
    )
    ordered_cols = columns(
        dict.fromkeys([*observed_df.columns, *track_ends_df.columns])
    )
    last_observed_df = checkpoint(
        track_ends_df.join(players_df.drop(*MOTION_COLUMNS), list(ROW_KEY)).select(
            *ordered_cols
        )
    )
    formation_df, neighbours_df = run_concurrently(
        lambda: checkpoint(
            formation(players_df, FRAME_KEY, "player_side", features.ball()).select(
                *ROW_KEY, *FORMATION_COLUMNS
            )
        ),
        lambda: checkpoint(
            features.compute_neighbour_features(last_observed_df, players_df)
        ),
    )
    role_rules = {
        name: F.col("player_role") == role for name, role in ROLE_FLAGS.items()
    }
    side_rules = {
        name: F.col("player_side") == side for name, side in SIDE_FLAGS.items()
    }
    features_df = last_observed_df.withColumns(
        features.build_kinematic_features() | rule_indicators(role_rules | side_rules)
    )
    return (
        select_features(features_df, keep=ROW_KEY)
        .join(formation_df, list(ROW_KEY))
        .join(neighbours_df, list(TRACK_KEY))
    )


def _build_horizon_features() -> dict[str, Column]:
    """Build per-axis distance features that scale with the horizon, as trees cannot form these interaction terms."""
    seconds, terms = F.col("delta_seconds"), {}
    for axis, ball_landing, ball_direction in zip(
        "xy", features.ball(), (F.cos("ball_angle"), F.sin("ball_angle")), strict=True
    ):
        terms[f"run_{axis}"] = F.col(f"v{axis}") * seconds
        terms[f"push_{axis}"] = F.col(f"a{axis}") * square(seconds)
        terms[f"steer_{axis}"] = (
            ball_direction * F.col("s") - F.col(f"v{axis}")
        ) * square(seconds)
        terms[f"to_ball_{axis}"] = ball_landing - F.col(f"base_{axis}")
    return terms
