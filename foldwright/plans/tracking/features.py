"""Player tracking features computed from the frames observed before the throw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions import motion
from foldwright.functions.columns import named
from foldwright.functions.fields import height_in_inches, parse_decimal
from foldwright.functions.motion import Vector2D, position_vector
from foldwright.functions.numeric import finite
from foldwright.learning.metrics import rmse_2d
from foldwright.learning.splits import horizon_weight
from foldwright.operators import tracking
from foldwright.operators.joins import attach_last_observation, semi_join
from foldwright.operators.ordering import get_latest_records
from foldwright.operators.profiling import sketch_profile
from foldwright.operators.sequences import WindowFeatures, Sequences, build_sequences
from foldwright.operators.windows import differences, lags, rolling
from foldwright.runtime import checkpoint
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import deduplicate_scan, load

TRACK_KEY = ("game_id", "play_id", "player_id")
ROW_KEY = (*TRACK_KEY, "frame_id")
FRAME_KEY = ("game_id", "play_id", "frame_id")
# The only columns used for window features over a track.
MOTION_COLUMNS = ("x", "y", "s", "a")
FIELD_SIZE = (120.0, 53.3)
FRAMES_PER_SECOND = 10.0
# Defaults for players whose height or weight is missing or unparseable.
DEFAULT_HEIGHT_INCHES = 72.0
DEFAULT_WEIGHT_POUNDS = 200.0


def load_phase_rows(spark: SparkSession, data_dir: str, phase: str) -> DataFrame:
    """Load the raw rows of the ``input`` or ``output`` phase, including duplicates."""
    return (
        load(spark, data_dir, "tracking_frames")
        .where(F.col("phase") == phase)
        .drop("phase", "week_no")
    )


def load_future_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated frames after the throw, with positions as ``true_x`` and ``true_y`` (null if unknown)."""
    future_df = load_phase_rows(spark, data_dir, "output").dropDuplicates(list(ROW_KEY))
    return future_df.select(
        *ROW_KEY, finite("x").alias("true_x"), finite("y").alias("true_y")
    )


def ball() -> Vector2D:
    """Return the ball's landing position."""
    return position_vector("ball_land_x", "ball_land_y", 0)


def build_kinematic_features() -> dict[str, Column]:
    """Build per-row column expressions for body metrics, motion and motion relative to the ball."""
    height_inches = F.coalesce(
        height_in_inches("player_height"), F.lit(DEFAULT_HEIGHT_INCHES)
    )
    body_features = motion.body_metrics(
        F.coalesce(parse_decimal("player_weight"), F.lit(DEFAULT_WEIGHT_POUNDS)),
        height_inches,
        "s",
    )
    motion_features = motion.kinematics(
        position_vector("x", "y", 0), ball(), "s", "a", "dir", "o"
    )
    motion_features = {
        name.replace("target", "ball"): value for name, value in motion_features.items()
    }
    angle_gap = motion_features.pop("angle_gap")
    return {
        "bmi": body_features.pop("bmi"),
        **motion_features,
        **body_features,
        "angle_gap": angle_gap,
    }


def add_history_features(tracks: Sequences) -> DataFrame:
    """Add lags and rolling statistics of position and speed, and frame-to-frame changes in speed and acceleration."""
    tracks = tracks.with_columns({name: finite(name) for name in MOTION_COLUMNS})
    window_features = [
        feature
        for name in ("x", "y", "s")
        for feature in (lags([name]), rolling([name], (3, 5, 7), min_values=1))
    ]
    jerk = WindowFeatures(
        lambda w: {"jerk": F.abs("a") - F.abs(F.lag("a").over(w))}, before=1
    )
    return tracks.derive(*window_features, differences(["s"]), jerk).rows


def compute_neighbour_features(
    latest_df: DataFrame, players_df: DataFrame
) -> DataFrame:
    """Compute neighbour features for each row of ``latest_df`` from the same frame in ``players_df``.

    ``players_df`` must already be deduplicated.
    """
    velocity_cols = dict(
        zip(
            ("vx", "vy"),
            motion.heading_to_unit_vector("dir").scaled(finite("s", 0)),
            strict=True,
        )
    )
    dfs_with_velocity = (
        df.withColumns(velocity_cols) for df in (latest_df, players_df)
    )
    return tracking.neighbor_features(
        *dfs_with_velocity, FRAME_KEY, "player_id", "player_side"
    ).drop("frame_id")


def add_baseline_forecast(future_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each future row to its track's last observation and add the projected position, residuals and row weight."""
    forecast_df = attach_last_observation(
        future_df, history_df, TRACK_KEY, "frame_id", FRAMES_PER_SECOND
    )
    baseline = motion.project_position(
        position_vector("x", "y"), "s", "a", "dir", F.col("delta_seconds"), FIELD_SIZE
    )
    residuals = {
        f"residual_{axis}": F.col(f"true_{axis}") - F.col(f"base_{axis}")
        for axis in "xy"
    }
    forecast_df = forecast_df.withColumns({"base_x": baseline.x, "base_y": baseline.y})
    return forecast_df.withColumns(
        {**residuals, "row_weight": horizon_weight("delta_frames")}
    )


def kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity, bearing to the ball, alignment, momentum and body metrics for every observed row."""
    return deduplicate_scan(load_phase_rows(spark, data_dir, "input"), ROW_KEY).select(
        *ROW_KEY, *named(build_kinematic_features())
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling statistics and differences over each player's track."""
    observed_df = load_phase_rows(spark, data_dir, "input").select(
        *ROW_KEY, *MOTION_COLUMNS
    )
    tracks = build_sequences(
        observed_df,
        TRACK_KEY,
        ["frame_id"],
        prepare=lambda df: df.dropDuplicates(list(ROW_KEY)),
    )
    return add_history_features(tracks).drop(*MOTION_COLUMNS)


def formation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's formation features per observed frame, and each player's position within the formation."""
    observed_df = load_phase_rows(spark, data_dir, "input").select(
        *ROW_KEY, "player_side", "x", "y", "ball_land_x", "ball_land_y"
    )
    formation_df = tracking.formation(
        observed_df,
        FRAME_KEY,
        "player_side",
        ball(),
        lambda df: df.dropDuplicates([*ROW_KEY, "player_side"]),
    )
    return formation_df.select(*ROW_KEY, *tracking.FORMATION_COLUMNS)


def neighbor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features of the teammates and opponents nearest to each player's last observed position."""
    observed_df = load_phase_rows(spark, data_dir, "input").select(
        *ROW_KEY, "player_side", "x", "y", "s", "dir"
    )
    latest_df = checkpoint(get_latest_records(observed_df, TRACK_KEY, "frame_id"))
    return compute_neighbour_features(
        latest_df,
        checkpoint(
            semi_join(observed_df, latest_df, FRAME_KEY).dropDuplicates(list(ROW_KEY))
        ),
    )


def motion_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extrapolate each player's last observed motion to the future frames, with residuals and training weights.

    Also writes the baseline's two-dimensional RMSE.
    """
    history_df = load_phase_rows(spark, data_dir, "input").select(
        *ROW_KEY, "x", "y", "s", "a", "dir"
    )
    forecast_df = add_baseline_forecast(load_future_frames(spark, data_dir), history_df)
    forecast_df = checkpoint(
        forecast_df.select(
            *ROW_KEY,
            "delta_frames",
            "base_x",
            "base_y",
            "residual_x",
            "residual_y",
            "row_weight",
        )
    )
    OutputStore(spark, out_dir).json(
        "baseline_score",
        forecast_df.agg(rmse_2d("residual_x", "residual_y").alias("rmse")),
    )
    return forecast_df


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile speed and acceleration by player role in a single pass, with approximate quartiles and player counts."""
    profile = sketch_profile(
        load_phase_rows(spark, data_dir, "input"),
        ["s", "a"],
        ["player_role"],
        "player_id",
    )
    return profile.withColumnsRenamed({"feature": "measure", "n_entities": "n_players"})
