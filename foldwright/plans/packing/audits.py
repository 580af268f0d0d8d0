"""Audit the layouts logged by packing solvers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwright.functions.columns import named
from foldwright.functions.fields import parse_decimal
from foldwright.functions.numeric import percent
from foldwright.operators import layouts
from foldwright.operators.sequences import build_sequences
from foldwright.operators.summaries import group_summary
from foldwright.operators.windows import lags
from foldwright.plans.scoring.log import load_latest_outputs
from foldwright.runtime import checkpoint

# Polygon vertices of the piece being packed.
TREE_VERTICES = ((0.0, 0.8), (-0.3, 0.0), (0.3, 0.0))
MIN_SPACING = 0.5
BASELINE_MODEL = "grid"
LAYOUT_KEY = ("item_id", "model_name")


def pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per layout and piece with ``x``, ``y`` and ``deg``. Unparseable values become null."""
    placement_cols = {
        name: parse_decimal(F.col("placement")[name], prefix="s")
        for name in ("x", "y", "deg")
    }
    return load_latest_outputs(spark, data_dir, "packing").select(
        *LAYOUT_KEY, F.col("target_name").alias("piece"), *named(placement_cols)
    )


def layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layout's bounding square and its improvement over the grid baseline for the same puzzle."""
    boxes = layouts.bounding_boxes(
        pieces(spark, data_dir), LAYOUT_KEY, TREE_VERTICES
    ).drop("x_min", "y_min")
    baseline_side = F.max(
        F.when(F.col("model_name") == BASELINE_MODEL, F.col("side"))
    ).over(Window.partitionBy("item_id"))
    return boxes.withColumn(
        "gain_pct", percent(baseline_side - F.col("side"), baseline_side)
    )


def collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pieces within a layout that overlap or violate the minimum spacing."""
    return layouts.collisions(
        pieces(spark, data_dir), LAYOUT_KEY, "piece", TREE_VERTICES, MIN_SPACING
    )


def rotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the piece rotation angles in each layout."""
    aggregations = {
        f"{statistic}_deg": (statistic, "deg")
        for statistic in ("mean", "std", "min", "max", "distinct")
    }
    return group_summary(pieces(spark, data_dir), LAYOUT_KEY, aggregations)


def size_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest bounding square per solver and piece count, and its growth over the previous count."""
    boxes = layouts.bounding_boxes(
        pieces(spark, data_dir), LAYOUT_KEY, TREE_VERTICES
    ).where(F.col("n_pieces") > 0)
    min_sides = group_summary(
        boxes,
        ["model_name", "n_pieces"],
        {"n_layouts": ("count", "side"), "side": ("min", "side")},
    )
    lagged_df = (
        build_sequences(checkpoint(min_sides), ["model_name"], ["n_pieces"])
        .derive(lags(["side"], [1]))
        .rows
    )
    return lagged_df.withColumn(
        "growth_pct", percent(F.col("side") - F.col("side_lag1"), "side_lag1")
    ).drop("side_lag1")
