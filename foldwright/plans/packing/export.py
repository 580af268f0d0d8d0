"""Select and export the best layouts for submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import named
from foldwright.functions.fields import format_decimal, zero_pad
from foldwright.operators import layouts
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import top_k
from foldwright.plans.packing.audits import LAYOUT_KEY, TREE_VERTICES, pieces
from foldwright.runtime import checkpoint, run_concurrently
from foldwright.sources.outputs import OutputStore

# Decimal places for each numeric submission column, and for rounding side lengths before comparing them.
COLUMN_DECIMALS = {"x": 6, "y": 6, "deg": 1}
SIDE_DECIMALS = 6
_PIECE_ID_PATTERN = r"\A([0-9]+)_(0|[1-9][0-9]*)\z"


def submission_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the pieces of each puzzle's smallest complete, non-overlapping layout, formatted for submission.

    Ties are broken by solver name. Also writes the submission, the invalid layouts with their rejection reasons,
    and the puzzles that have no valid layout.
    """
    outputs = OutputStore(spark, out_dir)
    pieces_df = checkpoint(pieces(spark, data_dir))
    validation_df = checkpoint(_validate_layouts(pieces_df))
    valid_layouts = validation_df.where(F.col("reason").isNull()).drop("reason")
    best_layouts = top_k(
        valid_layouts, [F.round("side", SIDE_DECIMALS), "model_name"], 1, by=["item_id"]
    )

    formatted_cols = {
        name: format_decimal(name, decimals, prefix="s")
        for name, decimals in COLUMN_DECIMALS.items()
    }
    selected_pieces = lookup_join(
        pieces_df, best_layouts, LAYOUT_KEY, how="inner"
    ).withColumnRenamed("piece", "piece_id")
    export_df = checkpoint(
        selected_pieces.select(
            "item_id", "piece_id", "model_name", "side", *named(formatted_cols)
        )
    )
    item_status = validation_df.groupBy("item_id").agg(
        F.bool_and(F.col("reason").isNotNull()).alias("is_unsolved")
    )
    run_concurrently(
        lambda: outputs.csv(
            "submission", export_df.select("item_id", "piece_id", *COLUMN_DECIMALS)
        ),
        lambda: outputs.csv(
            "ineligible_layouts", validation_df.dropna(subset="reason").drop("side")
        ),
        lambda: outputs.csv(
            "unsolved_items", item_status.where("is_unsolved").select("item_id")
        ),
    )
    return export_df


def _validate_layouts(pieces_df: DataFrame) -> DataFrame:
    """Return each layout's ``side`` and first rejection ``reason``, if any. Assumes piece ids are unique per layout."""
    declared_size = F.regexp_extract("piece", _PIECE_ID_PATTERN, 1)
    piece_index = F.regexp_extract("piece", _PIECE_ID_PATTERN, 2).try_cast("bigint")
    n_pieces = F.count("*")
    size_matches = (F.min(declared_size) == F.max(declared_size)) & (
        F.min(declared_size) == zero_pad(n_pieces, 3)
    )
    is_complete = (
        size_matches
        & (F.count(piece_index) == n_pieces)
        & (F.max(piece_index) < n_pieces)
    )
    completeness_df = pieces_df.groupBy(*LAYOUT_KEY).agg(
        is_complete.alias("is_complete")
    )
    overlap_counts = (
        layouts.collisions(pieces_df, LAYOUT_KEY, "piece", TREE_VERTICES)
        .groupBy(*LAYOUT_KEY)
        .agg(F.count("*").alias("n_overlaps"))
    )

    boxes = layouts.bounding_boxes(pieces_df, LAYOUT_KEY, TREE_VERTICES)
    reason = (
        F.when(F.col("n_bad") > 0, "unreadable placement")
        .when(~F.col("is_complete"), "wrong piece ids")
        .when(F.col("n_overlaps") > 0, "overlapping pieces")
    )
    layout_stats = boxes.join(completeness_df, list(LAYOUT_KEY)).join(
        overlap_counts, list(LAYOUT_KEY), "left"
    )
    return layout_stats.select(*LAYOUT_KEY, "side", reason.alias("reason"))
