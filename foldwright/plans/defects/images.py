"""Segment defects in images of steel sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.learning.segmentation import fit_tile_network, segment
from foldwright.learning.splits import TEST, TRAIN, VALID, in_split
from foldwright.learning.vision import PatchNetwork
from foldwright.operators.masks import dice, drop_small_regions, parse_runs
from foldwright.plans.defects.masks import (
    DEFECT_CLASSES,
    IMAGE_CLASS_KEY,
    MIN_REGION_PIXELS,
    SHEET_CANVAS,
    load_annotated_masks,
    write_submission,
)
from foldwright.runtime import checkpoint, run_concurrently
from foldwright.sources.media import read_scans
from foldwright.sources.outputs import OutputStore

# Hold out one in every N annotated sheets for validation.
VALIDATION_STRIDE = 5


def segment_sheets(
    spark: SparkSession,
    scan_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    tiles_per_class: int = 100,
) -> DataFrame:
    """Predict the four defect masks of every sheet with a network trained on 80% of the annotated sheets.

    Reads the latest readable scan of each sheet, resized to ``SHEET_CANVAS``, and the annotations in ``data_dir``.
    Training uses ``tiles_per_class`` tiles per class from each training image. Small regions are removed. Also
    writes the model, its Dice score on the validation images, a submission, and the list of unreadable scans.
    """
    outputs = OutputStore(spark, out_dir)
    scans = read_scans(spark, scan_dir)
    true_masks = load_annotated_masks(spark, data_dir).select(
        *IMAGE_CLASS_KEY, parse_runs("encoded_pixels", SHEET_CANVAS).alias("runs")
    )
    true_masks = checkpoint(true_masks)
    annotated_images = true_masks.select(
        "image_id", F.lit(True).alias("is_annotated")
    ).distinct()
    split = (
        F.when(F.isnull("is_annotated"), TEST)
        .when(F.col("scan_id") % VALIDATION_STRIDE == 0, VALID)
        .otherwise(TRAIN)
    )
    sheets = checkpoint(
        scans.chosen.join(annotated_images, "image_id", "left").withColumn(
            "split", split
        )
    )

    # Exclude sheets with a malformed mask: the defect's location is unknown, so it would be learned as background.
    train_sheets = sheets.where(in_split(TRAIN)).join(
        true_masks.where(F.isnull("runs")), "image_id", "anti"
    )
    train_masks = true_masks.join(train_sheets, "image_id", "semi")
    model = fit_tile_network(
        scans.images, train_masks, SHEET_CANVAS, len(DEFECT_CLASSES), tiles_per_class
    )
    raw_masks = segment(
        scans.images,
        PatchNetwork.load(outputs.model("tile_network", model)),
        SHEET_CANVAS,
    )
    cleaned_masks = drop_small_regions(
        raw_masks, "runs", SHEET_CANVAS, MIN_REGION_PIXELS
    ).join(sheets, "image_id")
    predictions = checkpoint(
        cleaned_masks.select(
            *IMAGE_CLASS_KEY, "scan_id", "split", "area", "encoded_pixels"
        )
    )
    run_concurrently(
        lambda: outputs.json(
            "validation_overlap",
            _compute_dice_score(predictions.where(in_split(VALID)), true_masks),
        ),
        lambda: write_submission(outputs, predictions),
        lambda: outputs.csv("unreadable_scans", scans.unreadable),
    )
    return predictions


def _compute_dice_score(predictions: DataFrame, true_masks: DataFrame) -> DataFrame:
    """Compute the micro-averaged Dice score against identically post-processed annotations, skipping malformed ones."""
    predicted_masks = predictions.select(
        *IMAGE_CLASS_KEY, F.col("encoded_pixels").alias("found")
    )
    scorable_masks = predicted_masks.join(
        true_masks.where(F.isnull("runs")), list(IMAGE_CLASS_KEY), "anti"
    )
    mask_pairs = drop_small_regions(
        scorable_masks.join(true_masks, list(IMAGE_CLASS_KEY), "left"),
        "runs",
        SHEET_CANVAS,
        MIN_REGION_PIXELS,
    )
    scores = dice(
        checkpoint(mask_pairs),
        IMAGE_CLASS_KEY,
        parse_runs("encoded_pixels", SHEET_CANVAS),
        parse_runs("found", SHEET_CANVAS),
    )
    micro_dice = (2 * F.sum("overlap") + 1) / (
        F.sum("true_area") + F.sum("pred_area") + 1
    )
    return scores.agg(F.count("*").alias("n_masks"), micro_dice.alias("dice"))
