"""Measure, score and clean the defect masks of steel sheets. Input rows are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwright.functions.bins import map_values
from foldwright.functions.columns import ColumnRef
from foldwright.functions.fields import composite_id
from foldwright.functions.numeric import percent
from foldwright.functions.text import has_text
from foldwright.learning.splits import TRAIN, VALID, group_holdout, in_split
from foldwright.operators import masks
from foldwright.operators.cleaning import fill_constant
from foldwright.operators.masks import ImageSize, parse_runs
from foldwright.operators.reshape import key_diff
from foldwright.operators.summaries import group_any, compute_kpis
from foldwright.runtime import checkpoint, run_concurrently, spread
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import deduplicate_scan, load

SHEET_CANVAS = ImageSize(height=256, width=1600)
DEFECT_CLASSES = (1, 2, 3, 4)
MIN_REGION_PIXELS = 3500
ANNOTATOR_ORIGIN = "annotator"
NETWORK_ORIGIN = "network"
IMAGE_CLASS_KEY = ("image_id", "class_id")
MASK_KEY = (*IMAGE_CLASS_KEY, "origin")


def load_annotated_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the annotated masks, deduplicated by image and class."""
    return deduplicate_scan(
        load(spark, data_dir, "defect_masks").where(
            F.col("origin") == ANNOTATOR_ORIGIN
        ),
        IMAGE_CLASS_KEY,
    )


def assign_split(image_col: ColumnRef) -> Column:
    """Assign about 20% of the images to ``valid`` and the rest to ``train``."""
    return F.when(group_holdout([image_col]), VALID).otherwise(TRAIN)


def pivot_masks_by_origin(
    spark: SparkSession, data_dir: str, *origins: str
) -> DataFrame:
    """Pivot the masks to one row per image and class, with a column of parsed runs named after each origin."""

    def get_encoded_pixels(class_id: int, origin: str) -> Column:
        return F.max(
            F.when(
                (F.col("class_id") == class_id) & (F.col("origin") == origin),
                F.col("encoded_pixels"),
            )
        )

    class_structs = [
        F.struct(
            F.lit(class_id).alias("class_id"),
            *(get_encoded_pixels(class_id, origin).alias(origin) for origin in origins),
        )
        for class_id in DEFECT_CLASSES
    ]
    images = (
        spread(load(spark, data_dir, "defect_masks"), "image_id")
        .groupBy("image_id")
        .agg(F.array(*class_structs).alias("classes"))
    )
    return images.select("image_id", F.inline("classes")).withColumns(
        {origin: parse_runs(origin, SHEET_CANVAS) for origin in origins}
    )


def write_submission(outputs: OutputStore, cleaned_masks: DataFrame) -> None:
    """Write masks as CSV, keyed by composite ids such as ``0a1b.jpg_3``."""
    outputs.csv(
        "submission",
        cleaned_masks.select(
            composite_id(*IMAGE_CLASS_KEY).alias("image_class"), "encoded_pixels"
        ),
    )


def mask_geometry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each mask's status, area, run count and bounding box. Also writes the merged runs and malformed masks."""
    outputs = OutputStore(spark, out_dir)
    parsed_masks = deduplicate_scan(
        load(spark, data_dir, "defect_masks"), MASK_KEY
    ).withColumn("runs", parse_runs("encoded_pixels", SHEET_CANVAS))
    parsed_masks = checkpoint(parsed_masks)
    is_malformed = F.col("runs").isNull()
    runs, _ = run_concurrently(
        lambda: outputs.table(
            "mask_runs", masks.merge_runs(parsed_masks, MASK_KEY, "runs")
        ),
        lambda: outputs.table(
            "malformed_masks", parsed_masks.where(is_malformed).drop("runs")
        ),
    )
    status = (
        F.when(is_malformed, "malformed")
        .when(F.size("runs") == 0, "empty")
        .otherwise("ok")
    )
    geometry = parsed_masks.select(*MASK_KEY, status.alias("status")).join(
        masks.mask_geometry(runs, MASK_KEY, SHEET_CANVAS), list(MASK_KEY), "left"
    )
    return fill_constant(geometry, {"area": 0, "n_runs": 0})


def dice_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the smoothed Dice score of predicted against annotated masks per image and class, and write the mean."""
    mask_pairs = pivot_masks_by_origin(
        spark, data_dir, ANNOTATOR_ORIGIN, NETWORK_ORIGIN
    )
    scores = checkpoint(
        masks.dice(
            mask_pairs, IMAGE_CLASS_KEY, truth=ANNOTATOR_ORIGIN, pred=NETWORK_ORIGIN
        )
    )
    OutputStore(spark, out_dir).json(
        "mean_dice",
        compute_kpis(scores, counts={"n_masks": "dice"}, means={"mean_dice": "dice"}),
    )
    return scores


def disagreement_masks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build masks of the network's false-negative and false-positive pixels for annotators to review.

    Also writes the images and classes with any such pixel as CSV.
    """
    mask_pairs = pivot_masks_by_origin(
        spark, data_dir, ANNOTATOR_ORIGIN, NETWORK_ORIGIN
    )
    mask_diffs = checkpoint(
        masks.diff_masks(
            mask_pairs, IMAGE_CLASS_KEY, truth=ANNOTATOR_ORIGIN, pred=NETWORK_ORIGIN
        )
    )
    OutputStore(spark, out_dir).csv(
        "disagreements",
        mask_diffs.where(F.col("missed_area") + F.col("spurious_area") > 0),
    )
    return mask_diffs


def annotation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sheets that have an image but no annotation, or an annotation but no image."""
    unmatched_ids = key_diff(
        load(spark, data_dir, "sheet_images"),
        load_annotated_masks(spark, data_dir),
        ["image_id"],
    )
    return unmatched_ids.select(
        "image_id",
        map_values("only_in", {"left": "annotation", "right": "photograph"}).alias(
            "lacks"
        ),
    )


def submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove small regions from each predicted mask, run-length encode the result and write it as a submission."""
    predicted_masks = pivot_masks_by_origin(spark, data_dir, NETWORK_ORIGIN)
    cleaned_masks = checkpoint(
        masks.drop_small_regions(
            predicted_masks, NETWORK_ORIGIN, SHEET_CANVAS, MIN_REGION_PIXELS
        ).drop(NETWORK_ORIGIN)
    )
    write_submission(OutputStore(spark, out_dir), cleaned_masks)
    return cleaned_masks


def heat_map(spark: SparkSession, data_dir: str, tile: int = 32) -> DataFrame:
    """Build a heat map of annotated defect locations per class, which can reveal a worn roller or a dirty lens.

    Returns one row per class and ``tile`` x ``tile`` pixel tile containing a defect: its ``top`` row and ``left``
    column, the ``n_sheets`` and ``n_pixels`` annotated there, and ``pct_of_class``. Malformed masks count as empty.
    """
    runs = masks.merge_runs(
        load_annotated_masks(spark, data_dir),
        IMAGE_CLASS_KEY,
        parse_runs("encoded_pixels", SHEET_CANVAS),
    )
    top, left = (F.col(axis) - F.col(axis) % tile for axis in ("row", "col"))
    # Each mask's runs are already in one partition, so its pixels are counted locally without a shuffle.
    pixels = masks.runs_to_pixels(runs, IMAGE_CLASS_KEY, SHEET_CANVAS)
    counts_per_sheet = pixels.groupBy(
        *IMAGE_CLASS_KEY, top.alias("top"), left.alias("left")
    ).count()
    tiles = counts_per_sheet.groupBy("class_id", "top", "left").agg(
        F.count("*").alias("n_sheets"), F.sum("count").alias("n_pixels")
    )
    return tiles.withColumn(
        "pct_of_class",
        percent("n_pixels", F.sum("n_pixels").over(Window.partitionBy("class_id"))),
    )


def image_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the annotated images that have defects, and assign all annotated images to an 80/20 train/validation split.

    Also writes the training and validation masks separately, the defect count per class and the defect rate.
    """
    outputs = OutputStore(spark, out_dir)
    annotations = checkpoint(
        load_annotated_masks(spark, data_dir).withColumn(
            "split", assign_split("image_id")
        )
    )
    is_defect = has_text("encoded_pixels")
    images = group_any(annotations, ["image_id", "split"], is_defect).select(
        "image_id",
        F.col("n_matches").cast("int").alias("n_classes"),
        F.col("any_match").alias("has_defect"),
        "split",
    )
    defects_per_class = annotations.groupBy("class_id").agg(
        F.count_if(is_defect).alias("n_defects")
    )
    defect_rate = compute_kpis(
        images,
        counts={"n_images": "image_id"},
        rates={"defect_pct": F.col("has_defect")},
    )
    run_concurrently(
        lambda: outputs.table("train_masks", annotations.where(in_split(TRAIN))),
        lambda: outputs.table("valid_masks", annotations.where(in_split(VALID))),
        lambda: outputs.json("defects_per_class", defects_per_class),
        lambda: outputs.json("defect_share", defect_rate),
    )
    return images
