"""Convert defect probability maps into region bounding boxes and cleaned masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.operators.joins import semi_join
from foldwright.operators.masks import ImageSize, pixels_to_rle
from foldwright.operators.regions import find_regions, region_boxes
from foldwright.operators.reshape import array_to_long, stack
from foldwright.plans.defects.masks import MIN_REGION_PIXELS, SHEET_CANVAS
from foldwright.runtime import checkpoint, run_concurrently
from foldwright.sources.media import iter_images, read_scans
from foldwright.sources.outputs import OutputStore

PROBABILITY_THRESHOLD = 0.5
BOX_MARGIN = 10
# Distance from the image median, in grey levels, at which a pixel's defect probability reaches 1.
CONTRAST_SCALE = 32


def probability_regions(
    spark: SparkSession, scan_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute bounding boxes for the regions that contrast with each sheet's median grey level, flagging small ones.

    Requires no trained model. Reads the latest readable scan of each sheet. Writes the names of the unreadable
    scans and one mask per sheet with the small regions removed.
    """
    outputs = OutputStore(spark, out_dir)
    scans = read_scans(spark, scan_dir)
    regions, masks = postprocess_probabilities(
        compute_pixel_contrast(scans.images, SHEET_CANVAS), scans.chosen
    )
    run_concurrently(
        lambda: outputs.csv("kept_masks", masks),
        lambda: outputs.csv("unreadable_scans", scans.unreadable),
    )
    return regions


def postprocess_probabilities(
    pixels: DataFrame, sheets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Convert any model's pixel probabilities into one row per region and one mask of retained regions per sheet."""
    runs = find_regions(pixels, ["image_id"], SHEET_CANVAS, PROBABILITY_THRESHOLD)
    boxes = checkpoint(region_boxes(runs, ["image_id"], SHEET_CANVAS, BOX_MARGIN))
    meets_min_area = (F.col("area") >= MIN_REGION_PIXELS).alias("is_kept")
    retained_runs = stack(
        [
            semi_join(runs, boxes.where(meets_min_area), ["image_id", "region"]),
            sheets.select("image_id"),
        ]
    )
    first_pixel = F.col("region").cast("int").alias("first_pixel")
    regions = boxes.select(
        "image_id",
        first_pixel,
        "area",
        meets_min_area,
        "row_min",
        "row_max",
        "col_min",
        "col_max",
    )
    return regions, pixels_to_rle(retained_runs, ["image_id"], "first", "last")


def compute_pixel_contrast(images: DataFrame, image_size: ImageSize) -> DataFrame:
    """Return one row per pixel (``row``, ``col``) at ``image_size``, with its greyscale contrast as ``probability``."""

    def compute_probability_maps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for image in iter_images(batches):
            grey_levels = np.frombuffer(image["pixels"], np.uint8)
            median = np.searchsorted(
                np.bincount(grey_levels).cumsum(), (len(grey_levels) + 1) // 2
            )
            probabilities = np.minimum(
                np.abs(np.arange(256) - median) / CONTRAST_SCALE, 1
            )[grey_levels]
            column_major = resize_bilinear(
                probabilities.reshape(image["height"], -1), image_size
            ).T.ravel()
            yield pa.record_batch(
                {"image_id": [image["image_id"]], "chances": [column_major]}
            )

    probability_maps = images.mapInArrow(
        compute_probability_maps, "image_id string, chances array<double>"
    )
    pixels = array_to_long(
        probability_maps, ["image_id"], "chances", value="probability"
    )
    pixel_index = F.col("position") + 1
    coordinates = {
        "row": image_size.row_of(pixel_index),
        "col": image_size.column_of(pixel_index),
    }
    return pixels.withColumns(coordinates).drop("position")


def resize_bilinear(image: np.ndarray, target_size: ImageSize) -> np.ndarray:
    """Resize a 2D array by bilinear interpolation, with half-pixel centres, aligned outer edges and edge padding.

    Weights stay integers until the final division, so rounding error cannot push a value off an exact threshold.
    """
    if image.shape == target_size:
        return image
    for size in target_size:
        lower_index, weight = np.divmod(
            (2 * np.arange(size) + 1) * len(image) - size, 2 * size
        )
        lower_values, upper_values = (
            image[np.clip(lower_index + offset, 0, len(image) - 1)].T
            for offset in (0, 1)
        )
        image = lower_values * (2 * size - weight) + upper_values * weight
    return image / (4 * target_size.pixels)
