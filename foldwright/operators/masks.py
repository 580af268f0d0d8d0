"""Run-length encoded (RLE) masks. Pixels are 1-indexed in column-major order, and masks are never rasterised."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foldwright.functions.columns import (
    ColumnRef,
    evaluate_once,
    column,
    columns,
    named,
    index_range,
)
from foldwright.functions.numeric import to_indicator, integer_divide
from foldwright.functions.text import WHITESPACE, null_to_empty, words
from foldwright.runtime import repartition_by_key


class ImageSize(NamedTuple):
    """Image dimensions in pixels."""

    height: int
    width: int

    @property
    def pixels(self) -> int:
        return self.height * self.width

    def row_of(self, pixel: ColumnRef) -> Column:
        return ((column(pixel) - 1) % self.height).cast("int")

    def column_of(self, pixel: ColumnRef) -> Column:
        return integer_divide(column(pixel) - 1, self.height).cast("int")


def parse_runs(text: ColumnRef, image_size: ImageSize) -> Column:
    """Parse RLE start/length pairs into an array of (``first``, ``last``) pixels, clipped to the image bounds.

    Null or blank text yields an empty mask. Text that is not pairs of positive integers yields null.
    """
    text = null_to_empty(text)
    image_end = F.lit(image_size.pixels + 1).cast("bigint")

    def build_runs(numbers: Column) -> Column:
        def build_run(index: Column) -> Column:
            start = numbers[2 * index]
            length = numbers[2 * index + 1]
            return F.struct(
                start.alias("first"),
                (F.least(start + length, image_end) - 1).alias("last"),
            )

        runs = F.transform(index_range(F.shiftright(F.size(numbers), 1)), build_run)
        is_valid = (F.size(numbers) % 2 == 0) & ~F.array_contains(numbers, 0)
        return F.when(is_valid, F.filter(runs, lambda run: run["first"] < image_end))

    # A number that overflows bigint casts to null. least() ignores nulls, so it is also clamped to image_end.
    numbers = F.transform(
        words(text), lambda token: F.least(token.try_cast("bigint"), image_end)
    )
    return F.when(
        ~text.rlike(f"[^0-9 {WHITESPACE}]"), evaluate_once(numbers, build_runs)
    )


def merge_runs(masks: DataFrame, keys: Sequence[str], runs: ColumnRef) -> DataFrame:
    """Merge each mask's overlapping and adjacent runs, returning one row per merged run (``first``, ``last``)."""
    return _merge_overlapping_runs(
        repartition_by_key(masks, keys).select(*columns(keys), F.inline(column(runs))),
        keys,
    )


def mask_geometry(
    runs: DataFrame, keys: Sequence[str], image_size: ImageSize
) -> DataFrame:
    """Compute each mask's ``area``, ``n_runs`` and inclusive bounding box from the output of :func:`merge_runs`."""
    spans_columns = image_size.column_of("first") != image_size.column_of("last")
    return runs.groupBy(*columns(keys)).agg(
        F.sum(F.col("last") - F.col("first") + 1).alias("area"),
        F.count("*").alias("n_runs"),
        F.min(F.when(spans_columns, 0).otherwise(image_size.row_of("first"))).alias(
            "row_min"
        ),
        F.max(
            F.when(spans_columns, image_size.height - 1).otherwise(
                image_size.row_of("last")
            )
        ).alias("row_max"),
        F.min(image_size.column_of("first")).alias("col_min"),
        F.max(image_size.column_of("last")).alias("col_max"),
    )


def runs_to_pixels(
    runs: DataFrame, keys: Sequence[str], image_size: ImageSize
) -> DataFrame:
    """Explode runs into one row per ``pixel``, with its 0-based ``row`` and ``col``."""
    pixels = runs.select(
        *columns(keys), F.explode(F.sequence("first", "last")).alias("pixel")
    )
    return pixels.withColumns(
        {"row": image_size.row_of("pixel"), "col": image_size.column_of("pixel")}
    )


def pixels_to_rle(
    pixels: DataFrame,
    keys: Sequence[str],
    first_col: str = "pixel",
    last_col: str = "pixel",
    area: str | None = None,
) -> DataFrame:
    """Run-length encode pixel indices as ``encoded_pixels`` per mask, optionally with its ``area``.

    Each row covers the inclusive range from ``first_col`` to ``last_col``. A mask with only null pixels is empty.
    """
    runs = _merge_overlapping_runs(
        pixels.select(
            *columns(keys),
            column(first_col).alias("first"),
            column(last_col).alias("last"),
        ),
        keys,
    )
    length = F.col("last") - F.col("first") + 1
    rle_values = F.flatten(
        F.sort_array(F.collect_list(F.when(length > 0, F.array("first", length))))
    )
    agg_exprs = {"encoded_pixels": F.array_join(rle_values.cast("array<string>"), " ")}
    if area:
        agg_exprs[area] = F.coalesce(F.sum(length), F.lit(0))
    return runs.groupBy(*columns(keys)).agg(*named(agg_exprs))


def diff_masks(
    pairs: DataFrame, keys: Sequence[str], truth: ColumnRef, pred: ColumnRef
) -> DataFrame:
    """Find the false negative (``missed``) and false positive (``spurious``) pixels of ``pred`` against ``truth``.

    Both columns come from :func:`parse_runs`. Returns the ``_area`` and RLE ``_pixels`` of each error type. A single
    sweep-line pass over the run boundaries counts the runs of each mask that cover each interval between them.
    """
    masks = pairs.select(
        *columns(keys),
        F.posexplode(F.array(column(truth), column(pred))).alias("_side", "_runs"),
    )
    runs = repartition_by_key(masks, keys).select(
        *columns(keys), "_side", F.inline_outer("_runs")
    )
    endpoints = F.posexplode(F.array("first", F.col("last") + 1)).alias("_end", "first")
    boundaries = runs.select(*columns(keys), "_side", endpoints)
    window = Window.partitionBy(*columns(keys)).orderBy("first")
    delta = 1 - 2 * F.col("_end")
    in_truth, in_pred = (
        F.sum(to_indicator(F.col("_side") == side) * delta).over(window) > 0
        for side in (0, 1)
    )
    intervals = boundaries.withColumns(
        {"last": F.lead("first").over(window) - 1, "_truth": in_truth, "_pred": in_pred}
    )

    # Null out matching intervals instead of filtering them, so every mask pair still gets an output row.
    is_mismatch = (F.col("_truth") != F.col("_pred")) & (
        F.col("last") >= F.col("first")
    )
    mismatches = intervals.withColumns(
        {name: F.when(is_mismatch, F.col(name)) for name in ("first", "last", "_truth")}
    )
    encoded = pixels_to_rle(
        mismatches, [*keys, "_truth"], "first", "last", area="_area"
    )
    error_types = {"missed": F.col("_truth"), "spurious": ~F.col("_truth")}
    agg_exprs = {
        f"{error_type}_{suffix}": F.coalesce(
            F.max(F.when(condition, F.col(source_col))), F.lit(default)
        )
        for suffix, source_col, default in (
            ("area", "_area", 0),
            ("pixels", "encoded_pixels", ""),
        )
        for error_type, condition in error_types.items()
    }
    return encoded.groupBy(*columns(keys)).agg(*named(agg_exprs))


def dice(
    pairs: DataFrame,
    keys: Sequence[str],
    truth: ColumnRef,
    pred: ColumnRef,
    smooth: float = 1.0,
) -> DataFrame:
    """Compute ``true_area``, ``pred_area``, ``overlap`` and smoothed ``dice`` for two :func:`parse_runs` columns.

    A single sweep-line pass computes the area of each mask and of their union, avoiding a pairwise join of runs.
    """
    masks = pairs.select(
        *columns(keys),
        F.posexplode(F.array(column(truth), column(pred))).alias("_side", "_runs"),
    )
    runs = masks.select(*columns(keys), "_side", F.inline_outer("_runs"))
    window = Window.partitionBy(*columns(keys)).orderBy("first", "last")
    area_filters = {
        "true_area": F.col("_side") == 0,
        "pred_area": F.col("_side") == 1,
        "_union": F.lit(True),
    }

    def count_new_pixels(condition: Column) -> Column:
        covered_end = F.greatest(
            F.col("first") - 1, _reached(F.when(condition, F.col("last")), window)
        )
        return F.greatest(F.when(condition, F.col("last") - covered_end), F.lit(0))

    increments = runs.withColumns(
        {name: count_new_pixels(condition) for name, condition in area_filters.items()}
    )
    areas = increments.groupBy(*columns(keys)).agg(
        *(F.sum(name).alias(name) for name in area_filters)
    )
    total_area = F.col("true_area") + F.col("pred_area")
    overlap = total_area - F.col("_union")
    return areas.withColumns(
        {
            "overlap": overlap,
            "dice": F.try_divide(2 * overlap + smooth, total_area + smooth),
        }
    ).drop("_union")


def drop_small_regions(
    masks: DataFrame, runs: ColumnRef, image_size: ImageSize, min_size: int = 3500
) -> DataFrame:
    """Remove 8-connected components smaller than ``min_size`` pixels from a :func:`parse_runs` column.

    Adds ``n_kept``, ``n_removed``, and the ``area`` and ``encoded_pixels`` of the filtered mask. Components never
    span images, so they are labelled per row in a UDF rather than with iterative joins.
    """
    height = image_size.height

    @F.arrow_udf("n_kept int, n_removed int, area bigint, encoded_pixels string")
    def filter_components(batch: pa.Array) -> pa.Array:
        rows = []
        for mask in batch:
            bounds = (
                [field.to_numpy() for field in mask.values.flatten()]
                if mask.is_valid
                else np.zeros((2, 0), int)
            )
            starts, stops = _split_runs_by_column(
                *_union(bounds[0] - 1, bounds[1]), height
            )
            labels = label_runs(starts, stops, height)
            component_sizes = np.bincount(labels, stops - starts)
            keep = component_sizes[labels] >= min_size
            n_kept = len(np.unique(labels[keep]))
            rows.append(
                {
                    "n_kept": np.int32(n_kept),
                    "n_removed": np.int32(np.count_nonzero(component_sizes) - n_kept),
                    "area": (stops - starts)[keep].sum(),
                    "encoded_pixels": encode_runs(*_union(starts[keep], stops[keep])),
                }
            )
        return pa.array(rows)

    # Spark cannot plan a Python UDF over nested array functions; explode forces its argument to be evaluated first.
    cleaned = masks.withColumn("_runs", F.explode(F.array(column(runs)))).withColumn(
        "_cleaned", filter_components("_runs")
    )
    return (
        cleaned.drop("encoded_pixels")
        .select("*", "_cleaned.*")
        .drop("_runs", "_cleaned")
    )


def encode_runs(starts: np.ndarray, stops: np.ndarray) -> str:
    """Encode 0-based, half-open runs as an RLE string of 1-based start and length pairs."""
    return " ".join(
        map(str, np.column_stack([starts + 1, stops - starts]).ravel().tolist())
    )


def _merge_overlapping_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*columns(keys)).orderBy("first", "last")
    is_new_run = to_indicator(F.col("first") > _reached(F.col("last"), window) + 1)
    with_run_id = runs.withColumn("_opens", is_new_run).withColumn(
        "_run", F.sum("_opens").over(window)
    )
    merged = with_run_id.groupBy(*columns(keys), "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return merged.drop("_run")


def _reached(last: Column, window: WindowSpec) -> Column:
    """Return the maximum pixel index covered by the preceding runs in the window."""
    return F.max(last).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _union(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [stops[:-1][has_gap], stops[-1:]]
    )


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range into ``counts[i]`` consecutive integers from ``starts[i]``; return (range indices, values)."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) - (np.cumsum(counts) - counts - starts)[range_idx],
    )


def _split_runs_by_column(
    starts: np.ndarray, stops: np.ndarray, height: int
) -> tuple[np.ndarray, np.ndarray]:
    run_idx, col_idx = _expand_ranges(
        starts // height, (stops - 1) // height - starts // height + 1
    )
    return np.maximum(starts[run_idx], col_idx * height), np.minimum(
        stops[run_idx], (col_idx + 1) * height
    )


def label_runs(starts: np.ndarray, stops: np.ndarray, height: int) -> np.ndarray:
    """Label sorted single-column runs with the index of the first run in their 8-connected component."""
    # Pad each column with an empty row so its bottom pixel is not treated as adjacent to the top of a later column.
    padding = starts // height
    padded_starts = starts + padding
    padded_stops = stops + padding
    stride = height + 1
    first_adjacent = np.searchsorted(padded_stops, padded_starts + stride)
    left, right = _expand_ranges(
        first_adjacent,
        np.searchsorted(padded_starts, padded_stops + stride, "right") - first_adjacent,
    )
    labels = np.arange(len(starts))
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
