"""Connected-component labelling of pixel probability tables. Images are tiled so no task holds a whole image.

Pixels above the threshold are packed into 64-bit words before the shuffle. Components are first labelled within each
tile. Pixels on tile borders are then joined to their neighbours in other tiles, and the minimum label is propagated
across adjacent components. Pixels are numbered as in :mod:`masks`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, columns
from foldwright.functions.numeric import finite, integer_divide
from foldwright.operators.graphs import connected_components
from foldwright.operators.joins import lookup_join
from foldwright.operators.layouts import bounding_boxes
from foldwright.operators.masks import ImageSize, label_runs
from foldwright.runtime import checkpoint, limit_arrow_batch_size

TILE_SIZE = 256
_WORD_BITS = 64
# Flush once this many runs are buffered, since a noisy tile can produce up to 32 runs per word.
_RUNS_PER_BATCH = 65_536
_RUN_FIELDS = ("piece", "first", "last")
# (row, column) offsets of four of a pixel's eight neighbours. The other four are covered by symmetry.
_NEIGHBOR_OFFSETS = ((1, 0), (-1, 1), (0, 1), (1, 1))


def find_regions(
    pixels: DataFrame,
    keys: Sequence[str],
    image_size: ImageSize,
    threshold: float = 0.5,
    probability: ColumnRef = "probability",
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return each image's regions as pixel runs, each spanning ``first`` to ``last`` within one image column.

    A region is an 8-connected set of pixels with a probability strictly above ``threshold``. Its ``region`` id is its
    lowest pixel number. ``pixels`` has zero-based ``row`` and ``col``. Pixels that are missing, outside ``image_size``
    or without a finite probability are treated as background. ``tile`` affects only the execution plan.
    """
    is_in_bounds = F.col("row").between(0, image_size.height - 1) & F.col(
        "col"
    ).between(0, image_size.width - 1)
    foreground = pixels.where((finite(probability) > threshold) & is_in_bounds)
    runs = checkpoint(_pieces(foreground, keys, image_size.height, tile))
    labels = connected_components(_join_adjacent_pieces(runs, keys, image_size, tile))
    labelled = lookup_join(
        runs.withColumn("_id", _piece_id(keys)), labels.toDF("_id", "_label"), ["_id"]
    )
    return labelled.select(
        *columns(keys),
        F.coalesce("_label.piece", "piece").alias("region"),
        "first",
        "last",
    )


def region_boxes(
    runs: DataFrame, keys: Sequence[str], image_size: ImageSize, margin: int = 0
) -> DataFrame:
    """Return the ``area`` and inclusive bounding box of each region from :func:`find_regions`.

    Boxes are padded by ``margin`` and clipped to the image bounds.
    """
    endpoints = runs.select(
        "*", F.posexplode(F.array("first", "last")).alias("_end", "_pixel")
    )
    points = endpoints.withColumns(
        {"x": image_size.column_of("_pixel"), "y": image_size.row_of("_pixel")}
    )
    area = F.sum(F.col("_end") * (F.col("last") - F.col("first") + 1))
    boxes = bounding_boxes(
        points, [*keys, "region"], margin=margin, extra={"area": area}
    )

    def clip_bounds(axis: str, start: str, length: str, limit: int) -> list[Column]:
        low = F.greatest(start, F.lit(0))
        high = F.least(F.col(start) + F.col(length), F.lit(limit - 1))
        return [
            low.cast("int").alias(f"{axis}_min"),
            high.cast("int").alias(f"{axis}_max"),
        ]

    bounds = *clip_bounds("row", "y_min", "height", image_size.height), *clip_bounds(
        "col", "x_min", "width", image_size.width
    )
    return boxes.select(*columns(keys), "region", "area", *bounds)


def _pieces(
    foreground: DataFrame, keys: Sequence[str], height: int, tile: int
) -> DataFrame:
    """Return each tile's foreground runs, with the lowest pixel number of their tile-local component as ``piece``."""
    bit_offset = (F.col("row") % tile % _WORD_BITS).cast("int")
    tile_coords = [
        integer_divide(axis, tile).alias(f"_tile_{axis}") for axis in ("row", "col")
    ]
    word_start = (
        F.col("col").cast("bigint") * height + F.col("row") - bit_offset
    ).alias("top")
    bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    ).alias("bits")
    words = foreground.groupBy(*columns(keys), *tile_coords, word_start).agg(bits)
    tiles = words.groupBy(*columns(keys), "_tile_row", "_tile_col").agg(
        F.collect_list(F.struct("top", "bits"))
    )
    limit_arrow_batch_size(tiles)
    run_fields = (F.lit(0).cast("bigint").alias(name) for name in _RUN_FIELDS)
    schema = tiles.select(*columns(keys), *run_fields).schema
    return tiles.drop("_tile_row", "_tile_col").mapInArrow(
        partial(_iter_run_batches, height=height), schema
    )


def _iter_run_batches(
    batches: Iterator[pa.RecordBatch], height: int
) -> Iterator[pa.RecordBatch]:
    """Expand (keys, tile words) rows into (keys, run) rows, buffering only a few tiles' runs at a time."""
    for batch in batches:
        *keys, word_lists = batch.columns
        buffer, buffered_runs = [], 0
        for tiles_read, tile_words in enumerate(word_lists, 1):
            buffer.append(
                _extract_tile_runs(
                    *(field.to_numpy() for field in tile_words.values.flatten()), height
                )
            )
            buffered_runs += buffer[-1].shape[1]
            if buffered_runs >= _RUNS_PER_BATCH or tiles_read == len(batch):
                row_indices = np.repeat(
                    np.arange(tiles_read - len(buffer), tiles_read),
                    [runs.shape[1] for runs in buffer],
                )
                fields = [*(key.take(row_indices) for key in keys), *np.hstack(buffer)]
                yield pa.record_batch(fields, [*batch.schema.names[:-1], *_RUN_FIELDS])
                buffer, buffered_runs = [], 0


def _extract_tile_runs(
    word_starts: np.ndarray, bits: np.ndarray, height: int
) -> np.ndarray:
    order = np.argsort(word_starts)
    word_index, offset = np.divmod(
        np.flatnonzero(np.unpackbits(bits[order].view(np.uint8), bitorder="little")),
        _WORD_BITS,
    )
    pixels = word_starts[order][word_index] + offset
    is_run_start = np.append(True, (np.diff(pixels) > 1) | (pixels[1:] % height == 0))
    starts = pixels[is_run_start]
    stops = pixels[np.roll(is_run_start, -1)] + 1
    return np.stack([starts[label_runs(starts, stops, height)] + 1, starts + 1, stops])


def _join_adjacent_pieces(
    runs: DataFrame, keys: Sequence[str], image_size: ImageSize, tile: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between tile-local components that are adjacent across a tile boundary."""

    def is_on_border(coordinate: Column) -> Column:
        return (coordinate % tile).isin(0, tile - 1)

    border_run_pixels = F.when(
        is_on_border(image_size.column_of("first")), F.sequence("first", "last")
    )
    pixel = F.explode(border_run_pixels.otherwise(F.array("first", "last"))).alias(
        "pixel"
    )
    border = runs.select(
        F.struct(*columns(keys)).alias("image"), _piece_id(keys).alias("a"), pixel
    )
    border = border.select(
        "image",
        "a",
        image_size.row_of("pixel").alias("row"),
        image_size.column_of("pixel").alias("col"),
    )
    border = border.where(is_on_border(F.col("row")) | is_on_border(F.col("col")))

    def cross_tile_neighbor(row_offset: int, col_offset: int) -> Column:
        row = F.col("row") + row_offset
        col = F.col("col") + col_offset
        crosses_tile = (integer_divide(row, tile) != integer_divide("row", tile)) | (
            integer_divide(col, tile) != integer_divide("col", tile)
        )
        return F.when(crosses_tile, F.struct(row.alias("row"), col.alias("col")))

    neighbors = border.select(
        "image",
        F.col("a").alias("b"),
        F.inline(
            F.array(*(cross_tile_neighbor(*offset) for offset in _NEIGHBOR_OFFSETS))
        ),
    )
    return border.join(neighbors, ["image", "row", "col"]).select("a", "b")


def _piece_id(keys: Sequence[str]) -> Column:
    return F.struct(*columns(keys), "piece")
