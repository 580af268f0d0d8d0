"""Validation of layouts of identical convex pieces, each positioned by the columns ``x``, ``y`` and ``deg``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import columns, named
from foldwright.functions.numeric import all_not_null, square
from foldwright.functions.shapes import (
    Polygon,
    RigidTransform,
    transform_vertices,
    polygons_overlap,
    bounding_radius,
)
from foldwright.operators.spatial import find_close_pairs


def bounding_boxes(
    pieces: DataFrame,
    layout_keys: Sequence[str],
    outline: Polygon | None = None,
    margin: float = 0.0,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the axis-aligned bounding box of each layout, padded by ``margin`` on every side.

    Returns ``n_pieces``, the count ``n_bad`` of pieces with an incomplete placement, ``x_min``, ``y_min``, ``width``,
    ``height``, the ``side`` of the bounding square and its ``area_per_piece``. Without an outline the rows are treated
    as points, such as the foreground pixels of a scan. ``extra`` aggregates are computed in the same pass.
    """
    if outline is None:
        is_placed = all_not_null(["x", "y"])
        xs = F.array("x")
        ys = F.array("y")
    else:
        pieces = _with_rotation(pieces)
        vertices = transform_vertices(
            outline, RigidTransform(*columns(RigidTransform._fields))
        )
        is_placed = all_not_null(["x", "y", "deg"])
        xs = F.array(*(vertex.x for vertex in vertices))
        ys = F.array(*(vertex.y for vertex in vertices))
    x_min, y_min = (
        F.min(F.when(is_placed, F.array_min(coords))) - margin for coords in (xs, ys)
    )
    x_max, y_max = (
        F.max(F.when(is_placed, F.array_max(coords))) + margin for coords in (xs, ys)
    )
    boxes = pieces.groupBy(*columns(layout_keys)).agg(
        F.count_if(is_placed).alias("n_pieces"),
        F.count_if(~is_placed).alias("n_bad"),
        x_min.alias("x_min"),
        y_min.alias("y_min"),
        (x_max - x_min).alias("width"),
        (y_max - y_min).alias("height"),
        *named(extra or {}),
    )
    side = F.greatest("width", "height")
    return boxes.withColumns(
        {"side": side, "area_per_piece": F.try_divide(square(side), "n_pieces")}
    )


def collisions(
    pieces: DataFrame,
    layout_keys: Sequence[str],
    piece_id: str,
    outline: Polygon,
    min_distance: float = 0.0,
) -> DataFrame:
    """Find pairs ``piece_a``, ``piece_b`` in a layout that overlap or have origins closer than ``min_distance``."""
    placed = _with_rotation(pieces.where(all_not_null(["x", "y", "deg"]))).select(
        *columns([*layout_keys, piece_id, *RigidTransform._fields])
    )
    pairs = find_close_pairs(
        placed, layout_keys, piece_id, max(min_distance, 2 * bounding_radius(outline))
    )
    pose_a, pose_b = (
        RigidTransform(*(F.col(side)[name] for name in RigidTransform._fields))
        for side in "ab"
    )
    relative_poses = pairs.select(
        *columns(layout_keys),
        F.col("a")[piece_id].alias("piece_a"),
        F.col("b")[piece_id].alias("piece_b"),
        "distance",
        (F.col("distance") < min_distance).alias("is_close"),
        # A generator prevents Spark from inlining this expression into every term of the filter below.
        F.inline(F.array(F.struct(*named(pose_b.seen_from(pose_a)._asdict())))),
    )
    flagged = relative_poses.withColumn(
        "is_overlap",
        polygons_overlap(outline, RigidTransform(*columns(RigidTransform._fields))),
    )
    return flagged.where(F.col("is_close") | F.col("is_overlap")).drop(
        *RigidTransform._fields
    )


def _with_rotation(pieces: DataFrame) -> DataFrame:
    angle = F.radians(F.col("deg") % 360)
    return pieces.withColumns({"cos": F.cos(angle), "sin": F.sin(angle)})
