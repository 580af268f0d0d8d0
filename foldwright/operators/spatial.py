"""2D proximity joins. A grid index restricts comparisons to nearby cells, avoiding a cross join per scene."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import columns, constant, named
from foldwright.functions.motion import Vector2D
from foldwright.functions.numeric import clip, is_finite
from foldwright.operators.joins import DimensionTable, lookup_join
from foldwright.operators.ordering import max_group_size, top_k
from foldwright.runtime import checkpoint, repartition_by_key, spread

# Scenes with more points than this are searched on finer grids.
CROWDED_SCENE = 128
# Offsets to a cell itself and its four forward neighbours, so that each pair of cells is compared only once.
_FORWARD_CELL_OFFSETS = [[0, 0], [0, 1], [1, -1], [1, 0], [1, 1]]
_GRID_KEY = ("_level", "_cx", "_cy")
_CELL_ROWS_PER_TASK = 2000
_MAX_GRID_LEVEL = 24
_MAX_CELL_INDEX = float(2**60)


def find_close_pairs(
    points: DataFrame, scene_keys: Sequence[str], point_id: str, within: float
) -> DataFrame:
    """Find all unordered pairs of points (``x``, ``y``) in the same scene that are closer than ``within``.

    Returns the scene keys, the remaining columns of both points as structs ``a`` and ``b`` (``a`` has the smaller
    id), and their ``distance``.
    """
    point_struct = F.struct(
        *columns(name for name in points.columns if name not in scene_keys)
    )
    cell_coords = {"_cx": _cell(F.col("x"), within), "_cy": _cell(F.col("y"), within)}
    grid_index = DimensionTable(
        _filter_finite_points(points).select(
            *columns(scene_keys), *named(cell_coords), point_struct.alias("b")
        ),
        [*scene_keys, *cell_coords],
    )
    offset = F.col("_step")
    a = F.col("a")
    b = F.col("b")
    probes = (
        spread(grid_index.table)
        .withColumnRenamed("b", "a")
        .withColumn(
            "_step", F.explode(constant(_FORWARD_CELL_OFFSETS, "array<array<int>>"))
        )
        .withColumns({"_cx": F.col("_cx") + offset[0], "_cy": F.col("_cy") + offset[1]})
    )
    pairs = grid_index.attach(probes, how="inner", rows_per_task=_CELL_ROWS_PER_TASK)
    is_ordered = a[point_id] < b[point_id]
    distance = Vector2D(a["x"] - b["x"], a["y"] - b["y"]).length()
    return pairs.where(
        (is_ordered | (offset[0] != 0) | (offset[1] != 0)) & (distance < within)
    ).select(
        *columns(scene_keys),
        F.when(is_ordered, a).otherwise(b).alias("a"),
        F.when(is_ordered, b).otherwise(a).alias("b"),
        distance.alias("distance"),
    )


def neighbors(
    queries: DataFrame,
    points: DataFrame,
    scene_keys: Sequence[str],
    point_id: str,
    k: int = 8,
    radius: float = 35.0,
    min_distance: float = 1e-6,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each query point in its scene, breaking ties by lowest id.

    Neighbours must be within ``radius`` and farther than ``min_distance``, which excludes the query point itself.
    Returns the query columns, the point's columns as the struct ``neighbor``, ``distance`` and ``neighbor_rank``.
    Both inputs must have ``x`` and ``y``, and ``point_id`` must be unique within a scene.
    """
    queries = _filter_finite_points(queries)
    points = _filter_finite_points(points)
    location_keys = [*scene_keys, "x", "y"]
    cell_keys = [*scene_keys, *_GRID_KEY]
    if max_group_size(points, scene_keys) <= CROWDED_SCENE:
        probes = _explode_probe_cells(queries.withColumn("_level", F.lit(0)), radius)
        grid_index = _index_points_by_cell(
            points.withColumn("_level", F.lit(0)), cell_keys, radius
        )
        pairs = repartition_by_key(probes, cell_keys).join(
            grid_index.hint("merge"), cell_keys
        )
        return _rank_neighbors(
            pairs, [*scene_keys, point_id], point_id, k, radius, min_distance
        )

    # Only the k lowest ids at a location can be selected, and queries at the same location share the same result.
    points = checkpoint(top_k(points, [point_id], k, by=location_keys))
    locations = queries.select(*columns(location_keys)).distinct()
    locations = checkpoint(
        _assign_search_levels(locations, points, scene_keys, k, radius, min_distance)
    )
    points_by_level = lookup_join(
        points,
        locations.select(*columns(scene_keys), "_level").distinct(),
        scene_keys,
        how="inner",
    )
    probes = DimensionTable(_explode_probe_cells(locations, radius), cell_keys)
    pairs = probes.attach(
        _index_points_by_cell(points_by_level, cell_keys, radius),
        how="inner",
        rows_per_task=_CELL_ROWS_PER_TASK,
    )
    return lookup_join(
        queries,
        _rank_neighbors(pairs, location_keys, point_id, k, radius, min_distance),
        location_keys,
        how="inner",
    )


def _filter_finite_points(points: DataFrame) -> DataFrame:
    return points.where(is_finite("x") & is_finite("y"))


def _cell(coordinate: Column, size: Column | float) -> Column:
    return F.floor(clip(coordinate / size, -_MAX_CELL_INDEX, _MAX_CELL_INDEX))


def _cell_size(radius: float) -> Column:
    return radius / F.pow(F.lit(2.0), F.col("_level"))


def _assign_grid_cells(df: DataFrame, radius: float) -> DataFrame:
    return df.withColumns(
        {
            "_cx": _cell(F.col("x"), _cell_size(radius)),
            "_cy": _cell(F.col("y"), _cell_size(radius)),
        }
    )


def _assign_search_levels(
    locations: DataFrame,
    points: DataFrame,
    scene_keys: Sequence[str],
    k: int,
    radius: float,
    min_distance: float,
) -> DataFrame:
    """Assign each location the finest grid level at which its cell is guaranteed to hold ``k`` neighbours, or 0.

    The cell size halves at each level. Points are deduplicated per finest-level cell, and at most four of those cells
    can be within ``min_distance`` of a location, hence the ``k + 4`` threshold.
    """
    finest_level = (
        min(_MAX_GRID_LEVEL, int(math.log2(radius / (2 * min_distance))))
        if min_distance
        else _MAX_GRID_LEVEL
    )
    all_levels = F.explode(constant(list(range(1, finest_level + 1)), "array<int>"))
    cell_keys = [*scene_keys, *_GRID_KEY]
    dense_scenes = (
        points.groupBy(*columns(scene_keys))
        .count()
        .where(F.col("count") > CROWDED_SCENE)
        .drop("count")
    )
    occupied_cells = _assign_grid_cells(
        lookup_join(points, dense_scenes, scene_keys, how="semi").withColumn(
            "_level", F.lit(finest_level)
        ),
        radius,
    )
    occupied_cells = occupied_cells.groupBy(*columns(cell_keys)).agg(
        F.min("x").alias("x"), F.min("y").alias("y")
    )
    counts = (
        _assign_grid_cells(occupied_cells.withColumn("_level", all_levels), radius)
        .groupBy(*columns(cell_keys))
        .count()
    )
    dense_cells = counts.where(F.col("count") >= k + 4).drop("count")
    candidates = _assign_grid_cells(
        lookup_join(
            locations,
            dense_cells.select(*columns(scene_keys), "_level").distinct(),
            scene_keys,
        ),
        radius,
    )
    matched = lookup_join(
        candidates, dense_cells.withColumn("_full", F.lit(True)), cell_keys
    )
    level = F.coalesce(F.max(F.when(F.col("_full"), F.col("_level"))), F.lit(0))
    return matched.groupBy(*columns(locations.columns)).agg(level.alias("_level"))


def _explode_probe_cells(queries: DataFrame, radius: float) -> DataFrame:
    """Explode each query into one row per cell to search at its level, out to one cell diagonal or at most ``radius``."""
    size = _cell_size(radius)
    search_radius = F.least(F.lit(radius), math.sqrt(2) * size) * (1 + 1e-9)
    for axis, cell_col in (("x", "_cx"), ("y", "_cy")):
        cell_range = F.sequence(
            _cell(F.col(axis) - search_radius, size),
            _cell(F.col(axis) + search_radius, size),
        )
        queries = queries.withColumn(cell_col, F.explode(cell_range))
    return queries


def _index_points_by_cell(
    points: DataFrame, cell_keys: Sequence[str], radius: float
) -> DataFrame:
    point_struct = F.struct(
        *columns(name for name in points.columns if name not in cell_keys)
    )
    return _assign_grid_cells(points, radius).select(
        *columns(cell_keys), point_struct.alias("neighbor")
    )


def _rank_neighbors(
    pairs: DataFrame,
    query_keys: Sequence[str],
    point_id: str,
    k: int,
    radius: float,
    min_distance: float,
) -> DataFrame:
    neighbor = F.col("neighbor")
    distance = Vector2D(neighbor["x"] - F.col("x"), neighbor["y"] - F.col("y")).length()
    with_distance = pairs.drop(*_GRID_KEY).withColumn("distance", distance)
    eligible = with_distance.where(
        (F.col("distance") > min_distance) & (F.col("distance") <= radius)
    )
    return top_k(
        eligible,
        ["distance", neighbor[point_id]],
        k,
        by=query_keys,
        rank="neighbor_rank",
    )
