"""Rigid transforms and overlap tests for 2D convex polygons."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.motion import Vector2D
from foldwright.functions.numeric import all_of

Polygon = Sequence[tuple[float, float]]


class RigidTransform(NamedTuple):
    """A rotation about the origin, given by its cosine and sine, followed by a translation by (x, y)."""

    x: Column
    y: Column
    cos: Column
    sin: Column

    def seen_from(self, other: RigidTransform) -> RigidTransform:
        """Express this transform in the coordinate frame of ``other``."""
        dx, dy = self.x - other.x, self.y - other.y
        return RigidTransform(
            dx * other.cos + dy * other.sin,
            dy * other.cos - dx * other.sin,
            self.cos * other.cos + self.sin * other.sin,
            self.sin * other.cos - self.cos * other.sin,
        )

    def inverse(self) -> RigidTransform:
        """Return the inverse transform."""
        x, y, cos, sin = self
        return RigidTransform(-x * cos - y * sin, x * sin - y * cos, cos, -sin)


def bounding_radius(polygon: Polygon) -> float:
    """Return the distance from the origin to the farthest vertex, which bounds the polygon at any rotation."""
    return max(math.hypot(x, y) for x, y in polygon)


def transform_vertices(polygon: Polygon, pose: RigidTransform) -> list[Vector2D]:
    """Apply a rigid transform to each vertex of a polygon."""
    return [
        Vector2D(
            pose.x + (x * pose.cos - y * pose.sin),
            pose.y + (x * pose.sin + y * pose.cos),
        )
        for x, y in polygon
    ]


def polygons_overlap(
    polygon: Polygon, relative_pose: RigidTransform, tolerance: float = 1e-9
) -> Column:
    """Check whether a convex polygon and a transformed copy of it overlap by more than ``tolerance``.

    Touching does not count. By the separating axis theorem, they are disjoint if and only if one lies entirely
    outside an edge of the other.
    """
    penetration_depths = []
    for vertices in (
        transform_vertices(polygon, relative_pose),
        transform_vertices(polygon, relative_pose.inverse()),
    ):
        for normal_x, normal_y, offset in _edge_normals_and_offsets(polygon):
            penetration_depths.append(
                offset
                - F.least(
                    *(normal_x * vertex.x + normal_y * vertex.y for vertex in vertices)
                )
            )
    return all_of(depth > tolerance for depth in penetration_depths)


def _edge_normals_and_offsets(polygon: Polygon) -> list[tuple[float, float, float]]:
    """Return each edge's outward unit normal and its offset along that normal."""
    edges = list(zip(polygon, [*polygon[1:], polygon[0]], strict=True))
    winding = math.copysign(1, sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in edges))
    half_planes = []
    for (x0, y0), (x1, y1) in edges:
        scale = winding / math.hypot(x1 - x0, y1 - y0)
        normal_x = (y1 - y0) * scale
        normal_y = (x0 - x1) * scale
        half_planes.append((normal_x, normal_y, normal_x * x0 + normal_y * y0))
    return half_planes
