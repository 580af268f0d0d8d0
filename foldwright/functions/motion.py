"""2D kinematics using compass angles: 0 degrees points along the y axis and 90 along the x axis."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef
from foldwright.functions.numeric import clip, finite

_SOFTENING_EPSILON = 1e-6
_BMI_IMPERIAL_FACTOR = 703


class Vector2D(NamedTuple):
    """A 2D vector whose components are column expressions."""

    x: Column
    y: Column

    def scaled(self, factor: Column) -> Vector2D:
        return Vector2D(self.x * factor, self.y * factor)

    def minus(self, other: Vector2D) -> Vector2D:
        return Vector2D(self.x - other.x, self.y - other.y)

    def dot(self, other: Vector2D) -> Column:
        return self.x * other.x + self.y * other.y

    def length(self) -> Column:
        return F.sqrt(self.dot(self))

    def angle(self) -> Column:
        """Return the angle in radians, anticlockwise from the x axis."""
        return F.atan2(self.y, self.x)

    def turned_left(self) -> Vector2D:
        return Vector2D(-self.y, self.x)


def position_vector(
    x: ColumnRef, y: ColumnRef, default: float | None = None
) -> Vector2D:
    """Build a position vector, replacing null or non-finite coordinates with ``default``."""
    return Vector2D(finite(x, default), finite(y, default))


def heading_to_unit_vector(degrees: ColumnRef) -> Vector2D:
    """Convert a compass angle to a unit vector; a missing angle is treated as 0."""
    radians = F.radians(finite(degrees, 0))
    return Vector2D(F.sin(radians), F.cos(radians))


def angle_gap(first: ColumnRef, second: ColumnRef) -> Column:
    """Return the smallest difference, in degrees, between two compass angles."""
    abs_diff = F.abs(finite(first) - finite(second))
    return F.least(abs_diff, 360 - abs_diff)


def kinematics(
    position: Vector2D,
    target: Vector2D,
    speed: ColumnRef,
    acceleration: ColumnRef,
    heading: ColumnRef,
    orientation: ColumnRef,
) -> dict[str, Column]:
    """Compute velocity and acceleration components along x and y, and relative to the direction of a target."""
    direction = heading_to_unit_vector(heading)
    velocity = direction.scaled(finite(speed, 0))
    accel_vector = direction.scaled(finite(acceleration, 0))
    offset = target.minus(position)
    distance = offset.length()
    parallel_unit = offset.scaled(1 / (distance + _SOFTENING_EPSILON))
    perpendicular_unit = parallel_unit.turned_left()
    return {
        "vx": velocity.x,
        "vy": velocity.y,
        "ax": accel_vector.x,
        "ay": accel_vector.y,
        "target_dist": distance,
        "target_angle": offset.angle(),
        "v_parallel": velocity.dot(parallel_unit),
        "v_perp": velocity.dot(perpendicular_unit),
        "a_parallel": accel_vector.dot(parallel_unit),
        "a_perp": accel_vector.dot(perpendicular_unit),
        "heading_align": direction.dot(parallel_unit),
        "orient_align": heading_to_unit_vector(orientation).dot(parallel_unit),
        "angle_gap": angle_gap(heading, orientation),
    }


def body_metrics(
    weight_lb: Column, height_in: Column, speed: ColumnRef
) -> dict[str, Column]:
    """Compute body mass index, momentum and kinetic energy."""
    speed = finite(speed, 0)
    return {
        "bmi": _BMI_IMPERIAL_FACTOR
        * weight_lb
        / (height_in * height_in + _SOFTENING_EPSILON),
        "momentum": weight_lb * F.abs(speed),
        "energy": weight_lb * speed * speed / 2,
    }


def project_position(
    position: Vector2D,
    speed: ColumnRef,
    acceleration: ColumnRef,
    heading: ColumnRef,
    seconds: Column,
    bounds: tuple[float, float],
) -> Vector2D:
    """Extrapolate the position after ``seconds`` of constant acceleration along the heading, clipped to ``bounds``."""
    distance = (
        finite(speed, 0) * seconds + finite(acceleration, 0) * seconds * seconds / 2
    )
    displacement = heading_to_unit_vector(heading).scaled(distance)
    return Vector2D(
        clip(position.x + displacement.x, 0.0, bounds[0]),
        clip(position.y + displacement.y, 0.0, bounds[1]),
    )
