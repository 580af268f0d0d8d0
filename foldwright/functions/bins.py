"""Expressions for binning numeric values and mapping categories to scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column
from foldwright.functions.numeric import clip, finite, to_indicator

EDGE_TOLERANCE = 1e-9


def first_match(cases: Sequence[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs; null if no condition is true."""
    (condition, result), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr


def cut(
    value: ColumnRef, edges: Sequence[float], labels: Sequence | None = None
) -> Column:
    """Assign values to right-closed bins ``(edges[i], edges[i + 1]]``; null if out of range.

    Labels default to the 0-based bin index.
    """
    number = finite(value)
    labels = range(len(edges) - 1) if labels is None else labels
    bin_conditions = [
        (number > low) & (number <= high) for low, high in pairwise(edges)
    ]
    return first_match(list(zip(bin_conditions, labels, strict=True)))


def bands(value: ColumnRef, thresholds: Sequence[float], labels: Sequence) -> Column:
    """Assign values to left-closed bins split at ``thresholds``. The first and last bins are unbounded."""
    number = finite(value)
    below_threshold = [number < threshold for threshold in thresholds]
    return first_match(
        list(zip([*below_threshold, number.isNotNull()], labels, strict=True))
    )


def threshold_bin_indicators(
    value: ColumnRef, thresholds: Sequence[float], names: Sequence[str]
) -> dict[str, Column]:
    """One-hot encode the bins assigned by :func:`bands`."""
    bin_index = bands(value, thresholds, range(len(names)))
    return {name: to_indicator(bin_index == index) for index, name in enumerate(names)}


def equal_width_bin(
    value: ColumnRef,
    low: ColumnRef,
    high: ColumnRef,
    num_bins: int,
    closed: str = "left",
) -> Column:
    """Return the value's 1-based index among ``num_bins`` equal-width bins over [low, high].

    A zero-width range has only bin 1. A value on an interior edge falls in the upper bin if ``closed`` is
    ``left`` and in the lower bin if it is ``right``. Edges are computed, so a value within floating-point
    error of an edge is treated as lying on it.
    """
    value, low = column(value), column(low)
    width = (column(high) - low) / num_bins
    if closed == "left":
        index = F.floor(F.try_divide(value - low, width) + EDGE_TOLERANCE) + 1
    elif closed == "right":
        index = F.ceil(F.try_divide(value - low - EDGE_TOLERANCE, width))
    else:
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    return F.when(
        value.isNotNull(), clip(F.coalesce(index, F.lit(1)), 1, num_bins)
    ).cast("int")


def map_values(value: ColumnRef, mapping: Mapping) -> Column:
    """Map categories through a small lookup table; unmapped values become null."""
    value = column(value)
    return first_match([(value == key, result) for key, result in mapping.items()])
