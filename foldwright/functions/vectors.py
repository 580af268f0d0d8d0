"""Column functions for wide numeric features stored as arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, constant
from foldwright.functions.numeric import finite


def take(vector: ColumnRef, indices: Sequence[int]) -> Column:
    """Select the elements at the given zero-based indices; out-of-range indices yield null."""
    vector = column(vector)
    return F.transform(
        constant(list(indices), "array<int>"), lambda index: F.get(vector, index)
    )


def to_dense_array(
    vector: ColumnRef, width: int, default: float | None = 0.0
) -> Column:
    """Return exactly ``width`` doubles, replacing missing, null and non-finite elements with ``default``."""
    return F.transform(
        take(vector, range(width)), lambda element: finite(element, default)
    )


def entries(vector: ColumnRef, width: int, prefix: str) -> dict[str, Column]:
    """Expand the first ``width`` elements into columns ``<prefix>_0``, ``<prefix>_1`` and so on."""
    vector = column(vector)
    return {f"{prefix}_{index}": F.get(vector, index) for index in range(width)}


def mixture_features(
    first: ColumnRef, second: ColumnRef, fraction: ColumnRef
) -> dict[str, Column]:
    """Compute element-wise features of a binary mixture, where ``fraction`` is the share of the second component."""
    first = column(first)
    second = column(second)
    fraction = column(fraction)
    return {
        "mix_mean": F.zip_with(
            first, second, lambda a, b: a * (1 - fraction) + b * fraction
        ),
        "mix_gap": F.zip_with(first, second, lambda a, b: (a - b) * fraction),
        "mix_product": F.zip_with(first, second, lambda a, b: a * b * fraction),
    }
