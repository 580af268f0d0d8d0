"""Arithmetic and aggregates that treat null as the only missing value and never fail on division by zero."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns


def is_finite(value: ColumnRef) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(column(value).cast("double")) < math.inf


def finite(value: ColumnRef, default: float | None = None) -> Column:
    """Cast to double, replacing null, NaN and infinite values with ``default``."""
    number = column(value).cast("double")
    finite_value = F.when(F.abs(number) < math.inf, number)
    return finite_value if default is None else finite_value.otherwise(float(default))


def positive(value: ColumnRef) -> Column:
    """Return the value as a double if it is finite and positive, otherwise null."""
    number = column(value).cast("double")
    return F.when((number > 0) & (number < math.inf), number)


def clip(
    value: ColumnRef, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = column(value)
    clamped = value if low is None else F.greatest(value, F.lit(low))
    clamped = clamped if high is None else F.least(clamped, F.lit(high))
    return F.when(value.isNotNull(), clamped)


def integer_divide(dividend: ColumnRef, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return F.call_function("div", column(dividend), F.lit(divisor))


def square(value: ColumnRef) -> Column:
    """Return the value squared."""
    value = column(value)
    return value * value


def row_sum(values: Iterable[ColumnRef]) -> Column:
    """Sum columns row-wise. Long sums are built as balanced expression trees, which Spark analyses much faster."""
    terms = columns(values)
    if len(terms) <= 4:
        return reduce(operator.add, terms)
    return row_sum(terms[: len(terms) // 2]) + row_sum(terms[len(terms) // 2 :])


def row_product(values: Iterable[ColumnRef]) -> Column:
    """Multiply columns row-wise, casting to double to avoid integer overflow."""
    return reduce(operator.mul, (value.cast("double") for value in columns(values)))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(values: Iterable[ColumnRef]) -> Column:
    """Return true if all values are non-null."""
    return all_of(value.isNotNull() for value in columns(values))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def shares(values: Sequence[ColumnRef]) -> list[Column]:
    """Clip values to [0, 1] and normalize them to sum to 1. Nulls count as 0; a zero sum gives equal shares."""
    clipped = [
        F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) for value in columns(values)
    ]
    total = row_sum(clipped)
    return [
        F.coalesce(F.try_divide(value, total), F.lit(1 / len(values)))
        for value in clipped
    ]


def percent(part: ColumnRef, total: ColumnRef) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is zero."""
    return F.try_divide(100.0 * column(part), column(total))


def is_non_constant(value: ColumnRef) -> Column:
    """Aggregate: whether a group has at least two distinct values.

    Compares min and max because merging partial moments can give a constant column a tiny nonzero
    variance through floating-point error.
    """
    value = column(value)
    return F.max(value) > F.min(value)


def sample_std(value: ColumnRef) -> Column:
    """Aggregate: sample standard deviation; exactly 0 for a constant column and null for fewer than two values."""
    value = column(value)
    return F.when(is_non_constant(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def population_std(value: ColumnRef) -> Column:
    """Aggregate: population standard deviation; exactly 0 for a constant column and null if there are no values."""
    value = column(value)
    return F.when(is_non_constant(value), F.stddev_pop(value)).when(
        F.count(value) > 0, 0.0
    )


def correlation(x: ColumnRef, y: ColumnRef) -> Column:
    """Aggregate: Pearson correlation over rows where both values are non-null; null if either is constant."""
    x, y = column(x), column(y)
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    corr = F.try_divide(
        F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    )
    return F.when(
        is_non_constant(paired_x) & is_non_constant(paired_y), clip(corr, -1.0, 1.0)
    )


def skewness(value: ColumnRef, corrected: bool = True) -> Column:
    """Aggregate: skewness, bias-corrected by default; null for a constant column."""
    value = column(value)
    n = F.count(value).cast("double")
    biased = F.when(is_non_constant(value), F.skewness(value))
    return (
        F.when(n > 2, F.try_divide(biased * F.sqrt(n * (n - 1)), n - 2))
        if corrected
        else biased
    )


def excess_kurtosis(value: ColumnRef, corrected: bool = True) -> Column:
    """Aggregate: excess kurtosis, bias-corrected by default; null for a constant column."""
    value = column(value)
    n = F.count(value).cast("double")
    biased = F.when(is_non_constant(value), F.kurtosis(value))
    return (
        F.when(n > 3, F.try_divide(((n + 1) * biased + 6) * (n - 1), (n - 2) * (n - 3)))
        if corrected
        else biased
    )
