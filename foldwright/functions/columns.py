"""Helpers for referencing and aliasing columns, and for building expressions that Spark evaluates only once."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnRef = Column | str


def column(ref: ColumnRef) -> Column:
    """Resolve a column by its exact name, even if it contains dots, spaces, hyphens or percent signs."""
    return F.col(quoted(ref)) if isinstance(ref, str) else ref


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def columns_to_array(names: Iterable[str], data_type: str) -> Column:
    """Cast columns to ``data_type`` and combine them into an array.

    Built as a SQL string so that it takes a single call to Spark regardless of the number of columns.
    """
    return F.expr(
        f"array({', '.join(f'CAST({quoted(name)} AS {data_type})' for name in names)})"
    )


def columns(refs: Iterable[ColumnRef]) -> list[Column]:
    """Apply :func:`column` to each of ``refs``."""
    return [column(ref) for ref in refs]


def named(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal of any size, passed to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark re-evaluates an outer expression for every element when it is used inside a higher-order function,
    which makes processing long texts quadratic.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``; empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
