"""Selecting, renaming and casting columns, and filtering rows."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StructType

from foldwright.functions.columns import column, columns
from foldwright.functions.numeric import all_of, finite
from foldwright.functions.text import has_text


def feature_names(
    df: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...] = NumericType,
    prefixes: Sequence[str] = ("",),
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the column names matching ``types`` and ``prefixes``, omitting ids and targets listed in ``exclude``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types)
        and field.name.startswith(tuple(prefixes))
        and field.name not in exclude
    ]


def select_features(df: DataFrame, keep: Sequence[str] = (), **criteria) -> DataFrame:
    """Select the columns in ``keep``, followed by those returned by :func:`feature_names`."""
    return df.select(
        *columns(
            [
                *keep,
                *(name for name in feature_names(df, **criteria) if name not in keep),
            ]
        )
    )


def filter_rows(
    df: DataFrame,
    *conditions: Column,
    among: Mapping[str, Collection] | None = None,
    within: Mapping[str, tuple] | None = None,
    non_blank: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows that satisfy all conditions, allowed-value lists, inclusive ranges and non-blank checks."""
    isin_filters = [
        column(name).isin(list(values)) for name, values in (among or {}).items()
    ]
    range_filters = [
        column(name).between(*bounds) for name, bounds in (within or {}).items()
    ]
    return df.where(
        all_of([*conditions, *isin_filters, *range_filters, *map(has_text, non_blank)])
    )


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null, NaN or infinite."""
    float_cols = set(feature_names(df, (DoubleType, FloatType)))
    return df.where(
        all_of(
            (finite(name) if name in float_cols else column(name)).isNotNull()
            for name in cols
        )
    )


def conform_to_schema(
    df: DataFrame,
    schema: str | StructType,
    renames: Mapping[str, str] | None = None,
    default: object = 0,
) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly, filling missing columns with ``default``."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    renamed = df.withColumnsRenamed(dict(renames or {}))
    existing_cols = set(renamed.columns)
    exprs = (
        (column(field.name) if field.name in existing_cols else F.lit(default), field)
        for field in target_schema
    )
    return renamed.select(
        *(expr.try_cast(field.dataType).alias(field.name) for expr, field in exprs)
    )


def coerce_types(
    df: DataFrame,
    numeric_defaults: Mapping[str, float | None] | None = None,
    timestamps: Sequence[str] | None = None,
) -> DataFrame:
    """Parse string columns. Invalid numbers fall back to their column's default; invalid timestamps become null.

    If ``timestamps`` is omitted, it defaults to the string columns with ``date`` or ``timestamp`` in their name.
    """
    if timestamps is None:
        string_cols = (name for name, dtype in df.dtypes if dtype == "string")
        timestamps = [
            name
            for name in string_cols
            if "date" in name.lower() or "timestamp" in name.lower()
        ]
    numeric_casts = {
        name: finite(column(name).try_cast("double"), default)
        for name, default in (numeric_defaults or {}).items()
    }
    return df.withColumns(
        {
            **{name: column(name).try_cast("timestamp_ntz") for name in timestamps},
            **numeric_casts,
        }
    )
