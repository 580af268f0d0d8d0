"""Validation of predictions before submission."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns
from foldwright.functions.numeric import finite, to_indicator, row_sum
from foldwright.operators.joins import lookup_join
from foldwright.operators.reshape import stack, to_long

SUM_TOLERANCE = 1e-6


class OutputValidationError(ValueError):
    """Raised when a job's output fails validation, before it is written."""


def find_output_violations(
    df: DataFrame,
    expected: DataFrame,
    id_cols: Sequence[str],
    value_col: str,
    bounds: tuple[float, float] = (float("-inf"), float("inf")),
    by: Sequence[str] = (),
    newest: str | None = None,
) -> DataFrame:
    """Return the invalid IDs in one or more submissions, with the failed ``check`` and violation count ``n_faults``.

    The checks are ``duplicate``, ``missing``, ``extra``, ``not_finite`` and ``out_of_range``. ``by`` identifies each
    submission. If it is given, at least one of its columns must be in ``expected``; these shared columns determine
    which IDs each submission must cover. For duplicate IDs, the value with the highest ``newest`` is validated.
    """
    keys = [*by, *id_cols]
    if by:
        join_keys = [name for name in by if name in expected.columns]
        expected_ids = expected.select(*columns([*join_keys, *id_cols])).distinct()
        expected = lookup_join(
            expected_ids, df.select(*columns(by)).distinct(), join_keys, how="inner"
        )
    actual = df.select(
        *columns(keys),
        finite(value_col).alias("_value"),
        column(newest or id_cols[0]).alias("_age"),
    )
    combined_df = stack(
        {"given": actual, "expected": expected.select(*columns(keys))}, "_side"
    )
    per_id = combined_df.groupBy(*columns(keys)).agg(
        F.count_if(F.col("_side") == "given").alias("_given"),
        F.bool_or(F.col("_side") == "expected").alias("_expected"),
        F.max_by("_value", "_age").alias("_value"),
    )
    is_present = F.col("_given") > 0
    checks = {
        "duplicate": F.col("_given") - 1,
        "missing": to_indicator(~is_present),
        "extra": to_indicator(~F.col("_expected")),
        "not_finite": to_indicator(is_present & F.col("_value").isNull()),
        "out_of_range": to_indicator(~F.col("_value").between(*bounds)),
    }
    return to_long(per_id, keys, checks, "check", "n_faults", "bigint").where(
        F.col("n_faults") > 0
    )


def sums_to(values: Sequence[ColumnRef], total: float = 1.0) -> Column:
    """Check whether a row's values sum to ``total``, within ``SUM_TOLERANCE``."""
    return F.abs(row_sum(values) - total) <= SUM_TOLERANCE


def assert_no_violations(violations: DataFrame) -> None:
    """Raise :class:`OutputValidationError` unless the result of :func:`find_output_violations` is empty."""
    counts = dict(violations.groupBy("check").sum("n_faults").collect())
    if counts:
        raise OutputValidationError(f"faults found: {counts}")


def validate_rows(
    df: DataFrame,
    rules: Mapping[str, Column],
    aggregate_rules: Mapping[str, Column] | None = None,
) -> None:
    """Raise :class:`OutputValidationError` unless all rows satisfy all ``rules`` and no aggregate rule is false."""
    checks = {
        name: F.count_if(rule) == F.count("*") for name, rule in rules.items()
    } | dict(aggregate_rules or {})
    (results,) = df.agg(*checks.values()).collect()
    failed_checks = [
        name for name, passed in zip(checks, results, strict=True) if passed is False
    ]
    if failed_checks:
        raise OutputValidationError(f"rules broken: {', '.join(failed_checks)}")
