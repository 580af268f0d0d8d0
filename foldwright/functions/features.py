"""Row-level feature engineering. Builders return named expressions for ``DataFrame.withColumns``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column
from foldwright.functions.numeric import (
    finite,
    to_indicator,
    row_product,
    row_sum,
    square,
)

_POWER_TRANSFORMS = {
    "sq": square,
    "cube": lambda value: value * value * value,
    "sqrt": F.sqrt,
    "abs_sqrt": lambda value: F.sqrt(F.abs(value)),
    "log1p": F.log1p,
    "log1p_sq": lambda value: square(F.log1p(value)),
    "expm1": F.expm1,
}
_EXPONENT_SUFFIXES = {1: "", 2: "_sq", 3: "_cube"}


def rule_indicators(rules: Mapping[str, Column]) -> dict[str, Column]:
    """Return a 0/1 indicator column per rule; a rule that evaluates to null gives 0."""
    return {name: to_indicator(rule) for name, rule in rules.items()}


def count_rules_met(rules: Sequence[Column]) -> Column:
    """Count the rules that evaluate to true."""
    return row_sum(to_indicator(rule) for rule in rules)


def ratio_features(
    pairs: Mapping[str, tuple[ColumnRef, ColumnRef]], offset: float = 0.0
) -> dict[str, Column]:
    """Compute ``a / (b + offset)`` for each named pair; null where the divisor is zero."""
    return {
        name: F.try_divide(column(a), column(b) + float(offset))
        for name, (a, b) in pairs.items()
    }


def row_shares(names: Sequence[str], offset: float = 0.0) -> dict[str, Column]:
    """Compute each column's share of the row total as ``<name>_share``."""
    total = linear_score(dict.fromkeys(names, 1.0), missing=0.0)
    return ratio_features({f"{name}_share": (name, total) for name in names}, offset)


def interaction_features(
    groups: Mapping[str, Sequence[ColumnRef]], scale: float = 1.0
) -> dict[str, Column]:
    """Compute the scaled product of each named group of columns."""
    return {name: row_product(factors) * scale for name, factors in groups.items()}


def linear_score(weights: Mapping[str, float], missing: float | None = None) -> Column:
    """Compute a weighted sum of columns. Missing values make it null unless ``missing`` gives a fill value."""
    return row_sum(
        finite(name, missing) * float(weight) for name, weight in weights.items()
    )


def linear_scores(
    weights_by_score: Mapping[str, Mapping[str, float]], missing: float | None = None
) -> dict[str, Column]:
    """Compute :func:`linear_score` for each named set of weights."""
    return {
        name: linear_score(weights, missing)
        for name, weights in weights_by_score.items()
    }


def power_features(
    names: Sequence[str], transforms: Sequence[str]
) -> dict[str, Column]:
    """Apply each transform to each column as ``<name>_<transform>``; null where undefined.

    Supported transforms are sq, cube, sqrt, abs_sqrt, log1p, log1p_sq and expm1.
    """
    return {
        f"{name}_{transform}": finite(
            _POWER_TRANSFORMS[transform](column(name).cast("double"))
        )
        for name in names
        for transform in transforms
    }


def polynomial_features(
    names: Sequence[str], degree: int = 2, interaction_only: bool = False
) -> dict[str, Column]:
    """Generate polynomial terms of degree 2 to ``degree``, named like ``a_sq`` and ``a_x_b``."""
    combinations_func = (
        combinations if interaction_only else combinations_with_replacement
    )
    monomials = (
        factors
        for size in range(2, degree + 1)
        for factors in combinations_func(names, size)
    )
    return {
        _monomial_name(factors): finite(row_product(factors)) for factors in monomials
    }


def _monomial_name(factors: Sequence[str]) -> str:
    exponents = ((name, len(list(group))) for name, group in groupby(factors))
    return "_x_".join(
        name + _EXPONENT_SUFFIXES.get(exponent, f"_pow{exponent}")
        for name, exponent in exponents
    )
