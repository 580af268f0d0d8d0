"""House records: missing-value imputation, design matrices and price models."""

from foldwright.plans.houses.searches import (
    elastic_net_search,
    lasso_search,
    regressor_comparison,
    ridge_search,
)

__all__ = [
    "elastic_net_search",
    "lasso_search",
    "regressor_comparison",
    "ridge_search",
]
