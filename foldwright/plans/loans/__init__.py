"""Loan application profiling, feature engineering, data splits and repayment models."""

from foldwright.plans.loans.analysis import (
    box_stats,
    category_balance,
    correlation_matrix,
    histograms,
    numeric_profile,
    purpose_crosstab,
    segment_payback,
)
from foldwright.plans.loans.features import (
    encode_scale,
    minority_oversample,
    model_matrix,
    risk_features,
    seeded_sample,
    stratified_folds,
)
from foldwright.plans.loans.models import (
    boosted_search,
    classifier_comparison,
    feature_importance,
    payback_model,
    rare_default_model,
    stacked_classifier,
)

__all__ = [
    "boosted_search",
    "box_stats",
    "category_balance",
    "classifier_comparison",
    "correlation_matrix",
    "encode_scale",
    "feature_importance",
    "histograms",
    "minority_oversample",
    "model_matrix",
    "numeric_profile",
    "payback_model",
    "purpose_crosstab",
    "rare_default_model",
    "risk_features",
    "seeded_sample",
    "segment_payback",
    "stacked_classifier",
    "stratified_folds",
]
