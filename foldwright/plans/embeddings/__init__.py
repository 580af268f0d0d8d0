"""Image feature vectors: correlations, feature selection, class balancing and batch scoring."""

from foldwright.plans.embeddings.vectors import (
    anova_selection,
    class_balance,
    correlation_matrix,
    score_biomass,
)

__all__ = ["anova_selection", "class_balance", "correlation_matrix", "score_biomass"]
