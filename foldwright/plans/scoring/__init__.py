"""Jobs on the model output log: evaluation, blending, voting and submission validation."""

from foldwright.plans.scoring.blends import (
    classifier_blend_search,
    reaction_blend_search,
    road_risk_blend,
    steel_blend_schemes,
    steel_model_agreement,
)
from foldwright.plans.scoring.scores import (
    biomass_weighted_r2,
    biomass_wide_table,
    classifier_class_report,
    classifier_metrics,
    classifier_roc_curve,
    polymer_weighted_mae,
    regression_leaderboard,
    road_error_slices,
    road_prediction_density,
)
from foldwright.plans.scoring.submissions import (
    reaction_pseudo_labels,
    reaction_submission_patch,
    submission_validation,
)
from foldwright.plans.scoring.texts import (
    math_answer_vote,
    translation_bleu,
    translation_candidate_pick,
)

__all__ = [
    "biomass_weighted_r2",
    "biomass_wide_table",
    "classifier_blend_search",
    "classifier_class_report",
    "classifier_metrics",
    "classifier_roc_curve",
    "math_answer_vote",
    "polymer_weighted_mae",
    "reaction_blend_search",
    "reaction_pseudo_labels",
    "reaction_submission_patch",
    "regression_leaderboard",
    "road_error_slices",
    "road_prediction_density",
    "road_risk_blend",
    "steel_blend_schemes",
    "steel_model_agreement",
    "submission_validation",
    "translation_bleu",
    "translation_candidate_pick",
]
