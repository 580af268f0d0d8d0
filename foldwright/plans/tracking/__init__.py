"""Player tracking: weekly loads, motion features and position forecasts."""

from foldwright.plans.tracking.features import (
    approx_profile,
    formation,
    kinematics,
    motion_baseline,
    neighbor_features,
    temporal_features,
)
from foldwright.plans.tracking.forecast import position_forecast
from foldwright.plans.tracking.loading import load_weeks

__all__ = [
    "approx_profile",
    "formation",
    "kinematics",
    "load_weeks",
    "motion_baseline",
    "neighbor_features",
    "position_forecast",
    "temporal_features",
]
