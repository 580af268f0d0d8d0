"""Molecules, polymers and reactions: features, source merging and property models."""

from foldwright.plans.chemistry.molecules import (
    descriptor_selection,
    fourier_features,
    graph_features,
    melting_point_model,
    recursive_selection,
    varying_descriptors,
)
from foldwright.plans.chemistry.polymers import (
    merge_sources,
    property_correlations,
    property_model,
)
from foldwright.plans.chemistry.reactions import (
    process_features,
    ramp_validation,
    solvent_mix,
    yield_model,
)

__all__ = [
    "descriptor_selection",
    "fourier_features",
    "graph_features",
    "melting_point_model",
    "merge_sources",
    "process_features",
    "property_correlations",
    "property_model",
    "ramp_validation",
    "recursive_selection",
    "solvent_mix",
    "varying_descriptors",
    "yield_model",
]
