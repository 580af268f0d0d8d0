"""Surface defects of steel sheets: segmentation, mask geometry, scores and submissions."""

from foldwright.plans.defects.images import segment_sheets
from foldwright.plans.defects.masks import (
    annotation_gaps,
    dice_scores,
    disagreement_masks,
    heat_map,
    image_split,
    mask_geometry,
    submission,
)
from foldwright.plans.defects.regions import probability_regions

__all__ = [
    "annotation_gaps",
    "dice_scores",
    "disagreement_masks",
    "heat_map",
    "image_split",
    "mask_geometry",
    "probability_regions",
    "segment_sheets",
    "submission",
]
