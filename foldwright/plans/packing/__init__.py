"""Size audits, collision detection and submission export for packing layouts."""

from foldwright.plans.packing.audits import (
    collisions,
    layout_audit,
    rotation_summary,
    size_growth,
)
from foldwright.plans.packing.export import submission_export

__all__ = [
    "collisions",
    "layout_audit",
    "rotation_summary",
    "size_growth",
    "submission_export",
]
