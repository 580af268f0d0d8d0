"""Type coercion for raw string columns."""

from foldwright.plans.intake.coercion import field_coercion

__all__ = ["field_coercion"]
