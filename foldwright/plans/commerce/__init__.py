"""Commerce jobs: order ingestion, referential integrity checks, revenue reports and the supply graph."""

from foldwright.plans.commerce.loading import load_shop_folder
from foldwright.plans.commerce.reports import (
    geo_activity,
    headline_figures,
    key_audit,
    monthly_revenue,
    order_trends,
    priority_summary,
    value_bands,
)
from foldwright.plans.commerce.supply import supply_graph

__all__ = [
    "geo_activity",
    "headline_figures",
    "key_audit",
    "load_shop_folder",
    "monthly_revenue",
    "order_trends",
    "priority_summary",
    "supply_graph",
    "value_bands",
]
