"""Technical indicators, feature tables, position sizing and backtests for price bars."""

from foldwright.plans.market.live import (
    live_allocations,
    live_forecasts,
    train_live_forecaster,
)
from foldwright.plans.market.strategy import backtest, sized_positions

__all__ = [
    "backtest",
    "live_allocations",
    "live_forecasts",
    "sized_positions",
    "train_live_forecaster",
]
