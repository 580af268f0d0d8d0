"""Position sizing and backtesting based on the vendor forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.sizing import RULE_WEIGHTS
from foldwright.operators.backtest import allocate, strategy_curves, strategy_report
from foldwright.plans.market.features import BAR, PRICE, price_series
from foldwright.sources.outputs import OutputStore

FORECAST_COLUMN = "vendor_forecast"


def sized_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's allocation from the vendor forecast under three sizing rules and their blend."""
    series = allocate(
        price_series(spark, data_dir, FORECAST_COLUMN), PRICE, FORECAST_COLUMN
    )
    return series.rows.select(*BAR, "vol", *RULE_WEIGHTS, "allocation")


def backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the blended sizing rule with buy-and-hold on return, risk and drawdown for each symbol.

    Also writes the equity curves.
    """
    series = allocate(
        price_series(spark, data_dir, FORECAST_COLUMN), PRICE, FORECAST_COLUMN
    )
    equity_curves = OutputStore(spark, out_dir).table(
        "equity_curves", strategy_curves(series)
    )
    return strategy_report(equity_curves, ["symbol"], "bar_time")
