"""Streaming allocations for price bars. Rerun a job with the same output directory to process new data incrementally."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwright.functions.dates import calendar
from foldwright.functions.sizing import position_sizes
from foldwright.learning.estimators import repartition_for_training
from foldwright.learning.splits import compute_time_cutoffs
from foldwright.operators import indicators
from foldwright.operators.backtest import sizing_volatility
from foldwright.operators.sequences import WindowFeatures
from foldwright.operators.windows import long_trailing, trailing
from foldwright.plans.market.features import BAR, PRICE
from foldwright.plans.market.forecast import FINAL_TRAIN_SHARE, fit_forecaster
from foldwright.plans.market.strategy import FORECAST_COLUMN
from foldwright.runtime import checkpoint, create_stateful_session, create_literal_df
from foldwright.sources import schemas
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load
from foldwright.streaming.allocation import (
    BarColumns,
    filter_accepted_bars,
    build_bar_decision_sink,
)
from foldwright.streaming.files import (
    DEFAULT_BATCH_BYTES,
    run_available_now,
    read_file_stream,
)

BAR_COLUMNS = BarColumns(*BAR, "received_at", PRICE)
MACD_SPANS = {"ema_fast": 12, "ema_slow": 26}
_BAR_FIELDS = "symbol string, bar_time timestamp_ntz"
_ALLOCATION_SCHEMA = (
    f"{_BAR_FIELDS}, macd double, dist_from_high double, vol double, allocation double"
)
_FORECAST_SCHEMA = f"{_BAR_FIELDS}, vol double, forecast double, allocation double"


def live_allocations(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Size positions from the vendor forecast for bars received since the last run, and return all decisions so far."""
    outputs = OutputStore(spark, out_dir)
    bars = _read_bar_stream(spark, inbox_dir, batch_bytes).select(
        *BAR_COLUMNS, FORECAST_COLUMN
    )
    features = [
        sizing_volatility(PRICE),
        long_trailing("max", PRICE, {"year_high": indicators.BARS_PER_YEAR}),
    ]

    def compute_decisions(batch_df: DataFrame) -> DataFrame:
        macd = (F.col("ema_fast") - F.col("ema_slow")).alias("macd")
        dist_from_high = (100 * indicators.relative_change(PRICE, "year_high")).alias(
            "dist_from_high"
        )
        return batch_df.select(
            *BAR, macd, dist_from_high, "vol", _compute_allocation(FORECAST_COLUMN)
        )

    run_available_now(
        build_bar_decision_sink(
            bars,
            outputs,
            "allocations",
            BAR_COLUMNS,
            features,
            compute_decisions,
            MACD_SPANS,
        )
    )
    return _read_decisions(outputs, "allocations", _ALLOCATION_SCHEMA)


def train_live_forecaster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a next-bar return model on the earliest 80% of accepted bars and save it for ``live_forecasts``.

    Returns the metadata saved with the model: its ``features`` and ``history_end``, the arrival-time training cutoff.
    """
    outputs = OutputStore(spark, out_dir)
    accepted_bars = filter_accepted_bars(
        load(spark, data_dir, "market_bars").select(*BAR_COLUMNS), BAR_COLUMNS
    )
    next_arrival = WindowFeatures(
        lambda w: {"next_arrival": F.lead(BAR_COLUMNS.arrival).over(w)}, after=1
    )
    bars = checkpoint(
        accepted_bars.derive(
            *_build_forecast_features(), indicators.next_return(PRICE), next_arrival
        ).rows
    )
    (cutoff,) = compute_time_cutoffs(bars, BAR_COLUMNS.arrival, [FINAL_TRAIN_SHARE])

    feature_cols = [
        name
        for name in bars.columns
        if name not in (*BAR_COLUMNS, "next_return", "next_arrival")
    ]
    train_df = repartition_for_training(bars.where(F.col("next_arrival") < cutoff), BAR)
    outputs.model("forecast_model", fit_forecaster(train_df, feature_cols))
    metadata_df = create_literal_df(spark, [(feature_cols,)], "features array<string>")
    return outputs.table(
        "forecast_inputs", metadata_df.withColumn("history_end", cutoff)
    )


def live_forecasts(
    spark: SparkSession,
    inbox_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Score new bars and size positions with the model that ``train_live_forecaster`` saved in ``model_dir``.

    Bars received before the training cutoff only warm up the indicator windows. Returns all decisions so far.
    """
    outputs = OutputStore(spark, out_dir)
    model = PipelineModel.load(f"{model_dir}/forecast_model")
    (cutoff,) = (
        spark.read.parquet(f"{model_dir}/forecast_inputs")
        .select(F.col("history_end").cast("string"))
        .first()
    )
    bars = _read_bar_stream(spark, inbox_dir, batch_bytes).select(*BAR_COLUMNS)
    history_end = F.lit(cutoff).cast("timestamp_ntz")

    def compute_decisions(batch_df: DataFrame) -> DataFrame:
        out_of_sample_df = batch_df.where(F.col(BAR_COLUMNS.arrival) >= history_end)
        return model.transform(out_of_sample_df).select(
            *BAR, "vol", "forecast", _compute_allocation("forecast")
        )

    run_available_now(
        build_bar_decision_sink(
            bars,
            outputs,
            "forecasts",
            BAR_COLUMNS,
            _build_forecast_features(),
            compute_decisions,
            since=history_end,
        )
    )
    return _read_decisions(outputs, "forecasts", _FORECAST_SCHEMA)


def _read_bar_stream(
    spark: SparkSession, inbox_dir: str, batch_bytes: int
) -> DataFrame:
    return read_file_stream(
        create_stateful_session(spark),
        inbox_dir,
        schemas.MARKET_BARS_SCHEMA,
        batch_bytes,
    )


def _build_forecast_features() -> list[WindowFeatures]:
    """Build return, trend, oscillator, volatility and calendar features.

    All features are independent of price scale, so a single model works for every symbol.
    """

    def build_trend_features(w: WindowSpec) -> dict[str, Column]:
        moving_averages = {
            period: trailing("mean", PRICE, w, period) for period in (10, 50)
        }
        return {
            f"price_to_sma_{period}": indicators.relative_change(PRICE, sma)
            for period, sma in moving_averages.items()
        }

    calendar_features = calendar("bar_time")
    return [
        indicators.returns(PRICE, periods=(2, 3, 5, 10, 20), momentum=(), rates=()),
        WindowFeatures(build_trend_features, before=49),
        indicators.rsi(PRICE),
        sizing_volatility(PRICE).then(
            {name: calendar_features[name] for name in ("day_of_week", "month_no")}
        ),
    ]


def _compute_allocation(forecast_col: str) -> Column:
    return position_sizes(forecast_col, "vol")["allocation"].alias("allocation")


def _read_decisions(outputs: OutputStore, name: str, schema: str) -> DataFrame:
    return outputs.read(name, StructType.fromDDL(schema)).drop("batch_no")
