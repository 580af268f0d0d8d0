"""Text scoring and windowed label counts for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns, named
from foldwright.functions.dates import span_start
from foldwright.learning.text import sentiment_columns

_SECONDS_PER_DAY = 86_400


def score_stream(
    stream: DataFrame, model: Transformer, probability_col: str = "p_positive"
) -> DataFrame:
    """Add a fitted text model's probability, ``sentiment`` and ``confidence`` to each row. Scoring is stateless."""
    return model.transform(stream).withColumns(sentiment_columns(probability_col))


def count_labels_by_window(
    stream: DataFrame,
    event_time: ColumnRef,
    label_col: str,
    window_days: int = 7,
    measures: Mapping[str, Column] | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Count rows (``n_rows``) per label in tumbling windows of ``window_days``, identified by ``span_start``.

    State is only one row per window and label, so by default windows stay open and late rows are always counted.
    A ``watermark`` such as ``30 days`` finalises windows for append-only sinks; rows arriving later are dropped.
    """
    aggregates = [F.count("*").alias("n_rows"), *named(measures or {})]
    if watermark is None:
        return stream.groupBy(
            span_start(event_time, window_days).alias("span_start"), column(label_col)
        ).agg(*aggregates)
    # Watermarks require a timestamp. Using midnight UTC keeps the windows independent of the session time zone.
    utc_midnight = F.timestamp_seconds(
        F.unix_date(column(event_time).cast("date")).cast("bigint") * _SECONDS_PER_DAY
    )
    watermarked_df = stream.withColumn("_instant", utc_midnight).withWatermark(
        "_instant", watermark
    )
    windowed_df = watermarked_df.groupBy(
        F.window("_instant", f"{window_days} days"), column(label_col)
    ).agg(*aggregates)
    window_start = F.date_from_unix_date(
        (F.unix_seconds("window.start") / _SECONDS_PER_DAY).cast("int")
    )
    return windowed_df.select(
        window_start.alias("span_start"), *columns(windowed_df.columns[1:])
    )
