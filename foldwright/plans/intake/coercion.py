"""Validate and cast raw date, weight and height strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.dates import strict_timestamp
from foldwright.functions.fields import height_in_inches
from foldwright.functions.text import null_to_empty
from foldwright.operators.projection import coerce_types
from foldwright.operators.reshape import stack
from foldwright.plans.reviews.text import REVIEW_KEY
from foldwright.plans.tracking.features import TRACK_KEY
from foldwright.runtime import checkpoint, run_concurrently
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import deduplicate_scan, load

DATE = "review_creation_date"
WEIGHT = "player_weight"
HEIGHT = "player_height"
# Default player weight (pounds) and height (inches) for missing or invalid values.
BODY_DEFAULTS = {WEIGHT: 200, HEIGHT: 72}
_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?"


def field_coercion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast review dates and player weights and heights, and return the parse result for each distinct raw value.

    A value is ``ok`` if it fully matches its column's format, ``missing`` if null or empty, and ``invalid`` otherwise.
    Rows that fail to parse are kept: weights and heights fall back to defaults, and dates become null. Input rows are
    deduplicated. Also writes both typed tables, with each value's raw string and status, and status counts per column.
    """
    outputs = OutputStore(spark, out_dir)
    reviews = deduplicate_scan(load(spark, data_dir, "order_reviews"), REVIEW_KEY)
    frames = deduplicate_scan(
        load(spark, data_dir, "tracking_frames").where("phase = 'input'"),
        [*TRACK_KEY, "frame_id"],
    )
    measurement_exprs = {
        WEIGHT: F.when(
            F.col(WEIGHT).rlike(rf"\A[+-]?{_NUMBER_PATTERN}\z"), F.col(WEIGHT)
        ),
        HEIGHT: F.when(
            F.col(HEIGHT).rlike(rf"\A{_NUMBER_PATTERN}-{_NUMBER_PATTERN}\z"),
            height_in_inches(HEIGHT),
        ),
    }
    reviews = coerce_types(
        _validate_formats(reviews, {DATE: strict_timestamp(DATE)}), timestamps=[DATE]
    )
    frames = coerce_types(
        _validate_formats(frames, measurement_exprs), BODY_DEFAULTS, timestamps=[]
    )
    typed_reviews, typed_frames = run_concurrently(
        lambda: outputs.table("typed_reviews", reviews),
        lambda: outputs.table("typed_frames", frames),
    )

    raw_counts = {
        name: _count_raw_values(typed_frames, name, "number_value")
        for name in measurement_exprs
    }
    raw_counts = checkpoint(
        stack(
            raw_counts | {DATE: _count_raw_values(typed_reviews, DATE, "time_value")},
            "column_name",
        )
    )
    status_by_metric = {
        "n_converted": "ok",
        "n_missing": "missing",
        "n_invalid": "invalid",
    }
    totals = (
        F.sum(F.when(F.col("status") == status, F.col("n_rows")).otherwise(0))
        for status in status_by_metric.values()
    )
    outputs.json(
        "coercion_report",
        raw_counts.groupBy("column_name")
        .agg(*totals)
        .toDF("column_name", *status_by_metric),
    )
    return raw_counts.select(
        "column_name", "raw_text", "status", "number_value", "time_value", "n_rows"
    )


def _validate_formats(df: DataFrame, parse_exprs: Mapping[str, Column]) -> DataFrame:
    """Replace string columns with parsed values (null if malformed), adding ``_raw`` and ``_status`` columns for each."""
    for name, parsed in parse_exprs.items():
        status = (
            F.when(null_to_empty(name) == "", "missing")
            .when(parsed.isNotNull(), "ok")
            .otherwise("invalid")
        )
        df = df.withColumns(
            {f"{name}_raw": null_to_empty(name), f"{name}_status": status, name: parsed}
        )
    return df


def _count_raw_values(typed_df: DataFrame, name: str, value_col: str) -> DataFrame:
    counts = typed_df.groupBy(f"{name}_raw", f"{name}_status", name).count()
    return counts.toDF("raw_text", "status", value_col, "n_rows")
