"""Streaming review jobs. Rerun a job with the same output directory to process new data incrementally."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.dates import strict_timestamp
from foldwright.functions.numeric import to_indicator
from foldwright.functions.text import keyword_label
from foldwright.plans.reviews.models import derive_sentiment_label, review_month
from foldwright.plans.reviews.text import MESSAGE_COLUMN, REVIEW_KEY
from foldwright.sources import schemas
from foldwright.sources.outputs import OutputStore
from foldwright.streaming.files import (
    DEFAULT_BATCH_BYTES,
    append_to_table,
    run_available_now,
    overwrite_table_each_batch,
    read_file_stream,
    deduplicate_stream,
)
from foldwright.streaming.labels import count_labels_by_window, score_stream

# Keywords for each sentiment label; the first matching label takes precedence.
SENTIMENT_KEYWORDS = {
    "positive": ("excelente", "muito bom", "superou", "satisfeito", "ótimo"),
    "negative": ("péssimo", "não gostei", "danificado", "não vale", "ruim"),
}


def live_keyword_trends(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain weekly review counts and mean ratings per keyword label, including arbitrarily late data.

    Reviews with a missing or unparseable date are quarantined in ``undated_reviews``.
    """
    outputs = OutputStore(spark, out_dir)
    reviews = read_file_stream(
        spark, inbox_dir, schemas.ORDER_REVIEWS_SCHEMA, batch_bytes
    )
    event_time = strict_timestamp("review_creation_date")
    undated_df = deduplicate_stream(reviews.where(event_time.isNull()), REVIEW_KEY)
    dated_df = deduplicate_stream(reviews.where(event_time.isNotNull()), REVIEW_KEY)
    dated_df = dated_df.withColumn(
        "keyword_label",
        keyword_label(MESSAGE_COLUMN, SENTIMENT_KEYWORDS, default="none"),
    )
    weekly_df = count_labels_by_window(
        dated_df,
        event_time,
        "keyword_label",
        measures={"mean_score": F.avg("review_score")},
    )
    weekly_df = weekly_df.withColumnsRenamed(
        {"span_start": "week_start", "n_rows": "n_reviews"}
    )
    run_available_now(
        overwrite_table_each_batch(weekly_df, outputs, "weekly_counts"),
        append_to_table(undated_df, outputs, "undated_reviews"),
    )
    return outputs.read("weekly_counts", weekly_df.schema)


def live_scores(
    spark: SparkSession,
    inbox_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Score each incoming review once with a saved sentiment model and maintain monthly aggregates."""
    outputs = OutputStore(spark, out_dir)
    reviews = deduplicate_stream(
        read_file_stream(spark, inbox_dir, schemas.ORDER_REVIEWS_SCHEMA, batch_bytes),
        REVIEW_KEY,
    )
    scored_df = score_stream(reviews, PipelineModel.load(model_dir))
    scored_df = scored_df.select(
        *REVIEW_KEY,
        review_month(),
        derive_sentiment_label().alias("label"),
        "p_positive",
        "sentiment",
        "confidence",
    )
    run_available_now(append_to_table(scored_df, outputs, "scored_reviews"))

    predicted_label = to_indicator(F.col("sentiment") == "positive")
    scored_stream = spark.readStream.schema(scored_df.schema).parquet(
        outputs.path("scored_reviews")
    )
    monthly_df = scored_stream.groupBy("review_month").agg(
        F.count("*").alias("n_reviews"),
        F.count("label").alias("n_examples"),
        F.sum(predicted_label).alias("n_positive"),
        F.count_if(predicted_label == F.col("label")).alias("n_agree"),
        F.avg(predicted_label).alias("positive_share"),
        F.avg("confidence").alias("mean_confidence"),
    )
    run_available_now(
        overwrite_table_each_batch(monthly_df, outputs, "monthly_sentiment")
    )
    return outputs.read("monthly_sentiment", monthly_df.schema)
