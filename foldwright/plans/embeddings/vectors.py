"""Jobs that process the embeddings produced by an image model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import constant
from foldwright.functions.fields import composite_id
from foldwright.functions.numeric import is_finite
from foldwright.functions.vectors import take
from foldwright.learning.inference import LinearHead, batch_score
from foldwright.learning.resampling import smote_vectors
from foldwright.learning.selection import (
    anova_scores,
    collect_selected_indices,
    select_k_best,
)
from foldwright.operators.correlation import vector_correlations
from foldwright.operators.hashed_neighbors import ROWS_PER_BUCKET
from foldwright.operators.reshape import array_to_long, stack
from foldwright.operators.validation import find_output_violations, assert_no_violations
from foldwright.runtime import checkpoint, create_literal_df, run_concurrently
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

NUM_SELECTED_DIMENSIONS = 60


def anova_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank embedding dimensions by ANOVA score, and write the vectors reduced to the top-ranked dimensions."""
    vectors = load(spark, data_dir, "embeddings")
    ranking = checkpoint(
        select_k_best(
            anova_scores(vectors, "embedding", "label"), NUM_SELECTED_DIMENSIONS
        )
    )
    reduced_vectors = vectors.withColumn(
        "embedding", take("embedding", collect_selected_indices(ranking, "is_selected"))
    )
    OutputStore(spark, out_dir).table("reduced_embeddings", reduced_vectors)
    return ranking


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of embedding dimensions over pairwise-complete rows, to identify redundant dimensions."""
    return vector_correlations(load(spark, data_dir, "embeddings"), "embedding")


def class_balance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bucket_rows: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Oversample every class to the size of the majority class with SMOTE, and return the synthetic vectors.

    Uses only labelled, finite vectors of the most common length. Nearest neighbours are searched within LSH buckets of
    up to ``bucket_rows`` rows. Also writes the real and synthetic rows as one training table, the class counts before
    and after, and the measured recall of the neighbour search.
    """
    outputs = OutputStore(spark, out_dir)
    complete_vectors = _filter_complete_vectors(load(spark, data_dir, "embeddings"))
    synthetic_vectors, neighbor_search = smote_vectors(
        complete_vectors, "vec_id", "label", "embedding", bucket_rows=bucket_rows
    )
    training_rows = outputs.table(
        "training_rows", stack([complete_vectors, synthetic_vectors])
    )
    class_counts = training_rows.groupBy("label").agg(
        F.count("vec_id").alias("n_before"), F.count("*").alias("n_after")
    )
    recall_stats = create_literal_df(
        spark,
        [(neighbor_search.n_tables, neighbor_search.recall)],
        "n_tables int, recall double",
    )
    run_concurrently(
        lambda: outputs.json("class_counts", class_counts),
        lambda: outputs.json("neighbor_recall", recall_stats),
    )
    return training_rows.dropna(subset="sample_no").select(*synthetic_vectors.columns)


def score_biomass(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each embedding with a saved ``LinearHead``; validate and write one non-negative prediction per target."""
    vectors = load(spark, data_dir, "embeddings")
    model = LinearHead.load(spark, model_dir)
    target_names = constant(list(model.outputs), "array<string>")
    sample_id = composite_id("vec_id", "target_name", separator="__")
    scores = array_to_long(
        vectors, ["vec_id"], batch_score("embedding", lambda: model, "array<double>")
    )
    scores = scores.withColumn("target_name", F.get(target_names, "position"))
    predictions = checkpoint(
        scores.select(
            "vec_id",
            "target_name",
            sample_id.alias("sample_id"),
            F.greatest("value", F.lit(0.0)).alias("prediction"),
        )
    )
    expected_ids = vectors.select(
        "vec_id", F.explode(target_names).alias("target_name")
    ).select(sample_id.alias("sample_id"))
    assert_no_violations(
        find_output_violations(predictions, expected_ids, ["sample_id"], "prediction")
    )
    OutputStore(spark, out_dir).csv(
        "submission", predictions.select("sample_id", "prediction")
    )
    return predictions


def _filter_complete_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to labelled, non-empty, finite vectors, then keep the most common length (the shortest on ties)."""
    width = F.size("embedding").alias("width")
    valid_vectors = vectors.where(
        F.col("label").isNotNull() & (width > 0) & F.forall("embedding", is_finite)
    )
    mode_row = (
        valid_vectors.groupBy(width).count().orderBy(F.desc("count"), "width").first()
    )
    same_width_vectors = valid_vectors.where(
        width == (mode_row.width if mode_row else 0)
    )
    return same_width_vectors.select(
        "vec_id", "label", F.col("embedding").cast("array<double>")
    )
