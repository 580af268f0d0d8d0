"""Scoring and candidate selection for logged text outputs: translations and math solutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.answers import ANSWER_RANGE, extract_answer
from foldwright.functions.numeric import population_std
from foldwright.operators.candidates import bleu, majority_vote, select_best_candidate
from foldwright.operators.validation import find_output_violations, assert_no_violations
from foldwright.plans.scoring.log import (
    CASE_KEY,
    load_latest_outputs,
    load_logged_outputs,
)
from foldwright.runtime import checkpoint, repartition_by_key
from foldwright.sources.outputs import OutputStore

_PREDICTION_KEY = [*CASE_KEY, "model_name"]


def translation_bleu(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the mean and standard deviation of sentence BLEU per translation model. Also writes per-pair scores."""
    scores = OutputStore(spark, out_dir).table(
        "pair_scores",
        _compute_bleu_scores(load_latest_outputs(spark, data_dir, "translation")),
    )
    return scores.groupBy("model_name").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("bleu") == 0).alias("n_zero"),
        F.avg("bleu").alias("bleu_mean"),
        population_std("bleu").alias("bleu_std"),
    )


def translation_candidate_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one translation per text under each strategy: model order, majority vote, length and BLEU score."""
    candidates = load_latest_outputs(spark, data_dir, "translation").select(
        *_PREDICTION_KEY, "truth_text", "pred_text"
    )
    candidates = checkpoint(candidates.dropna(subset="pred_text"))
    scored_df = checkpoint(
        candidates.drop("truth_text").join(
            _compute_bleu_scores(candidates), _PREDICTION_KEY, "left"
        )
    )
    selected_df = select_best_candidate(
        scored_df, CASE_KEY, "pred_text", "model_name", "bleu"
    ).withColumnRenamed("by_score", "by_bleu")
    return selected_df.select(
        *CASE_KEY,
        "n_candidates",
        "by_first",
        "by_vote",
        "by_longest",
        "by_shortest",
        "by_median",
        "by_bleu",
    )


def math_answer_vote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each problem's answer by majority vote (0 if no solver answers), then validate and write the result as CSV."""
    solutions = repartition_by_key(
        load_latest_outputs(spark, data_dir, "math"), _PREDICTION_KEY
    ).withColumn("answer", extract_answer("pred_text"))
    votes = majority_vote(
        solutions, ["item_id"], "answer", ["model_name", "target_name"]
    ).select(
        "item_id",
        F.coalesce("winner", F.lit(0)).alias("answer"),
        F.col("n_rows").cast("int").alias("n_solutions"),
        F.col("n_given").cast("int").alias("n_answered"),
        F.col("n_votes").cast("int").alias("n_votes"),
    )
    votes = checkpoint(votes)
    assert_no_violations(
        find_output_violations(
            votes,
            load_logged_outputs(spark, data_dir, "math"),
            ["item_id"],
            "answer",
            ANSWER_RANGE,
        )
    )
    OutputStore(spark, out_dir).csv("answers", votes.select("item_id", "answer"))
    return votes


def _compute_bleu_scores(outputs_df: DataFrame) -> DataFrame:
    return bleu(
        outputs_df.dropna(subset="truth_text"),
        _PREDICTION_KEY,
        "truth_text",
        "pred_text",
    )
