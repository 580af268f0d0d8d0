"""Submission validation, upserts and pseudo-labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import named
from foldwright.functions.numeric import finite, row_sum, shares
from foldwright.learning.resampling import pseudo_label
from foldwright.operators.cleaning import fill_constant
from foldwright.operators.ordering import sort_and_number
from foldwright.operators.reshape import stack, to_wide
from foldwright.operators.validation import (
    find_output_violations,
    validate_rows,
    sums_to,
)
from foldwright.plans.scoring.log import (
    CASE_KEY,
    PRIMARY_MODEL,
    REACTION_TARGETS,
    load_latest_outputs,
    load_logged_outputs,
    pivot_reaction_predictions,
)
from foldwright.sources.outputs import OutputStore

VALIDATION_CHECKS = (
    "duplicate",
    "missing",
    "extra",
    "not_finite",
    "out_of_range",
    "bad_sum",
)
NEWER_MODEL = "physics"


def submission_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each model's ID, value range and row sum violations. Also writes each offending ID with the failed check."""
    submission_key = ["task", "model_name"]
    outputs_df = load_logged_outputs(spark, data_dir, "road", "diabetes", "reaction")
    expected_ids = outputs_df.where(F.col("model_name") == PRIMARY_MODEL).select(
        "task", *CASE_KEY
    )
    id_violations = find_output_violations(
        outputs_df,
        expected_ids,
        CASE_KEY,
        "pred",
        (0.0, 1.0),
        submission_key,
        newest="output_id",
    )
    reaction_df = to_wide(
        load_latest_outputs(spark, data_dir, "reaction"),
        [*submission_key, "item_id"],
        "target_name",
        REACTION_TARGETS,
        finite("pred"),
    )
    sum_violations = (
        reaction_df.where(~sums_to(REACTION_TARGETS))
        .drop(*REACTION_TARGETS)
        .withColumns({"check": F.lit("bad_sum"), "n_faults": F.lit(1)})
    )
    violations = OutputStore(spark, out_dir).table(
        "offending_ids", stack([id_violations, sum_violations])
    )

    count_cols = {check: f"n_{check}" for check in VALIDATION_CHECKS}
    row_counts = outputs_df.groupBy(*submission_key).agg(F.count("*").alias("n_rows"))
    report = row_counts.join(
        to_wide(violations, submission_key, "check", count_cols, "n_faults", F.sum),
        submission_key,
        "left",
    )
    return fill_constant(report, dict.fromkeys(count_cols.values(), 0)).withColumn(
        "is_valid", row_sum(count_cols.values()) == 0
    )


def reaction_submission_patch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the newer model's complete rows into the primary model's submission, normalise yields and reassign row IDs."""
    outputs = OutputStore(spark, out_dir)
    latest_df = load_latest_outputs(spark, data_dir, "reaction")

    def get_predicted_yields(model: str) -> DataFrame:
        prediction_cols = {
            target: F.col(f"{model}_{target}") for target in REACTION_TARGETS
        }
        return pivot_reaction_predictions(latest_df, [model]).select(
            "item_id", "fold", *named(prediction_cols)
        )

    outputs.table("stored_submission", get_predicted_yields(PRIMARY_MODEL))
    merged_df = outputs.upsert(
        "stored_submission",
        get_predicted_yields(NEWER_MODEL).dropna(subset=REACTION_TARGETS),
        ["item_id"],
    )
    numbered_df = sort_and_number(merged_df, [F.asc_nulls_last("fold"), "item_id"])
    normalized_cols = dict(zip(REACTION_TARGETS, shares(REACTION_TARGETS), strict=True))
    submission_df = numbered_df.select(
        "item_id", "row_id", "fold", *named(normalized_cols), "change_kind"
    )
    row_id_checks = {
        "ids are unique": F.count_distinct("row_id") == F.count("*"),
        "ids run from 0 without gaps": (F.min("row_id") == 0)
        & (F.max("row_id") == F.count("*") - 1),
    }
    validate_rows(
        submission_df, {"shares sum to 1": sums_to(REACTION_TARGETS)}, row_id_checks
    )
    outputs.csv("submission", submission_df.drop("change_kind"), order_by=["row_id"])
    return submission_df


def reaction_pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the labelled reaction items with pseudo-labels from the newer model's high-confidence predictions."""
    predictions_df = pivot_reaction_predictions(
        load_latest_outputs(spark, data_dir, "reaction"), [NEWER_MODEL]
    )
    return pseudo_label(
        predictions_df,
        ["item_id"],
        REACTION_TARGETS,
        [f"{NEWER_MODEL}_{target}" for target in REACTION_TARGETS],
    )
