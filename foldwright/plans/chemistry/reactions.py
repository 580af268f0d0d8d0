"""Features and yield models for a flow reaction in mixed solvents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions import kinetics
from foldwright.functions.columns import named
from foldwright.functions.features import polynomial_features
from foldwright.functions.numeric import all_not_null, clip, finite, shares
from foldwright.functions.vectors import entries, mixture_features
from foldwright.learning.blending import both_orders, mean_of_orders
from foldwright.learning.crossval import cross_validate, has_fold
from foldwright.learning.estimators import (
    REGRESSION,
    boosted,
    per_target_learners,
    repartition_for_training,
)
from foldwright.learning.metrics import unpivot_by_target, mae, regression_metrics, rmse
from foldwright.learning.ridge import ridge_leave_one_group_out
from foldwright.learning.splits import assign_kfold, assign_leave_one_group_out_folds
from foldwright.learning.stages import TableEncoder
from foldwright.operators.cleaning import dedupe
from foldwright.operators.joins import lookup_pair
from foldwright.operators.projection import drop_missing
from foldwright.operators.validation import validate_rows, sums_to
from foldwright.plans.chemistry.molecules import NUM_DESCRIPTORS, family
from foldwright.runtime import checkpoint, run_concurrently, spread
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

YIELD_COLUMNS = ("sm", "product_2", "product_3")
CONDITION_COLUMNS = ("temperature", "residence_time", "solvent_b_pct")
SOLVENT_PAIR_COLUMNS = ("solvent_a_name", "solvent_b_name")
NUM_FOLDS = 5
GBT_REGRESSOR = boosted(REGRESSION, trees=12)


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reaction runs, treating a missing or non-finite mixing ratio as pure solvent A."""
    return load(spark, data_dir, "reaction_runs").withColumn(
        "solvent_b_pct", finite("solvent_b_pct", 0)
    )


def join_solvent_descriptors(
    spark: SparkSession, data_dir: str, runs_df: DataFrame
) -> DataFrame:
    """Join both solvents' descriptors to each run, using each solvent's earliest record."""
    solvents = family(spark, data_dir, "solvent").select(
        "solvent_name", "descriptors", "record_id"
    )
    deduped_solvents = dedupe(solvents, ["solvent_name"], ["record_id"]).drop(
        "record_id"
    )
    return lookup_pair(
        runs_df, [(deduped_solvents, NUM_DESCRIPTORS)], *SOLVENT_PAIR_COLUMNS
    )


def process_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kinetic, thermal, mixing and quadratic features from each run's conditions."""
    features_df = runs(spark, data_dir).select(
        "run_id", *named(kinetics.process_features(*CONDITION_COLUMNS))
    )
    quadratic_terms = polynomial_features(["inv_temp", "ln_time", "fraction_b"])
    squares_first = sorted(quadratic_terms, key=lambda name: "_x_" in name)
    return features_df.withColumns(
        {name: quadratic_terms[name] for name in squares_first}
    )


def solvent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the descriptors of each run's two solvents according to the mixing ratio."""
    mixtures = _add_mixture_vectors(
        join_solvent_descriptors(spark, data_dir, spread(runs(spark, data_dir)))
    )
    return mixtures.select(
        "run_id", "known_a", "known_b", "mix_mean", "mix_gap", "mix_product"
    )


def ramp_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a ridge baseline on unseen solvent pairs using leave-one-group-out cross-validation."""
    labeled_df = drop_missing(
        runs(spark, data_dir), [*CONDITION_COLUMNS, *YIELD_COLUMNS]
    )
    predictions = ridge_leave_one_group_out(
        labeled_df, CONDITION_COLUMNS, YIELD_COLUMNS, SOLVENT_PAIR_COLUMNS, alphas=[1.0]
    )
    clipped_pred = clip("pred", 0.0, 1.0)
    errors = predictions.groupBy(*SOLVENT_PAIR_COLUMNS, "target_name", "n_train").agg(
        F.count("*").alias("n_test"),
        mae("truth", clipped_pred).alias("mae"),
        rmse("truth", clipped_pred).alias("rmse"),
    )
    fold_errors = assign_leave_one_group_out_folds(
        checkpoint(errors), SOLVENT_PAIR_COLUMNS, "ramp_no"
    )
    return fold_errors.select(
        "ramp_no",
        "target_name",
        *SOLVENT_PAIR_COLUMNS,
        "n_train",
        "n_test",
        "mae",
        "rmse",
    )


def yield_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each run's three yield fractions from process features and solvent descriptors.

    The order of solvents A and B is arbitrary, so models are trained on both orders and their predictions averaged.
    """
    outputs = OutputStore(spark, out_dir)
    is_labeled = all_not_null(map(finite, YIELD_COLUMNS))
    runs_with_folds = assign_kfold(
        runs(spark, data_dir), ["run_id"], F.when(is_labeled, 0), NUM_FOLDS
    )
    feature_cols = _build_feature_columns()
    augmented_df = _add_mixture_vectors(
        _augment_with_swapped_solvents(
            join_solvent_descriptors(spark, data_dir, runs_with_folds)
        )
    )
    augmented_df = augmented_df.select(
        "run_id", "is_swapped", "fold", *YIELD_COLUMNS, *named(feature_cols)
    )
    features_df = repartition_for_training(augmented_df, ["run_id", "is_swapped"])

    learners = per_target_learners(GBT_REGRESSOR, YIELD_COLUMNS)
    prediction_cols = list(learners)
    models = cross_validate(
        features_df,
        learners,
        NUM_FOLDS,
        TableEncoder(list(feature_cols), fill="mean"),
        refit=True,
    )
    averaged_df = mean_of_orders(
        models.predict(features_df), ["run_id", "fold", *YIELD_COLUMNS], prediction_cols
    )
    predictions = checkpoint(
        averaged_df.withColumns(
            dict(zip(prediction_cols, shares(prediction_cols), strict=True))
        )
    )

    range_rules = {
        f"{name} is a share": F.col(name).between(0, 1) for name in prediction_cols
    }
    validate_rows(
        predictions, {**range_rules, "shares sum to 1": sums_to(prediction_cols)}
    )
    oof_predictions = unpivot_by_target(
        predictions.where(has_fold()), YIELD_COLUMNS, keep=["fold"]
    )
    run_concurrently(
        lambda: outputs.json(
            "fold_scores", regression_metrics(oof_predictions, ["fold"])
        ),
        lambda: outputs.csv(
            "submission",
            predictions.where(~has_fold()).select("run_id", *prediction_cols),
        ),
    )
    return predictions.select(
        "run_id", has_fold().alias("is_example"), "fold", *prediction_cols
    )


def _augment_with_swapped_solvents(df: DataFrame) -> DataFrame:
    """Add a copy of each run with solvents A and B swapped.

    The mixing ratio is rounded so that the trees see bit-identical ratios whichever order a run was recorded in.
    """
    swap = {
        "vector_a": F.col("vector_b"),
        "vector_b": F.col("vector_a"),
        "solvent_b_pct": 100 - F.col("solvent_b_pct"),
    }
    return both_orders(df, swap).withColumn(
        "solvent_b_pct", F.round("solvent_b_pct", 9)
    )


def _build_feature_columns() -> dict[str, Column]:
    process_terms = kinetics.process_features(*CONDITION_COLUMNS)
    # The omitted terms are monotonic functions of temperature alone, so they are redundant for tree models.
    selected_terms = (
        "inv_temp",
        "ln_time",
        "fraction_b",
        "extent",
        "mixing_term",
        "excess_mix",
        "pseudo_gibbs",
    )
    return {name: process_terms[name] for name in selected_terms} | entries(
        "mix_mean", NUM_DESCRIPTORS, "mixture"
    )


def _add_mixture_vectors(df: DataFrame) -> DataFrame:
    df = df.withColumn("fraction", kinetics.mixing_fraction("solvent_b_pct"))
    return df.withColumns(mixture_features("vector_a", "vector_b", "fraction"))
