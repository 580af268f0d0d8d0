"""Classification models for loan repayment."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import to_indicator
from foldwright.learning.blending import blend
from foldwright.learning.crossval import (
    cross_validate,
    has_fold,
    search_space,
    stack_models,
    tune,
)
from foldwright.learning.estimators import (
    CLASSIFICATION,
    Learner,
    boosted,
    decision_tree,
    fit_models,
    forest,
    coalesce_for_linear_fits,
    linear_svm,
    logistic,
    perceptron,
    repartition_for_training,
)
from foldwright.learning.metrics import (
    DECISION_THRESHOLD,
    auc,
    unpivot_by_model,
    classification_metrics,
    confusion_metrics,
)
from foldwright.learning.resampling import smote
from foldwright.learning.selection import importance_report, importances
from foldwright.learning.splits import (
    HOLDOUT,
    SCORE,
    TRAIN,
    add_class_weights,
    hash_holdout,
    in_split,
)
from foldwright.learning.stages import TableEncoder
from foldwright.operators.cleaning import impute
from foldwright.operators.reshape import stack
from foldwright.plans.loans.features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    LABEL_COLUMN,
    load_applications,
    build_risk_features,
    settled,
)
from foldwright.runtime import (
    checkpoint,
    parallel_map,
    create_literal_df,
    run_concurrently,
)
from foldwright.sources import schemas
from foldwright.sources.folders import read_train_and_test
from foldwright.sources.outputs import OutputStore

NUM_FOLDS = 3
# Oversample with SMOTE when the majority-to-minority class ratio exceeds this value.
MAX_IMBALANCE = 1.5
LOGISTIC_PARAM_GRID = {
    "c": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0),
    "penalty": ("l1", "l2", "elasticnet"),
    "balanced": (False, True),
}
NUM_SEARCH_SAMPLES = 20
BOOSTING_PARAM_GRID = {"depth": (4, 6, 8), "step": (0.01, 0.05, 0.1)}

_L1_RATIOS = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}
_BASE_ENCODER = TableEncoder(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, target="label")
_RISK_FEATURE_ENCODER = TableEncoder(
    [
        *NUMERIC_COLUMNS,
        "income_to_loan",
        "loan_to_income_pct",
        "debt_burden",
        "grade_score",
        "high_risk",
    ],
    [*CATEGORICAL_COLUMNS, "credit_category", "interest_category"],
    scaling="deskewed",
    target="label",
)
_TREE_LEARNERS = {
    "p_forest": forest(CLASSIFICATION, trees=40, depth=6, minInstancesPerNode=20),
    "p_boosted": boosted(CLASSIFICATION, trees=20, depth=3, minInstancesPerNode=20),
}


def payback_model(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare three classifiers on a holdout set and score unlabelled loans using the one with the highest AUC.

    Reads labelled loans from ``train.csv`` and unlabelled loans from ``test.csv``.
    """
    outputs = OutputStore(spark, out_dir)
    loans = read_train_and_test(
        spark, csv_dir, schemas.LOAN_APPLICATIONS_SCHEMA, LABEL_COLUMN
    )
    loans = _add_holdout_split(loans, F.col(LABEL_COLUMN)).withColumns(
        build_risk_features()
    )
    learners = {"p_logistic": logistic(), **_TREE_LEARNERS}
    models = fit_models(loans.where(in_split(TRAIN)), learners, _RISK_FEATURE_ENCODER)
    scored_df = checkpoint(
        models.transform(loans).select("loan_id", "label", "split", *learners)
    )

    holdout_df = unpivot_by_model(
        scored_df.where(in_split(HOLDOUT)), "label", list(learners)
    )
    metrics_df = outputs.table(
        "holdout_scores", classification_metrics(holdout_df, ["model_name"])
    )
    best_row = metrics_df.orderBy(F.desc_nulls_last("auc"), "model_name").first()
    best_model_name = best_row.model_name if best_row else "p_logistic"
    scored_df = scored_df.withColumns(
        {
            "best_model": F.lit(best_model_name.removeprefix("p_")),
            "p_paid": F.col(best_model_name),
        }
    )
    outputs.csv(
        "submission", scored_df.where(in_split(SCORE)).select("loan_id", "p_paid")
    )
    return scored_df


def stacked_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stack a random forest and boosted trees with a logistic meta-learner fitted on out-of-fold probabilities."""
    outputs = OutputStore(spark, out_dir)
    loans = _add_holdout_split(
        load_applications(spark, data_dir), F.col(LABEL_COLUMN), NUM_FOLDS
    ).withColumns(build_risk_features())
    stacked_df = stack_models(
        loans,
        _TREE_LEARNERS,
        {"p_stacked": logistic()},
        NUM_FOLDS,
        _RISK_FEATURE_ENCODER,
    )
    scored_df = stacked_df.select(
        "loan_id", "label", "split", "fold", *_TREE_LEARNERS, "p_stacked"
    )
    holdout_df = unpivot_by_model(
        scored_df.where(in_split(HOLDOUT)), "label", [*_TREE_LEARNERS, "p_stacked"]
    )
    run_concurrently(
        lambda: outputs.json("holdout_auc", auc(holdout_df, ["model_name"])),
        lambda: outputs.csv(
            "submission",
            scored_df.where(in_split(SCORE)).select("loan_id", "p_stacked"),
        ),
    )
    return scored_df


def rare_default_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag likely defaults: balance the classes, tune a logistic model by random search and soft-vote three models."""
    outputs = OutputStore(spark, out_dir)
    loans = _add_holdout_split(
        load_applications(spark, data_dir), 1 - F.col(LABEL_COLUMN), NUM_FOLDS
    )
    original_train_df = loans.where(in_split(TRAIN))
    encoder, oversampled_df = run_concurrently(
        lambda: TableEncoder(
            NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, scaling="robust", target="label"
        ).fit(original_train_df),
        lambda: checkpoint(
            _oversample_minority_class(impute(original_train_df, NUMERIC_COLUMNS))
        ),
    )
    weighted_df = add_class_weights(oversampled_df, "label", fit_on=original_train_df)
    train_df = repartition_for_training(
        encoder.transform(weighted_df), ["loan_id", "fold", "sample_no"]
    )

    def f1_score(prediction_col: str) -> Column:
        return confusion_metrics("label", prediction_col)["f1_score"]

    param_sets = search_space(LOGISTIC_PARAM_GRID, NUM_SEARCH_SAMPLES)
    is_original = F.col("loan_id").isNotNull()
    trials = tune(
        coalesce_for_linear_fits(train_df),
        _build_logistic_learner,
        param_sets,
        NUM_FOLDS,
        f1_score,
        validate_on=is_original,
    )
    learners = {
        "p_tuned": _build_logistic_learner(**trials[0].setting),
        **_TREE_LEARNERS,
    }
    ensemble_df = (
        fit_models(train_df, learners)
        .transform(encoder.transform(loans))
        .withColumn("p_vote", blend(list(learners)))
    )
    flagged = to_indicator(F.col("p_vote") > DECISION_THRESHOLD).alias("flagged")
    scored_df = checkpoint(
        ensemble_df.select("loan_id", "label", "split", "p_tuned", "p_vote", flagged)
    )

    trial_rows = [
        (*trial.setting.values(), trial.score, trial.score_std) for trial in trials
    ]
    trials_df = create_literal_df(
        spark,
        trial_rows,
        "c double, penalty string, balanced boolean, f1_mean double, f1_std double",
    )
    run_concurrently(
        lambda: outputs.json("search_trials", trials_df),
        lambda: outputs.csv(
            "submission", scored_df.where(in_split(SCORE)).select("loan_id", "flagged")
        ),
    )
    return scored_df


def boosted_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trees: int = 10
) -> DataFrame:
    """Grid-search the depth and learning rate of boosted trees by cross-validated AUC, then score unlabelled loans.

    Returns out-of-fold probabilities for labelled loans under each parameter set, and probabilities for unlabelled
    loans under the best one. Also writes the AUC per parameter set and fold, the refitted best model and a submission.
    """
    outputs = OutputStore(spark, out_dir)
    loans = _add_holdout_split(
        load_applications(spark, data_dir), F.col(LABEL_COLUMN), NUM_FOLDS, share=0.0
    )
    param_sets = dict(enumerate(search_space(BOOSTING_PARAM_GRID), 1))
    learners = {
        f"p_{idx}": boosted(CLASSIFICATION, trees, **params, minInstancesPerNode=20)
        for idx, params in param_sets.items()
    }
    grid = [(f"p_{idx}", idx, *params.values()) for idx, params in param_sets.items()]
    grid = create_literal_df(
        spark,
        grid,
        "model_name string, setting_no int, max_depth int, learning_rate double",
    )

    oof_df = cross_validate(loans, learners, NUM_FOLDS, _BASE_ENCODER).out_of_fold(
        loans
    )
    oof_df = checkpoint(oof_df.select("loan_id", "label", "fold", *learners))
    oof_long_df = unpivot_by_model(
        oof_df, "label", list(learners), keep=["loan_id", "fold"]
    )
    fold_auc = checkpoint(auc(oof_long_df, ["model_name", "fold"]))
    mean_auc = grid.join(
        fold_auc.groupBy("model_name").agg(F.avg("auc").alias("cv_auc")),
        "model_name",
        "left",
    )
    best_model_name = (
        mean_auc.orderBy(F.desc_nulls_last("cv_auc"), "setting_no").first().model_name
    )

    model = fit_models(
        loans.where(has_fold()), {"p_paid": learners[best_model_name]}, _BASE_ENCODER
    )
    submission_df = model.transform(loans.where(~has_fold())).select(
        "loan_id", "p_paid"
    )
    run_concurrently(
        lambda: outputs.json(
            "search_trials",
            grid.join(fold_auc, "model_name", "left").drop("model_name"),
        ),
        lambda: outputs.model("boosted_model", model),
        lambda: outputs.csv("submission", submission_df),
    )
    labelled_df = oof_long_df.withColumnsRenamed({"truth": "label", "pred": "p_paid"})
    scored_df = stack(
        [labelled_df, submission_df.withColumn("model_name", F.lit(best_model_name))]
    ).join(F.broadcast(mean_auc), "model_name")
    output_cols = [
        "loan_id",
        "setting_no",
        "max_depth",
        "learning_rate",
        "label",
        "fold",
        "p_paid",
        "cv_auc",
    ]
    return scored_df.select(
        *output_cols, (F.col("model_name") == best_model_name).alias("is_best")
    )


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout metrics of six classifiers to identify candidates for tuning."""
    loans = _add_holdout_split(
        load_applications(spark, data_dir), F.col(LABEL_COLUMN)
    ).withColumns(build_risk_features())
    learners = {
        "logistic": logistic(),
        "linear_svm": linear_svm(),
        "perceptron": perceptron(hidden=(8,), iterations=30),
        "tree": decision_tree(CLASSIFICATION, depth=5, minInstancesPerNode=20),
        **{
            name.removeprefix("p_"): learner for name, learner in _TREE_LEARNERS.items()
        },
    }
    scored_df = fit_models(
        loans.where(in_split(TRAIN)), learners, _RISK_FEATURE_ENCODER
    ).transform(loans.where(in_split(HOLDOUT)))
    return classification_metrics(
        unpivot_by_model(scored_df, "label", list(learners)), ["model_name"]
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank input columns by normalised feature importance in a random forest and in boosted trees."""
    loans = repartition_for_training(
        settled(load_applications(spark, data_dir)).withColumnRenamed(
            LABEL_COLUMN, "label"
        ),
        ["loan_id"],
    )
    models = fit_models(loans, _TREE_LEARNERS, _BASE_ENCODER)
    feature_names = models.stages[0].feature_names
    importances_by_model = {
        name.removeprefix("p_"): dict(
            zip(
                feature_names,
                importances(models, name, len(feature_names)),
                strict=True,
            )
        )
        for name in _TREE_LEARNERS
    }
    return importance_report(
        spark, importances_by_model, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    )


def _add_holdout_split(
    loans: DataFrame, label: Column, folds: int | None = None, share: float = 0.2
) -> DataFrame:
    loans = loans.withColumn(
        "label", F.when(F.col(LABEL_COLUMN).isin(0, 1), label)
    ).drop(LABEL_COLUMN)
    return repartition_for_training(
        hash_holdout(loans, ["loan_id"], "label", share, folds), ["loan_id"]
    )


def _build_logistic_learner(c: float, penalty: str, balanced: bool) -> Learner:
    """Build a logistic regression learner.

    The penalty applies to standardised coefficients, so a few iterations suffice at any regularisation strength.
    """
    learner = logistic(c, _L1_RATIOS[penalty], standardization=True, maxIter=12)
    return learner.on(weight="class_weight" if balanced else None)


def _oversample_minority_class(train_df: DataFrame) -> DataFrame:
    """Add SMOTE samples if the classes are imbalanced, generating them per fold to prevent leakage across folds."""
    train_df = train_df.withColumn("sample_no", F.lit(None).cast("bigint"))
    class_counts = [count for _, count in train_df.groupBy("label").count().collect()]
    if not class_counts or max(class_counts) <= MAX_IMBALANCE * min(class_counts):
        return train_df

    def generate_synthetic_rows(fold: int) -> DataFrame:
        fold_df = train_df.where(F.col("fold") == fold).drop("sample_no")
        return smote(
            fold_df, "loan_id", "label", NUMERIC_COLUMNS, Fraction(1), seed=fold
        ).drop("base_id", "neighbor_id", "gap")

    return stack([train_df, *parallel_map(generate_synthetic_rows, range(NUM_FOLDS))])
