"""Feature engineering and preprocessing for loan applications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.bins import bands, cut, map_values
from foldwright.functions.columns import named
from foldwright.functions.fields import leading
from foldwright.functions.numeric import finite, to_indicator, percent
from foldwright.learning.encoding import (
    fit_label_codes,
    fit_robust_scale,
    fit_standard_scale,
    label_encode,
    one_hot_encode,
    scale,
)
from foldwright.learning.resampling import smote
from foldwright.learning.splits import add_class_weights, holdout
from foldwright.operators.cleaning import drop_uninformative_columns, sample_rows
from foldwright.operators.profiling import count_duplicates
from foldwright.operators.projection import select_features
from foldwright.runtime import run_concurrently
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

LABEL_COLUMN = "loan_paid_back"
NUMERIC_COLUMNS = (
    "annual_income",
    "debt_to_income_ratio",
    "credit_score",
    "loan_amount",
    "interest_rate",
)
CATEGORICAL_COLUMNS = (
    "gender",
    "marital_status",
    "education_level",
    "employment_status",
    "loan_purpose",
    "grade_subgrade",
)

# Lender-defined credit score and interest rate bins, and risk grades ordered from best to worst.
CREDIT_THRESHOLDS = (580, 670, 740, 800)
CREDIT_CATEGORIES = ("Poor", "Fair", "Good", "Very Good", "Excellent")
INTEREST_EDGES = (0, 8, 12, 16, 20)
INTEREST_CATEGORIES = ("Low", "Medium", "High", "Very High")
GRADES = "ABCDEF"
SAMPLE_SIZE = 10_000


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all loan applications."""
    return load(spark, data_dir, "loan_applications")


def settled(loans: DataFrame) -> DataFrame:
    """Filter to labelled loans, i.e. those known to be repaid or defaulted."""
    return loans.where(F.col(LABEL_COLUMN).isin(0, 1))


def build_risk_features() -> dict[str, Column]:
    """Build column expressions for financial ratios, binned categories, the grade and a high-risk flag."""
    income, debt_ratio, credit_score, loan_amount, interest_rate = map(
        finite, NUMERIC_COLUMNS
    )
    grade = leading("grade_subgrade")
    return {
        "income_to_loan": F.try_divide(income, loan_amount + 1),
        "loan_to_income_pct": percent(loan_amount, income),
        "debt_burden": debt_ratio * income,
        "credit_category": bands(credit_score, CREDIT_THRESHOLDS, CREDIT_CATEGORIES),
        "interest_category": cut(interest_rate, INTEREST_EDGES, INTEREST_CATEGORIES),
        "grade": grade,
        "grade_score": map_values(
            grade, {letter: rank for rank, letter in enumerate(GRADES, 1)}
        ),
        "high_risk": to_indicator((credit_score < 650) & (debt_ratio > 0.3)),
    }


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return financial ratios, binned categories, a grade score and a high-risk flag for each application."""
    return load_applications(spark, data_dir).select(
        "loan_id", *named(build_risk_features())
    )


def encode_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode, standardise and robust-scale all loans, fitting on labelled loans and saving the statistics."""
    loans = load_applications(spark, data_dir)
    outputs = OutputStore(spark, out_dir)
    labelled_df = settled(loans)
    label_codes, standard_stats, robust_stats = run_concurrently(
        lambda: outputs.table(
            "category_codes", fit_label_codes(labelled_df, CATEGORICAL_COLUMNS)
        ),
        lambda: outputs.table(
            "standard_scale", fit_standard_scale(labelled_df, NUMERIC_COLUMNS)
        ),
        lambda: outputs.table(
            "robust_scale", fit_robust_scale(labelled_df, NUMERIC_COLUMNS)
        ),
    )
    encoded_df = label_encode(
        loans.select("loan_id", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS),
        label_codes,
        CATEGORICAL_COLUMNS,
    )
    return scale(
        scale(encoded_df, standard_stats, NUMERIC_COLUMNS, "_z"),
        robust_stats,
        NUMERIC_COLUMNS,
        "_robust",
    ).drop(*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a 20% holdout and five folds, both stratified by label, and add balanced class weights."""
    labels = settled(load_applications(spark, data_dir)).select(
        "loan_id", F.col(LABEL_COLUMN).alias("label")
    )
    split_df = holdout(
        add_class_weights(labels, "label"), ["loan_id"], "label", share=0.2, folds=5
    )
    return split_df.select("loan_id", "label", "split", "fold", "class_weight")


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 10,000 labelled loans for plotting and quick experiments."""
    output_cols = [
        "loan_id",
        "annual_income",
        "credit_score",
        "loan_amount",
        LABEL_COLUMN,
    ]
    return sample_rows(
        settled(load_applications(spark, data_dir)).select(*output_cols),
        SAMPLE_SIZE,
        ["loan_id"],
    )


def minority_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic loans with SMOTE to bring the minority class up to 80% of the majority class size."""
    return smote(
        settled(load_applications(spark, data_dir)).select(
            "loan_id", *NUMERIC_COLUMNS, LABEL_COLUMN
        ),
        "loan_id",
        LABEL_COLUMN,
        NUMERIC_COLUMNS,
    )


def model_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a dense numeric feature matrix for use outside Spark, with preprocessing fitted on labelled loans.

    Drops mostly missing or constant numeric columns and one-hot encodes categorical columns, omitting the first level.
    Also writes the count of applications with duplicate feature values, since these would leak across a split.
    """
    loans = load_applications(spark, data_dir)
    labelled_df = settled(loans)
    OutputStore(spark, out_dir).json(
        "refiled_applications",
        count_duplicates(loans, [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]),
    )
    encoded_df = one_hot_encode(
        drop_uninformative_columns(loans, NUMERIC_COLUMNS, fit_on=labelled_df),
        fit_label_codes(labelled_df, CATEGORICAL_COLUMNS),
    )
    return select_features(encoded_df, keep=["loan_id", LABEL_COLUMN])
