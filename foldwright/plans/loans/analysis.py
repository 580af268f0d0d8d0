"""Exploratory analysis of the loan portfolio."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.bins import cut
from foldwright.functions.fields import leading
from foldwright.operators import profiling
from foldwright.operators.summaries import (
    crosstab,
    compute_kpis,
    target_rate,
    value_counts,
)
from foldwright.plans.loans.features import (
    CATEGORICAL_COLUMNS,
    GRADES,
    NUMERIC_COLUMNS,
    LABEL_COLUMN,
    load_applications,
    settled,
)
from foldwright.sources.outputs import OutputStore

CREDIT_BAND_EDGES = (0, 600, 650, 700, 750, 850)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing-value counts, dispersion, exact quartiles, skewness and kurtosis for each numeric column."""
    return profiling.describe(load_applications(spark, data_dir), NUMERIC_COLUMNS)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of each numeric column, with counts of repaid and defaulted loans."""
    outcome_conditions = {
        "n_paid": F.col(LABEL_COLUMN) == 1,
        "n_default": F.col(LABEL_COLUMN) == 0,
    }
    return profiling.histogram(
        settled(load_applications(spark, data_dir)),
        NUMERIC_COLUMNS,
        50,
        outcome_conditions,
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for each numeric column, grouped by label."""
    return profiling.box_stats(
        settled(load_applications(spark, data_dir)), NUMERIC_COLUMNS, [LABEL_COLUMN]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among the label and the numeric columns."""
    return profiling.corr_matrix(
        load_applications(spark, data_dir), [LABEL_COLUMN, *NUMERIC_COLUMNS]
    )


def segment_payback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the repayment rate per borrower segment and credit band, marking each dimension's best and worst.

    Also writes portfolio-level KPIs.
    """
    loans = settled(load_applications(spark, data_dir))
    is_paid = F.col(LABEL_COLUMN) == 1
    kpis = compute_kpis(
        loans,
        counts={"n_loans": "loan_id"},
        rates={"payback_pct": is_paid},
        totals={"amount_lent": "loan_amount"},
        means={
            "mean_interest_rate": "interest_rate",
            "mean_credit_score": "credit_score",
        },
    )
    OutputStore(spark, out_dir).json("portfolio_totals", kpis)
    credit_band = cut(
        "credit_score",
        CREDIT_BAND_EDGES,
        [f"{low}-{high}" for low, high in pairwise(CREDIT_BAND_EDGES)],
    )
    rates = target_rate(
        loans,
        {
            **{name: F.col(name) for name in CATEGORICAL_COLUMNS},
            "credit_band": credit_band,
        },
        is_paid,
    )
    return rates.withColumnsRenamed(
        {"n_rows": "n_loans", "n_positive": "n_paid", "rate_pct": "payback_pct"}
    )


def purpose_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate loan purpose by risk grade, with counts and row percentages."""
    loans = load_applications(spark, data_dir).dropna(subset="loan_purpose")
    crosstab_df = crosstab(
        loans,
        ["loan_purpose"],
        leading("grade_subgrade"),
        {grade: grade.lower() for grade in GRADES},
    )
    return crosstab_df.withColumnRenamed("n_rows", "n_loans")


def category_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and imbalance for each categorical column and the label."""
    return value_counts(
        load_applications(spark, data_dir), [*CATEGORICAL_COLUMNS, LABEL_COLUMN]
    )
