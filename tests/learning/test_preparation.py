"""Tests for data splits, encoders, feature selection and resampling."""

import math
from fractions import Fraction

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from foldwright.learning import encoding, resampling, selection, splits
from foldwright.learning.stages import TableEncoder
from foldwright.learning.text import stopword_list
from tests.support import (
    assert_same_rows,
    collect_pandas,
    get_executed_plan,
    collect_rows,
)


def test_holdout_depends_on_seed_but_not_row_order(spark, any_size):
    def assign_splits(df, seed=1):
        return sorted(
            collect_rows(
                splits.holdout(
                    df,
                    ["id"],
                    F.when(F.col("id") < 90, F.col("id") % 3),
                    folds=4,
                    seed=seed,
                )
            )
        )

    assignments = assign_splits(spark.range(100))
    assert (
        assignments
        == assign_splits(spark.range(99, -1, -1, 5))
        != assign_splits(spark.range(100), seed=2)
    )
    assert sum(split == "holdout" for _, split, _ in assignments) == 18
    assert {row[1:] for row in assignments[90:]} == {("score", None)}


def test_quantile_folds_merge_duplicate_bin_edges(table):
    targets = [1.0] * 7 + [2.0, 3.0, 4.0, 5.0, None, math.nan]
    result = collect_pandas(
        splits.assign_quantile_folds(
            table("id int, y double", enumerate(targets)), ["id"], "y", k=2
        )
    ).sort_values("id")
    assert result.target_bin.fillna(-1).tolist() == [0] * 7 + [1, 1, 2, 2, -1, -1]
    assert result.groupby(["target_bin", "fold"]).size().tolist() == [4, 3, 1, 1, 1, 1]


def test_time_cutoffs_count_rows_not_distinct_times(table):
    df = table("t int", zip([1, 1, 1, 1, 1, 1, 2, 3, 3, 4], strict=True))
    assert df.select(
        splits.compute_time_cutoffs(df, "t", [(1, 2), (3, 5), (4, 5)])
    ).first() == (1, 2, 3)


def test_curriculum_assigns_remainder_to_last_stage(spark):
    stages = (
        collect_pandas(
            splits.assign_curriculum_stages(
                spark.range(10), ["id"], {"reverse": -F.col("id")}
            )
        )
        .sort_values("id")
        .stage
    )
    assert stages.tolist() == [3, 3, 3, 3, 2, 2, 2, 1, 1, 1]


def test_label_and_one_hot_encoding_handle_unseen_categories(table):
    codes = encoding.fit_label_codes(table("c string", zip("bBa", strict=True)), ["c"])
    df = table("c string", [("B",), ("b",), ("z",), (None,)])
    assert_same_rows(
        encoding.label_encode(df, codes, ["c"]),
        [("B", 0), ("b", 2), ("z", -1), (None, -1)],
    )
    one_hot_df = encoding.one_hot_encode(df, codes)
    assert one_hot_df.columns == ["c", "c=a", "c=b"]
    assert_same_rows(one_hot_df, [("B", 0, 0), ("b", 0, 1), ("z", 0, 0), (None, 0, 0)])


@pytest.mark.parametrize(
    "fit", [encoding.fit_standard_scale, encoding.fit_robust_scale]
)
def test_scaling_handles_constant_and_all_missing_columns(table, fit):
    statistics = fit(
        table("flat double, empty double", [(2.0, None), (2.0, math.nan)]),
        ["flat", "empty"],
    )
    assert collect_rows(
        encoding.scale(
            table("flat double, empty double", [(5.0, 5.0)]),
            statistics,
            ["flat", "empty"],
        )
    ) == [(3, None)]


@pytest.mark.parametrize(("clamp", "beyond"), [(True, 3), (False, 50)])
def test_table_encoder_imputes_missing_values_and_clamps_only_when_enabled(
    table, clamp, beyond
):
    schema = "x double, flat int, c string"
    train_df = table(schema, [(x, 1, "a") for x in (0.0, 1.0, 2.0, 3.0, 8.0)])
    encoder = TableEncoder(["x", "flat"], ["c"], scaling="robust", clamp=clamp).fit(
        train_df
    )
    encoded_rows = encoder.transform(
        table(schema, [(math.nan, None, "new"), (102.0, 5, "a")])
    ).collect()
    assert encoder.feature_names == ["x", "c"]
    assert [list(row.features) for row in encoded_rows] == [[0, 0, 1], [beyond, 1, 0]]
    assert [list(row.tree_features) for row in encoded_rows] == [[0, -0.5], [beyond, 0]]


def test_table_encoder_orders_levels_by_target_and_enforces_max_levels(table):
    df = table(
        "c string, y double", [("high", 9.0), ("low", 1.0), ("", 6.0), ("low", 2.0)]
    )
    assert TableEncoder([], ["c"], target="y").fit(df).state["levels"] == {
        "c": ["low", None, "", "high"]
    }
    with pytest.raises(ValueError, match="more than 2 levels"):
        TableEncoder([], ["c"], max_levels=2).fit(df)


def test_hash_holdout_preserves_split_proportions_per_stratum(spark):
    label = F.when(F.col("id") % 10 > 0, F.col("id") % 50 == 1)
    df = spark.range(50_000).withColumn("label", label)
    split_pdf = collect_pandas(
        splits.hash_holdout(df, ["id"], "label", folds=3)
    ).sort_values("id", ignore_index=True)
    assert (
        len(split_pdf) == 50_000
        and (split_pdf.label.isna() == (split_pdf.split == "score")).all()
    )
    for _, stratum in split_pdf.groupby("label"):
        assert (stratum.split == "holdout").mean() == pytest.approx(0.2, abs=0.003)
        assert stratum.fold.value_counts(normalize=True).tolist() == pytest.approx(
            [1 / 3] * 3, abs=0.005
        )
    repartitioned_pdf = collect_pandas(
        splits.hash_holdout(df.repartition(7), ["id"], "label", folds=3)
    )
    assert repartitioned_pdf.sort_values("id", ignore_index=True).equals(split_pdf)


def test_stopword_list_supports_additions_and_exclusions(spark):
    stopwords = stopword_list("portuguese", extra=["produto"], keep=["não"])
    assert {"que", "produto"} < set(stopwords) and "não" not in stopwords


def test_variance_selection_and_power_features(table):
    df = table("v array<double>", [([0.0, -4.0, 1.0],), ([0.1, 9.0],)])
    assert collect_rows(selection.select_by_variance(df, "v", 3, k=2)) == [
        ([-4, 1],),
        ([9, None],),
    ]
    assert collect_rows(selection.add_power_features(df, "v", [1, 2]).drop("v")) == [
        (16, 2, 1, 1),
        (81, 3, 0, 0),
    ]


@pytest.mark.parametrize(
    ("labels", "wanted"),
    [([0, 0, 1, 1, 1, 1, 1], 3), ([0, 1, 1, 1], 0), ([1, 1], 0), ([], 0)],
)
def test_smote_with_very_few_rows(table, labels, wanted):
    df = table(
        "id int, y int, x double, note string",
        [
            (index, label, float(index), f"n{index}")
            for index, label in enumerate(labels)
        ],
    )
    synthetic_rows = resampling.smote(df, "id", "y", ["x"], Fraction(1)).collect()
    assert len(synthetic_rows) == wanted and all(
        0 <= row.x <= 1 and row.note == f"n{row.base_id}" for row in synthetic_rows
    )


def test_smote_is_independent_of_row_order(spark, as_if_huge):
    def run_smote(df):
        df = df.withColumns(
            {
                "y": (F.col("id") % 4 > 0).cast("int"),
                "a": F.col("id") % 13 / 1,
                "b": F.col("id") % 11 / 1,
            }
        )
        return sorted(collect_rows(resampling.smote(df, "id", "y", ["a", "b"])))

    assert run_smote(spark.range(800)) == run_smote(spark.range(799, -1, -1, 3))


@pytest.mark.parametrize("clamp", [False, True])
def test_arrow_scaling_of_wide_tables_matches_narrow_tables(spark, table, clamp):
    def expand_features(df):
        return df.selectExpr(
            "id",
            *(
                f"pow(x, {1 + i % 4}) + {i} AS {name}"
                for i, name in enumerate(feature_cols)
            ),
        )

    def encode(cols):
        encoder = TableEncoder(cols, scaling="deskewed", fill="mean", clamp=clamp).fit(
            train_df
        )
        assert {rule["log"] for rule in encoder.state["numbers"].values()} == {
            False,
            True,
        }
        return encoder.transform(test_df).select(
            "id", vector_to_array("tree_features").alias("scaled")
        )

    feature_cols = [f"x{index}" for index in range(24)]
    train_df = expand_features(spark.range(50).selectExpr("id", "double(id) AS x"))
    test_df = expand_features(
        table(
            "id int, x double",
            enumerate([None, math.nan, math.inf, -math.inf, -3.0, 0.0, 7.5, 1e70]),
        )
    )
    wide_df = encode(feature_cols)
    assert "ArrowEvalPython" in get_executed_plan(
        wide_df
    ) and "zip_with" not in get_executed_plan(wide_df)
    first_half, second_half = (
        dict(collect_rows(encode(cols)))
        for cols in (feature_cols[:12], feature_cols[12:])
    )
    assert_same_rows(
        wide_df,
        [(key, first_half[key] + second_half[key]) for key in first_half],
        tolerance=1e-12,
    )
