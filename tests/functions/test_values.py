"""Tests for numeric, binning, field and feature expressions against hand-computed values."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwright.functions import bins, features, fields, numeric, seeded, vectors
from foldwright.functions.columns import named
from tests.support import assert_same_rows, collect_rows

NAN = math.nan
INF = math.inf


def test_finite_positive_and_clip_handle_nulls_and_invalid_values(evaluate):
    assert evaluate(numeric.finite, "double", [1.5, NAN, INF, -INF, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(lambda col: numeric.finite(col, 0), "double", [NAN, None]) == [0, 0]
    assert evaluate(numeric.positive, "double", [2.0, 0.0, NAN, INF]) == [
        2,
        None,
        None,
        None,
    ]
    assert evaluate(
        lambda col: numeric.clip(col, 0.0, 1.0), "double", [-1.0, 0.5, 2.0, None]
    ) == [0, 0.5, 1, None]


def test_shares_clips_before_normalizing(table):
    df = table("a double, b double, c double", [(-0.2, 0.5, 1.5), (None, 0.0, -1.0)])
    assert_same_rows(
        df.select(numeric.shares(["a", "b", "c"])),
        [(0.0, 1 / 3, 2 / 3), (1 / 3, 1 / 3, 1 / 3)],
    )


def test_skewness_and_kurtosis_of_small_sample(table):
    agg_exprs = (
        numeric.skewness("v"),
        numeric.skewness("v", corrected=False),
        numeric.excess_kurtosis("v"),
    )
    assert collect_rows(
        table("v double", [(1.0,), (2.0,), (4.0,), (10.0,)]).agg(*agg_exprs)
    ) == [pytest.approx((1.469335, 0.848321, pd.Series([1, 2, 4, 10]).kurt()))]


def test_constant_column_has_zero_std_and_null_correlation_and_skewness(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.lit(0.1))
    agg_exprs = (
        numeric.sample_std("v"),
        numeric.population_std("v"),
        numeric.correlation("v", "id"),
        numeric.skewness("v"),
    )
    assert collect_rows(df.agg(*agg_exprs)) == [(0.0, 0.0, None, None)]


def test_cut_is_right_closed_and_bands_are_left_closed(evaluate):
    values = [0.0, 50.0, 51.0, 101.0, NAN]
    assert evaluate(lambda col: bins.cut(col, [0, 50, 100]), "double", values) == [
        None,
        0,
        1,
        None,
        None,
    ]
    assert evaluate(
        lambda col: bins.bands(col, [50, 100], "abc"), "double", values
    ) == ["a", "b", "b", "c", None]
    assert evaluate(
        lambda col: bins.threshold_bin_indicators(col, [50], ["low", "high"])["high"],
        "double",
        values,
    ) == [0, 1, 1, 1, 0]
    assert evaluate(
        lambda col: bins.map_values(col, {"A": 1}), "string", ["A", "a", None]
    ) == [1, None, None]


@pytest.mark.parametrize(
    ("closed", "expected"),
    [("left", [1, 4, 4, 10, None]), ("right", [1, 3, 4, 10, None])],
)
def test_equal_width_bin_tolerates_rounding_error_at_edges(evaluate, closed, expected):
    def assign_bin(col):
        return bins.equal_width_bin(col, F.lit(0.0), F.lit(1.0), 10, closed)

    assert evaluate(assign_bin, "double", [0.0, 0.3, 0.31, 1.0, None]) == expected


def test_field_parsing(evaluate):
    raw_numbers = ["s-1.5", "2", "s1,5", "1e3", "snan", "3\n", None]
    assert evaluate(
        lambda col: fields.parse_decimal(col, "s"), "string", raw_numbers
    ) == [-1.5, 2, *[None] * 5]
    assert evaluate(
        fields.height_in_inches, "string", ["6-1", "6-1-0", "188", "-1"]
    ) == [73, None, None, None]
    assert evaluate(
        lambda col: fields.part(col, "_", 2, "int"), "string", ["012_3", "012", "1_x"]
    ) == [3, None, None]
    assert evaluate(fields.file_stem, "string", ["a.b/c.d.png", "plain"]) == [
        "c.d",
        "plain",
    ]
    assert evaluate(fields.leading, "string", ["C3", ""]) == ["C", None]


def test_field_formatting(evaluate):
    assert evaluate(lambda col: fields.zero_pad(col, 3), "int", [7, 1234, None]) == [
        "007",
        "1234",
        None,
    ]
    assert evaluate(
        lambda col: fields.format_decimal(col, 2, "s"), "double", [1234.5, NAN]
    ) == ["s1234.50", None]
    assert evaluate(
        lambda col: fields.truncate_text(col, 3), "string", ["abc", "abcd"]
    ) == ["abc", "abc..."]
    assert evaluate(
        lambda name: fields.fill_template(f"Solve {{{name}}}."), "int", [5]
    ) == ["Solve 5."]


def test_feature_expressions_support_special_characters_in_column_names(table):
    df = table("`B%` double, `x.y` int, gap double", [(3.0, 2_000_000_000, None)])
    feature_exprs = {
        **features.ratio_features({"ratio": ("B%", F.lit(-1))}, offset=1),
        **features.interaction_features({"product": ["x.y", "x.y"]}, scale=0.5),
        **features.linear_scores({"strict": {"B%": 2, "gap": 1}}),
        **features.linear_scores({"lenient": {"B%": 2, "gap": 1}}, missing=0),
        **features.power_features(["B%"], ["cube", "log1p"]),
        **features.row_shares(["B%", "gap"]),
        "met": features.count_rules_met([F.col("gap") > 0, F.lit(True)]),
    }
    assert_same_rows(
        df.select(named(feature_exprs)),
        [(None, 2e18, None, 6.0, 27.0, math.log(4), 1.0, None, 1)],
    )


def test_polynomial_feature_names(spark):
    assert list(features.polynomial_features(["a", "b"], 3)) == [
        "a_sq",
        "a_x_b",
        "b_sq",
        "a_cube",
        "a_sq_x_b",
        "a_x_b_sq",
        "b_cube",
    ]
    assert list(
        features.polynomial_features(["a", "b", "c"], 3, interaction_only=True)
    ) == ["a_x_b", "a_x_c", "b_x_c", "a_x_b_x_c"]


def test_to_dense_array_truncates_and_zero_fills(evaluate):
    arrays = [[1.0, NAN, None, 4.0], [5.0], None]
    assert evaluate(
        lambda col: vectors.to_dense_array(col, 3), "array<double>", arrays
    ) == [[1, 0, 0], [5, 0, 0], [0, 0, 0]]


def test_seeded_draws_are_uniform_and_independent_across_salts(spark):
    draw_a = seeded.uniform(1, "a", "id")
    draw_b = seeded.uniform(1, "b", "id")
    ((mean, correlation, min_value, max_value),) = (
        spark.range(20_000)
        .agg(F.avg(draw_a), F.corr(draw_a, draw_b), F.min(draw_a), F.max(draw_a))
        .collect()
    )
    assert (
        abs(mean - 0.5) < 0.01
        and abs(correlation) < 0.03
        and 0 <= min_value < max_value < 1
    )
