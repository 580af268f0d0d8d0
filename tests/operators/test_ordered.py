"""Row numbers, windows, cumulative aggregates and quantiles must not depend on how groups are split into blocks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldwright.operators import ordering
from foldwright.operators.quantiles import weighted_quantiles, quantiles
from foldwright.operators.sequences import build_sequences
from tests.support import assert_same_rows, collect_pandas, collect_rows


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with a hot key, a null key and many small groups, with missing values in ``v``."""
    rng = np.random.default_rng(3)
    keys = (
        ["hot"] * 150
        + [None] * 30
        + [f"k{index % 17}" for index in range(60)]
        + ["single"]
    )
    values = rng.uniform(0.5, 1.5, (2, len(keys)))
    return pd.DataFrame(
        {
            "k": keys,
            "t": range(len(keys)),
            "p": values[0],
            "v": np.where(values[1] > 1.1, values[1], np.nan),
        }
    )


@pytest.fixture
def series(table, skewed, any_size):
    shuffled = skewed.sample(frac=1, random_state=1).astype(object)
    return build_sequences(
        table(
            "k string, t int, p double, v double",
            shuffled.where(shuffled.notna(), None).to_numpy(),
        ),
        ["k"],
        ["t"],
    )


def assert_columns_close(result, **expected):
    actual = collect_pandas(result).sort_values("t")
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name].astype(float), values, rtol=1e-9, atol=1e-12, err_msg=name
        )


def test_cumulative_aggregates_match_pandas(series, skewed):
    groups = skewed.groupby("k", dropna=False)
    series = (
        series.running("product", {"product": "p"})
        .running("min", {"lowest": "v"})
        .settled()
    )
    series = (
        series.running("sum", {"total": "v"})
        .settled()
        .numbered("place", size="size")
        .ema("p", {"ema": 30})
    )
    assert_columns_close(
        series.rows,
        product=groups.p.cumprod(),
        lowest=groups.v.transform(lambda group: group.cummin().ffill()),
        total=groups.v.transform(lambda group: group.cumsum().ffill()),
        place=groups.cumcount() + 1,
        size=groups.p.transform("size"),
        ema=groups.p.transform(lambda group: group.ewm(span=30, adjust=False).mean()),
    )


def test_sort_and_number(spark, any_size):
    numbered_df = ordering.sort_and_number(
        spark.range(0, 500, numPartitions=3), [F.desc("id")], start=10
    )
    assert_same_rows(numbered_df, [(value, 509 - value) for value in range(500)])
    assert ordering.sort_and_number(spark.range(0), ["id"]).count() == 0


@pytest.mark.parametrize("k", [3, 1100])
def test_top_k_per_group(spark, k):
    top_k_df = ordering.top_k(
        spark.range(5000).withColumn("odd", F.col("id") % 2),
        ["id"],
        k,
        ["odd"],
        rank="place",
    )
    assert_same_rows(
        top_k_df, [(value, value % 2, value // 2 + 1) for value in range(2 * k)]
    )


def test_get_latest_records_preserves_nulls(table):
    df = table(
        "k int, v string, t int",
        [(1, "old", 1), (1, None, 2), (1, None, 2), (None, "x", 0)],
    )
    assert_same_rows(
        ordering.get_latest_records(df, ["k"], "t"), [(1, None, 2), (None, "x", 0)]
    )


def test_quantiles_are_exact(table, any_size):
    rng = np.random.default_rng(5)
    levels = {"low": 0.0, "a": 0.25, "b": 0.5, "c": 0.53, "high": 1.0}
    groups = {
        "wide": rng.lognormal(size=3001),
        "tied": rng.integers(3, size=900),
        None: [1, 2, 4, 10],
        "one": [7],
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("wide", np.nan), ("none", np.inf)]
    expected = [
        (key, *np.quantile(values, list(levels.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(
        quantiles(table("k string, v double", rows), "v", levels, ["k"]), expected
    )
    assert collect_rows(quantiles(table("v double", []), "v", {"median": 0.5})) == [
        (None,)
    ]


def test_weighted_quantiles_match_quantiles_of_repeated_values(table, any_size):
    levels = {"low": 0.0, "a": 0.25, "b": 0.5, "c": 0.53, "high": 1.0}
    groups = {
        "many": [(i**2 % 31, 1 + i % 5) for i in range(40)],
        None: [(1, 2), (4, 2)],
        "one": [(7, 9)],
    }
    rows = [
        (key, float(value), count)
        for key, value_counts in groups.items()
        for value, count in value_counts
    ]
    rows = table(
        "k string, v double, n long",
        [*rows, ("many", np.nan, 50), ("one", None, 50), ("none", np.inf, 1)],
    )
    repeated = {
        key: np.repeat(*zip(*value_counts, strict=True))
        for key, value_counts in groups.items()
    }
    expected = [
        (key, *np.quantile(values, list(levels.values())).tolist())
        for key, values in repeated.items()
    ]
    assert_same_rows(weighted_quantiles(rows, "v", "n", levels, ["k"]), expected)
