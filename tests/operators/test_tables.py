"""Tests for joins, projections, cleaning, reshaping, summaries and output validation on handwritten test data."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from foldwright.operators import (
    cleaning,
    joins,
    profiling,
    projection,
    reshape,
    summaries,
    validation,
)
from foldwright.runtime import checkpoint
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_join_matches_plain_join(table, any_size, how, match_nulls):
    fact_df = table(
        "id int, k string", enumerate(["hot"] * 70 + [None] * 50 + ["cold", "unknown"])
    )
    dim_df = table(
        "k string, v array<string>",
        [("hot", ["a"]), ("hot", ["b"]), (None, None), ("cold", []), ("unused", [])],
    )
    expected_df = fact_df.join(
        dim_df.toDF("key", "v"),
        (
            F.col("k").eqNullSafe(F.col("key"))
            if match_nulls
            else F.col("k") == F.col("key")
        ),
        how,
    )
    assert sorted(
        map(
            repr,
            collect_rows(joins.lookup_join(fact_df, dim_df, ["k"], how, match_nulls)),
        )
    ) == sorted(map(repr, collect_rows(expected_df.drop("key"))))


def test_large_dimension_is_not_broadcast_and_hot_key_is_split(spark, as_if_huge):
    joined_df = joins.lookup_join(
        spark.range(2000).withColumn("k", F.col("id") % 1),
        spark.range(5).toDF("k").withColumn("v", -F.col("k")),
        ["k"],
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("v"))
            .collect()
        )
        < 1000
    )


def test_child_tables_are_aggregated_before_join(table):
    items_df = table("o int, price int", [(1, 5), (1, 6)])
    payments_df = table("o int, paid int", [(1, 10), (1, 20)])
    child_specs = (items_df, "o", {"price": F.sum("price")}), (
        payments_df,
        "o",
        {"paid": F.sum("paid")},
    )
    assert_same_rows(
        joins.with_child_aggregates(table("id int", [(1,), (2,)]), "id", *child_specs),
        [(1, 11, 30), (2, None, None)],
    )


def test_enrich_renames_conflicting_columns(table):
    assert joins.enrich(
        table("k int, v int", []), table("k int, v int", []), ["k"]
    ).columns == ["k", "v", "v_right"]


def test_lookup_pair_concatenates_vectors_across_tables(table):
    schema = "name string, vector array<double>"
    lookup_tables = [
        (table(schema, [("x", [1.0]), ("y", None)]), 2),
        (table(schema, [("x", [3.0, 4.0])]), 1),
    ]
    pairs_df = joins.lookup_pair(
        table("a string, b string", [("x", "y")]), lookup_tables, "a", "b"
    )
    assert collect_rows(pairs_df) == [("x", "y", True, [1, 0, 3], False, [0, 0, 0])]


def test_selection_filtering_and_schema_coercion(table):
    raw_df = table(
        "id int, `p.1` string, p2 double, due_date string",
        [(1, "2.5", math.nan, "2024-01-02"), (2, "x", 1.0, "soon")],
    )
    assert projection.select_features(
        raw_df, ["id"], types=StringType, prefixes=["p"]
    ).columns == ["id", "p.1"]
    assert projection.feature_names(raw_df, exclude=["id"]) == ["p2"]
    assert [
        row.id for row in projection.drop_missing(raw_df, ["p2", "p.1"]).collect()
    ] == [2]
    assert (
        projection.filter_rows(
            raw_df, among={"p.1": ["x"]}, within={"id": (1, 2)}, non_blank=["due_date"]
        ).count()
        == 1
    )
    assert_same_rows(
        projection.conform_to_schema(raw_df, "extra double, key bigint", {"id": "key"}),
        [(0.0, 1), (0.0, 2)],
    )
    assert_same_rows(
        projection.coerce_types(raw_df, {"p.1": 9}).drop("p2"),
        [(1, 2.5, datetime(2024, 1, 2)), (2, 9.0, None)],
    )


def test_imputation_is_fitted_on_training_rows_only(table):
    df = table(
        "train boolean, g string, v double",
        [
            (True, "b", 1.0),
            (True, "a", 5.0),
            (False, "b", math.inf),
            (False, None, None),
            (False, "b", 99.0),
        ],
    )
    train_df = df.where("train")
    assert_same_rows(
        cleaning.impute(df, ["g", "v"], train_df).where("NOT train").drop("train"),
        [("b", 3.0), ("a", 3.0), ("b", 99.0)],
    )
    imputed_df = cleaning.impute_by_group(df, "v", ["g"], train_df)
    assert_same_rows(
        imputed_df.where("NOT train").drop("train"),
        [("b", 1.0), (None, 3.0), ("b", 99.0)],
    )


def test_drops_constant_and_sparse_columns(table):
    df = table(
        "good int, flat double, sparse double",
        [(1, 0.1, 1.0), (2, 0.1, 2.0), (3, 0.1, None), (4, 0.1, math.nan)],
    )
    assert cleaning.drop_uninformative_columns(df, df.columns).columns == ["good"]


def test_dedupe_and_duplicate_count(table):
    df = table(
        "k string, rank int, v int",
        [("a", 2, 1), ("a", 1, None), (None, 3, 3), (None, 3, 3)],
    )
    assert_same_rows(
        cleaning.dedupe(df, ["k"], ["rank"], "n"), [("a", 1, None, 2), (None, 3, 3, 2)]
    )
    assert (
        profiling.count_duplicates(df).first()[0],
        profiling.count_duplicates(df, ["k"]).first()[0],
    ) == (1, 2)


def test_sample_is_uniform_and_ignores_row_order(spark):
    samples = [
        cleaning.sample_rows(df, 2000, ["id"])
        for df in (spark.range(20_000), spark.range(19_999, -1, -1, 7))
    ]
    first_ids, second_ids = ({row.id for row in sample.collect()} for sample in samples)
    assert first_ids == second_ids and len(first_ids) == 2000
    assert all(
        abs(sum(value // 2000 == decile for value in first_ids) - 200) < 50
        for decile in range(10)
    )


def test_wide_to_long_round_trip(table):
    wide_df = table("id int, a double, b double", [(1, 1.0, None), (2, 3.0, 4.0)])
    assert_same_rows(
        reshape.to_wide(
            reshape.to_long(wide_df, ["id"], ["a", "b"]),
            ["id"],
            "feature",
            ["a", "b"],
            "value",
        ),
        collect_rows(wide_df),
    )


def test_key_diff_and_upsert(table):
    target_df = table("k int, v int, note string", [(1, 1, "x"), (2, 2, "y")])
    updates_df = table("k int, v int", [(2, None), (3, 3)])
    assert_same_rows(
        reshape.key_diff(target_df, updates_df, ["k"]), [(1, "left"), (3, "right")]
    )
    upserted_df = reshape.upsert(target_df, updates_df, ["k"])
    assert_same_rows(
        upserted_df,
        [(1, 1, "x", "kept"), (2, None, "y", "updated"), (3, 3, None, "inserted")],
    )
    rerun_df = reshape.upsert(upserted_df.drop("change_kind"), updates_df, ["k"])
    assert_same_rows(
        rerun_df.drop("change_kind"), collect_rows(upserted_df.drop("change_kind"))
    )


def test_group_any_and_coverage_gain(table):
    df = table(
        "k int, v double, w double", [(1, 1.0, None), (1, None, None), (2, None, 1.0)]
    )
    assert_same_rows(
        summaries.group_any(df, ["k"], F.col("v") > 0, with_share=True),
        [(1, 1, True, 0.5), (2, 0, False, 0.5)],
    )
    gain_df = profiling.coverage_gain(df.where("k = 1"), df.union(df), ["v", "w"])
    assert_same_rows(gain_df, [("v", 1, 2, 100.0), ("w", 0, 2, 0.0)])


def test_profiling_handles_empty_and_constant_columns(table):
    df = table("flat double, empty double", [(2.0, None), (2.0, math.nan)])
    assert_same_rows(
        profiling.histogram(df, ["flat", "empty"]), [("flat", 1, 2.0, 2.0, 2)]
    )
    expected = [
        ("flat", 2, 0, 0, 2.0, 0.0, *[2.0] * 5, None, None),
        ("empty", 0, 1, 1, *[None] * 9),
    ]
    assert_same_rows(profiling.describe(df, ["flat", "empty"]), expected)
    assert_same_rows(profiling.density(df, ["flat"], [2.0]), [(0, 2.0, None)])
    assert_same_rows(
        profiling.null_profile(df.limit(0)),
        [(name, "double", 0, 0, None) for name in df.columns],
    )


def test_output_validation_reports_violations(table):
    output_df = table(
        "id int, v double", [(1, 0.5), (1, 0.5), (1, 0.5), (2, 7.0), (4, math.nan)]
    )
    violations_df = validation.find_output_violations(
        output_df, table("id int", [(1,), (2,), (3,)]), ["id"], "v", (0, 1)
    )
    assert_same_rows(
        violations_df,
        [
            (1, "duplicate", 2),
            (2, "out_of_range", 1),
            (3, "missing", 1),
            (4, "extra", 1),
            (4, "not_finite", 1),
        ],
    )
    with pytest.raises(validation.OutputValidationError, match="duplicate"):
        validation.assert_no_violations(violations_df)
    with pytest.raises(validation.OutputValidationError, match="broken: sums to one$"):
        validation.validate_rows(
            output_df,
            {"has id": F.col("id") > 0, "sums to one": validation.sums_to(["v", "v"])},
        )


def test_identical_hot_key_rows_are_spread_across_partitions(spark, table, as_if_huge):
    fact_df = spark.range(0, 100_000, numPartitions=32).select(F.lit(1).alias("key"))
    joined_df = joins.lookup_join(
        checkpoint(fact_df), table("key int, value string", [(1, "one")]), ["key"]
    )
    partition_sizes = [
        size
        for _, size in joined_df.where("value = 'one'")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) <= 50_000


@pytest.mark.parametrize(
    ("max_bytes", "n_stored"), [(100, 0), (joins.BROADCAST_BYTES + 1, 1), (None, 1)]
)
def test_lookup_join_skips_checkpoint_when_max_bytes_is_small(
    spark, monkeypatch, max_bytes, n_stored
):
    checkpointed = []
    monkeypatch.setattr(
        joins, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    fact_df = spark.range(4).withColumn("k", F.col("id") % 2)
    joined_df = joins.lookup_join(
        fact_df,
        fact_df.groupBy("k").agg(F.sum("id").alias("total")),
        ["k"],
        max_bytes=max_bytes,
    )
    assert_same_rows(joined_df, [(0, 0, 2), (1, 1, 4), (2, 0, 2), (3, 1, 4)])
    assert len(checkpointed) == n_stored
