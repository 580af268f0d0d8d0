from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.llm import jobs, search
from foldwright.llm.search import BlockIndex, quantize, top_k_search
from tests.support import assert_matches_sql, assert_same_rows, get_sql_path

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list, docs: list, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, doc)), doc_id)
            for doc_id, doc in docs
            if doc_id != query_id
        )
        hits += [
            (query_id, rank + 1, doc_id, -score)
            for rank, (score, doc_id) in enumerate(scores[:k])
        ]
    return hits


def test_top_k_matches_brute_force_with_many_tiles_and_ties(table, monkeypatch):
    monkeypatch.setattr(search, "TILE_VALUES", 400)
    rng = np.random.default_rng(1)
    docs = [
        (i - 50, rng.integers(-2, 3, rng.integers(0, 5)).tolist()) for i in range(700)
    ]
    queries = docs[::6]
    result_df = top_k_search(
        table(VECTOR_SCHEMA, queries + queries[:3]), table(VECTOR_SCHEMA, docs), 5
    )
    assert_same_rows(result_df, brute_force_top_k(queries, docs, 5))


def test_skewed_id_is_spread_across_segments_and_keeps_duplicate_hits(
    table, monkeypatch
):
    monkeypatch.setattr(search, "TILE_VALUES", 400)
    rng = np.random.default_rng(3)
    docs = [
        (7 if i % 2 else i * 10**9, rng.integers(-50, 50, 3).tolist())
        for i in range(600)
    ]
    queries = docs[::60]
    docs = docs + [(7, [60, 60, 60])] * 300
    segment_sizes_df = (
        search._assign_segments(table(VECTOR_SCHEMA, docs).toDF("id", "vector"), 10, 5)
        .groupBy("segment")
        .count()
    )
    assert (
        max(size for _, size in segment_sizes_df.collect()) == 2 * search.DOCS_PER_BLOCK
    )
    result_df = top_k_search(
        table(VECTOR_SCHEMA, queries), table(VECTOR_SCHEMA, docs), 5
    )
    assert_same_rows(result_df, brute_force_top_k(queries, docs, 5))


def test_block_index_prunes_blocks_with_low_upper_bound(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-100, 100, (50, 32)), 64, axis=0) + rng.integers(
        -3, 4, (3200, 32)
    )
    index = BlockIndex(np.arange(3200), vectors)
    scored_blocks = []
    score_blocks = index.score_blocks
    monkeypatch.setattr(
        index,
        "score_blocks",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or score_blocks(blocks, *args),
    )
    _, ids, _ = index.best(vectors[[1000]], 5)
    assert (
        ids.tolist()
        == np.argsort(-(vectors @ vectors[1000]), kind="stable")[:5].tolist()
    )
    assert len(scored_blocks) <= 3


def test_top_k_skips_invalid_rows_and_keeps_large_scores_exact(table):
    large_value = 2**31
    valid_rows = [
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [large_value, 3]),
        (3, [large_value, 3]),
        (4, []),
    ]
    invalid_rows = [(None, [1, 1]), (5, None), (6, [1, None])]
    df = table(VECTOR_SCHEMA, valid_rows + invalid_rows).withColumn(
        "score", F.lit("clash")
    )
    assert_same_rows(
        top_k_search(df, df, 9),
        brute_force_top_k([*valid_rows[:3], valid_rows[4]], valid_rows, 9),
    )
    assert top_k_search(df.where("vec_id = 3"), df, 1, skip_own=False).collect() == [
        (3, 1, 3, large_value**2 + 9)
    ]
    assert (
        top_k_search(df, df.limit(0), 3).collect()
        == top_k_search(df.limit(0), df, 3).collect()
        == []
    )


def test_large_vectors_raise_only_when_a_returned_score_overflows(table):
    def make_quantized_df(*rows):
        return table("vec_id long, vector array<float>", rows).withColumn(
            "vector", quantize("vector", 256)
        )

    query_df = make_quantized_df((0, [1.0, 1.0, 1.0]))
    docs = [(1, [2e7]), (2, [0.5]), (3, [2.0**100, 1.0, -(2.0**100)]), (4, [-3e38])]
    expected = [(0, 1, 1, 20_000_000 * 256**2), (0, 2, 3, 256**2), (0, 3, 2, 128 * 256)]
    assert_same_rows(top_k_search(query_df, make_quantized_df(*docs), 3), expected)
    with pytest.raises(Exception, match="score of 4 for query 0 does not fit"):
        top_k_search(query_df, make_quantized_df(*docs), 4).collect()
    large_values_df = table(VECTOR_SCHEMA, [(1, [2**62, 1 - 2**62]), (2, [2, 0])])
    assert top_k_search(
        table(VECTOR_SCHEMA, [(0, [9, 9])]), large_values_df, 2
    ).collect() == [(0, 1, 2, 18), (0, 2, 1, 9)]


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(evaluate):
    vectors = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [2.0**127],
    ]
    actual = evaluate(lambda column: quantize(column, 256), "array<float>", vectors)
    assert actual == [[128, -1, 0], [], None, None, None, None, [2**135]]


def test_nearest_vectors_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.nearest_vectors(spark, data_dir),
        get_sql_path(jobs.nearest_vectors).read_text(),
        data_dir,
    )
