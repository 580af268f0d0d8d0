from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from foldwright.llm import jobs
from foldwright.llm.frames import word_count
from foldwright.llm.mixing import (
    mix_sources,
    resample_documents,
    apportion_sainte_lague,
    compute_shard_quotas,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, split_words
from tests.support import assert_same_rows, get_executed_plan, read_rows, collect_rows

SIZE_SCHEMA = "doc_id long, source string, size long"


def reference_apportionment(votes: list[int], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats if any(votes) else 0):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    return seats


def reference_mixing_targets(sizes: dict, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped: dict = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(rows: list[dict]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_mixing_targets(sizes, 1.5)
    for row in rows:
        assert (
            0 <= row["taken"] <= 2 * row["size"]
            and row["source_size"] == sizes[row["source"]]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert sampled_sizes == pytest.approx(targets, rel=0.003, abs=1)


def test_apportionment_matches_sequential_reference(table):
    rng, rows, expected = random.Random(1), [], []
    for election in range(300):
        votes = [
            rng.choice([0, 1, 1, 3, 9, 15, 10**6, rng.randint(1, 999)])
            for _ in range(rng.randint(1, 12))
        ]
        total_seats = rng.choice([0, 1, 2, 5, 17, 400])
        rows += [
            (election, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected += [
            (election, party, seats)
            for party, seats in enumerate(reference_apportionment(votes, total_seats))
        ]
    parties = table("election int, party int, votes long, house long", rows)
    result = apportion_sainte_lague(
        parties, "votes", "house", ["election"], [F.asc("party")]
    )
    assert_same_rows(result.select("election", "party", "seats"), expected)


def test_skewed_corpus_meets_targets_regardless_of_partitioning(table, any_size):
    rng = random.Random(2)
    sources = ["hot"] * 12 + ["B", "a", "é", "\U0001f600", "\uffff", "", None, None]
    docs = table(
        SIZE_SCHEMA,
        [
            (key, rng.choice(sources), int(rng.lognormvariate(5, 1.5)))
            for key in range(4000)
        ],
    )
    mixed = mix_sources(docs, (3, 1, 2), "size", budget=1.5)
    rows = mixed.toArrow().to_pylist()
    assert len(rows) == 4000
    assert_meets_targets(rows)
    assert sum(row["taken"] % max(row["size"], 1) > 0 for row in rows) < 80
    assert_same_rows(
        mix_sources(docs.repartition(7), (3, 1, 2), "size", budget=1.5),
        collect_rows(mixed),
    )


def test_tiny_source_meets_target_without_changing_block_size(table):
    rows = [
        (0, "tiny", 300),
        *((key, "abc"[key % 3], 10**7 + key) for key in range(1, 301)),
    ]
    shards = table("shard long, source string, shard_size long", rows)
    assert {
        row.block
        for row in compute_shard_quotas(shards, (3, 1, 2), 1.5, 2, 1024).collect()
    } == {1024}
    weights = {"tiny": 1e-7, "a": 1, "b": 1, "c": 1}
    totals = (
        mix_sources(table(SIZE_SCHEMA, rows), weights, "size")
        .groupBy("source", "target")
        .agg(F.sum("taken"))
        .collect()
    )
    assert [sampled - round(target) for _, target, sampled in totals] == [
        0
    ] * 4 and min(row[2] for row in totals) == 100


def test_named_weights_and_seed_control_sampling(table):
    docs = table(SIZE_SCHEMA, [(key, "abc"[key % 3], 10) for key in range(900)])
    first, second = (
        resample_documents(
            mix_sources(docs, {"a": 3, "b": 1}, "size", 2 / 3, seed=seed)
        )
        for seed in (1, 2)
    )
    assert Counter(row.source for row in first.collect()) == pytest.approx(
        {"a": 450, "b": 150}, abs=6
    )
    assert {row.doc_id for row in first.collect()} != {
        row.doc_id for row in second.collect()
    }


def test_preserves_edge_case_rows_and_extra_columns(table):
    rows = [
        (key, "s", text)
        for key, text in enumerate([*EDGE_CASE_TEXTS, "word " * 300_000])
    ]
    rows += [(3, "s", "one"), (None, None, "no key at all"), (50, "blank", " ")]
    docs = table("doc_id long, source string, text string", rows)
    docs = docs.withColumns({name: F.lit("mine") for name in ("row", "shard", "Taken")})
    mixed = (
        mix_sources(docs, (3, 1, 2), word_count("text"), budget=1.5)
        .toArrow()
        .to_pylist()
    )
    assert sorted(row["size"] for row in mixed) == sorted(
        len(split_words(text)) for _, _, text in rows
    )
    assert {(row["row"], row["shard"]) for row in mixed} == {("mine", "mine")}
    assert_meets_targets(mixed)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, None, None), (3, "a", -4)]])
def test_corpus_without_tokens_samples_nothing(table, rows):
    mixed = mix_sources(table(SIZE_SCHEMA, rows), (1,), "size")
    assert_same_rows(mixed, [(key, source, 0, 0, 0.0, 0) for key, source, _ in rows])


def test_job_meets_targets_without_python_udfs_or_rdds(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)),
        "rdd",
        property(lambda _: pytest.fail("the mix must not use an RDD")),
    )
    mixed = jobs.source_mix(spark, data_dir)
    rows_by_id = collect_by_key(mixed)
    docs = read_rows(data_dir, "documents")
    assert [rows_by_id[doc["doc_id"]]["size"] for doc in docs] == [
        len(split_words(doc["text"])) for doc in docs
    ]
    assert_meets_targets([doc | rows_by_id[doc["doc_id"]] for doc in docs])
    assert not any(
        node in get_executed_plan(mixed)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
