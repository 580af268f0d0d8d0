from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from foldwright.llm import components, jaccard, jobs, shingles
from foldwright.llm.components import connected_components
from foldwright.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_random_text,
    shingle_set,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_sql_path,
)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = make_random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def make_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate chains of edited texts with similarities above and below any threshold, many sharing one passage."""
    rng = random.Random(seed)
    passage = make_random_text(rng, 40)
    texts = [make_random_text(rng, rng.randint(1, 120)) for _ in range(25)]
    texts += [
        f"{make_random_text(rng, rng.randint(0, 12))} {passage} {make_random_text(rng, rng.randint(0, 4))}"
        for _ in range(60)
    ]
    texts += [make_random_text(rng, rng.randint(3, 30), "a") for _ in range(30)]
    for _ in range(300):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        "ONE",
        "one two",
        "two one",
        "É a",
        "é a",
    ]
    return dict(zip(rng.sample(range(-500, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, "0.85"), (5, "0.8"), (2, "0.5"), (1, "1")]
)
def test_components_match_brute_force(table, monkeypatch, width, threshold):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "COMPONENTS_PER_SALT", 3)
    texts = make_near_duplicates(width)
    result = jaccard_components(
        table("doc_id long, text string", texts.items()), width, float(threshold)
    )
    assert_same_rows(result, brute_force_components(texts, width, Fraction(threshold)))


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.5")])
def test_links_and_link_counts_match_brute_force(table, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "MEMBERS_PER_PART", 3)
    monkeypatch.setattr(jaccard, "COMPONENTS_PER_SALT", 3)
    texts = make_near_duplicates(width) | {
        6000 + gap: "one group" + " " * gap + "of many texts" for gap in range(1, 40)
    }
    sets = {key: shingle_set(text, width) for key, text in texts.items()}
    min_id_by_text = {texts[key] or "": key for key in sorted(texts, reverse=True)}
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    links = [
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if overlap and overlap >= Fraction(threshold) * union
    ]
    n_links = Counter(key for link in links for key in link[:2])
    representatives = set(min_id_by_text.values())

    result = jaccard_join(
        table("doc_id long, text string", texts.items()), width, float(threshold)
    )
    assert_same_rows(
        result.links,
        [
            (*link, link[2] / link[3])
            for link in links
            if representatives >= set(link[:2])
        ],
    )
    expected_counts = [
        (key, len(sets[key]), min_id_by_text[text or ""], n_links[key])
        for key, text in texts.items()
    ]
    assert_same_rows(result.link_counts(), expected_counts)


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{i}" for i in range(100)]
    texts = [words[:20], words[:17], words[40:60], words[40:56]]
    result = jaccard_components(
        documents(map(" ".join, texts)), width=1, threshold=0.85
    )
    assert_same_rows(result, [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)])


def test_large_duplicate_cluster_needs_few_comparisons(documents, monkeypatch):
    rng = random.Random(1)
    original = make_random_text(rng, 300)
    texts = [original] * 500 + [
        apply_random_edits(rng, original, 2) for _ in range(1500)
    ]
    pair_counts = []
    original_verify = jaccard._GroupedPrefixJoin._verified

    def spy_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._GroupedPrefixJoin, "_verified", spy_verify)
    assert jaccard_components(documents(texts)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_null_and_duplicate_keys_long_texts_and_column_conflicts(table):
    rng = random.Random(2)
    long_text = make_random_text(rng, 400_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "a b"),
        (3, "c d"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    rows += [
        *[(2, "A B")] * (jaccard.MAX_REPEATS + 1),
        (7, long_text),
        (6, apply_random_edits(rng, long_text, 50)),
    ]
    docs = table("doc_id long, text string", rows).withColumns(
        {name: F.lit("x") for name in ("id", "row", "tie")}
    )
    result = jaccard_components(docs).collect()
    assert_same_rows(
        [row for row in result if row[0] < 6],
        [(1, 1, 1), (2, 1, 1), (3, 2, 3), (4, 0, 4), (5, 0, 5)],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.drop("text"), [(key, "x", "x", "x") for key in (1, 3, 4, 5, 6)]
    )


def test_empty_input_has_no_components_or_links(documents):
    assert drop_near_duplicates(documents([])).collect() == []
    result = jaccard_join(documents([]))
    assert result.links.collect() == result.link_counts().collect() == []


def test_connected_components_handles_chains_stars_and_pairs(
    table, monkeypatch, any_size
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(150, 199))]
    edges += [(node + 1, node) for node in range(200, 240, 2)]
    expected = [(node, 0) for node in chain] + [(node, 150) for node in range(150, 200)]
    expected += [(node, node - node % 2) for node in range(200, 240)]
    assert_same_rows(connected_components(table("a long, b long", edges)), expected)


def test_connected_components_converges_quickly_on_ascending_chains_and_large_star(
    table, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    tasks_per_pass = []
    original_roots = components._roots

    def spy_roots(edges, n_tasks):
        tasks_per_pass.append(n_tasks)
        return original_roots(edges, n_tasks)

    monkeypatch.setattr(components, "_roots", spy_roots)
    edges = [(node, node + 50) for node in range(1950)] + [
        (9000, leaf) for leaf in range(5000, 6000)
    ]
    expected = [(node, node % 50) for node in range(2000)] + [
        (node, 5000) for node in [*range(5000, 6000), 9000]
    ]
    assert_same_rows(connected_components(table("a long, b long", edges)), expected)
    assert tasks_per_pass[0] == 20 and len(tasks_per_pass) <= 6


def test_connected_components_handles_self_loops_duplicates_nulls_and_extreme_ids(
    table,
):
    min_id, max_id = -(2**63), 2**63 - 1
    edges = [
        (1, 1),
        (2, 3),
        (3, 2),
        (2, 3),
        (4, None),
        (None, None),
        (max_id, min_id),
        (0, max_id),
    ]
    expected = [(1, 1), (2, 2), (3, 2), (min_id, min_id), (max_id, min_id), (0, min_id)]
    assert_same_rows(connected_components(table("a long, b long", edges)), expected)


def test_job_matches_reference_sql(spark, tiny_dir):
    job = jobs.near_duplicate_classes
    assert_matches_sql(job(spark, tiny_dir), get_sql_path(job).read_text(), tiny_dir)


@pytest.mark.parametrize("fan_out", [8, 4])
def test_multi_stage_shuffle_gives_same_shingle_order_as_direct_shuffle(
    table, monkeypatch, fan_out
):
    rng = random.Random(6)
    texts = table(
        "id long, text string",
        [(key, make_random_text(rng, rng.randint(0, 60), "a b")) for key in range(900)],
    )

    def collect_shingle_sets():
        return collect_rows(
            shingles.build_ordered_shingle_sets(
                texts, texts.limit(0), 64 * shingles.BUCKET_BYTES, 3, Fraction(4, 5)
            )
        )

    direct_rows = collect_shingle_sets()
    monkeypatch.setattr(shingles, "FAN_OUT", fan_out)
    assert math.prod(shingles.compute_fan_outs(64)) == 64 and set(
        shingles.compute_fan_outs(64)
    ) == {fan_out}
    assert sorted(collect_shingle_sets()) == sorted(direct_rows) and any(
        prefix for *_, prefix, _ in direct_rows
    )


def test_fan_out_stays_bounded_at_100_terabytes():
    n_buckets = 10**14 // shingles.BUCKET_BYTES
    assert (
        max(shingles.compute_fan_outs(n_buckets)) <= 4096
        and math.prod(shingles.compute_fan_outs(n_buckets)) >= n_buckets
    )
