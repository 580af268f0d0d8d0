import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from foldwright.llm import jobs, lexical_search
from foldwright.llm.lexical_search import bm25_search
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    get_sql_path,
)

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def extract_terms(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def score_all_pairs(items, docs, k, k1_tenths=20, b_percent=50):
    term_counts = [
        (key, Counter(extract_terms(text)))
        for key, text in docs
        if key is not None and extract_terms(text)
    ]
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(extract_terms(text) if item_id is not None else ())

    def score(terms, counts):
        length_norm = (
            100 - b_percent + b_percent * counts.total() * len(term_counts) // n_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_counts) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        top_k = sorted((-score(terms, counts), key) for key, counts in term_counts)[:k]
        yield from (
            (item_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(top_k, 1)
            if neg_score
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "A_b-C 12x",
        "ÉA éa",
        *(f"the {make_random_text(rng, rng.randint(1, 60))}" for _ in range(300)),
    ]
    texts += [texts[20]] * 150 + ["pad " * 600_000 + "needle"]
    docs = [
        *zip(rng.sample(range(-100, 9000), len(texts)), texts, strict=True),
        (None, "needle"),
        *[(9999, "ka")] * 2,
    ]
    queries = [
        *EDGE_CASE_TEXTS,
        "a b 12X",
        "Éa",
        "needle",
        "the THE the",
        "ka",
        "absent",
        texts[20],
    ]
    items = [
        *enumerate(queries + [make_random_text(rng, 8) for _ in range(20)]),
        (12, "lo"),
        (None, "ka"),
    ]
    return items, docs


def test_ranking_matches_brute_force(table, corpus):
    items, docs = corpus
    conflicting_columns = dict.fromkeys(
        ["id", "term", "score", "rank", "segment"], F.lit("x")
    )
    result = bm25_search(
        table(ITEMS, items).withColumns(conflicting_columns),
        table(DOCS, docs).withColumns(conflicting_columns),
        k=7,
    )
    assert get_executed_plan(result).count("FlatMapCoGroupsInArrow") == 3
    assert_same_rows(result, score_all_pairs(items, docs, 7))


@pytest.mark.parametrize("stages", [1, 5])
def test_ranking_is_unaffected_by_batching_stages_and_saturated_filter(
    table, corpus, as_if_huge, monkeypatch, stages
):
    limits = {
        "SEGMENT_DOCUMENTS": 20,
        "_SLICE_BYTES": 2000,
        "BUNDLE_ITEMS": 6,
        "STAGE_RATIO": 3,
        "MAX_FILTER_BITS": 64,
    }
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    items, docs = corpus
    result = bm25_search(
        table(ITEMS, items),
        table(DOCS, docs),
        30,
        k1_tenths=12,
        b_percent=75,
        stages=stages,
    )
    assert_same_rows(result, score_all_pairs(items, docs, 30, 12, 75))


def test_score_matches_hand_computed_value(table):
    # Two documents have terms (four in total) and one contains "b", so its scaled IDF is 693.
    # That document's k1 * length normalization is 20 * 125.
    result = bm25_search(
        table(ITEMS, [(1, "B")]), table(DOCS, [(1, "a"), (2, "a b b"), (3, "...")]), k=5
    )
    assert_same_rows(result, [(1, 1, 2, 693 * 444_444)])


@pytest.mark.parametrize(
    ("items", "docs"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_or_null_input_returns_no_rows(table, items, docs):
    result = bm25_search(table(ITEMS, items), table(DOCS, docs), k=5)
    assert (
        result.columns == ["item_id", "rank", "doc_id", "score"] and result.count() == 0
    )


def test_job_matches_reference_sql(spark, data_dir):
    sql = get_sql_path(jobs.benchmark_matches).read_text(encoding="utf-8")
    assert_matches_sql(jobs.benchmark_matches(spark, data_dir), sql, data_dir)
