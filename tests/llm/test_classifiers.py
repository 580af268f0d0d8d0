from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from foldwright.llm import batches, jobs, language, quality
from foldwright.llm.batches import GOLDEN_RATIO_64
from foldwright.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from foldwright.llm.quality import QualityModel, fit_quality_model, score_quality
from foldwright.sources.tables import load
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_random_text,
    split_words,
)
from tests.support import read_rows, get_tables_dir

LABELLED_TEXT_SCHEMA = "text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def char_ngrams(text: str) -> Counter:
    return Counter(
        text.lower()[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(text) - n + 1)
    )


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def extract_quality_metrics(row: dict) -> tuple:
    return tuple(
        map(
            row.get,
            (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
            ),
        )
    )


def test_language_posterior_matches_reference_naive_bayes(table, documents):
    samples = [
        ("the cat", "en"),
        ("The hat", "en"),
        ("der hut", "de"),
        (None, "de"),
        ("42", "xx"),
        ("lost", None),
    ]
    joint_probs = {
        "unknown": language.UNKNOWN_PRIOR * 2.0 ** (-16 * char_ngrams("ht e").total())
    }
    for lang, texts in {"de": ["der hut"], "en": ["the cat", "The hat"]}.items():
        counts = sum(map(char_ngrams, texts), Counter())
        likelihoods = [
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**16)
            for ngram in char_ngrams("ht e").elements()
        ]
        joint_probs[lang] = len(texts) / 3 * math.prod(likelihoods)
    model = fit_language_model(table(LABELLED_TEXT_SCHEMA, samples))
    (row,) = identify_language(documents(["ht e"]), model).collect()
    assert model.languages == ["de", "en"]
    assert row.lang_pred == "en" and row.score == pytest.approx(
        joint_probs["en"] / sum(joint_probs.values()), rel=1e-4
    )


def test_language_identification_edge_cases_ties_and_filtering(table, documents):
    model = fit_language_model(
        table(LABELLED_TEXT_SCHEMA, [("aaa", "y"), ("aaa", "x"), ("bbb", "z")])
    )
    docs_df = documents(
        [None, "", "12 + 3 \U0001f600", "aaaa", "a" * 1000 + "b" * 2_000_000, "日"]
    )
    docs_df = docs_df.withColumn("score", F.lit("mine"))
    predictions = identify_language(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "x",
        "z",
        "x",
    ]
    prior_score = 1 / 3 / (1 + language.UNKNOWN_PRIOR)
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 1 / 2, 1, prior_score], rel=1e-5
    )
    assert filter_by_language(docs_df, model).drop("text").collect() == [(4, "mine")]
    assert filter_by_language(docs_df, model, min_score=0.4, languages=["x"]).drop(
        "text"
    ).collect() == [(3, "mine")]


def test_filter_by_language_rejects_unknown_scripts(spark, documents, tiny_dir):
    train_df = load(spark, tiny_dir, "documents")
    texts = [train_df.first().text, "Это совсем другой язык", "日本語の文です"]
    assert [
        row.doc_id
        for row in filter_by_language(
            documents(texts), fit_language_model(train_df)
        ).collect()
    ] == [0]


def test_language_model_handles_empty_input_and_enforces_max_cells(table, documents):
    model = fit_language_model(table(LABELLED_TEXT_SCHEMA, []))
    assert identify_language(documents(["words"]), model).collect() == [
        (0, "words", "und", 0.0)
    ]
    assert filter_by_language(documents([]), model).collect() == []
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_model(
            table(LABELLED_TEXT_SCHEMA, [("a", "x"), ("b", "y")]),
            bits=16,
            max_cells=2**16,
        )


def test_language_model_distinguishes_300_languages(table):
    samples_df = table(
        LABELLED_TEXT_SCHEMA,
        [(chr(0x4E00 + i) * 30, f"language {i}") for i in range(300)],
    )
    assert (
        identify_language(samples_df, fit_language_model(samples_df))
        .where("lang_pred = lang")
        .count()
        == 300
    )


def test_language_predictions_are_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    masked_df = load(spark, data_dir, "documents").withColumn(
        "lang", F.when(is_held_out, "leak").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_by_key(jobs.language_predictions(spark, str(tmp_path)))
    docs = read_rows(data_dir, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(docs) and np.mean(is_correct) > 0.98


def test_quality_metrics_match_reference(table, documents):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0c",
        "\u00a0",
        "\x1c",
    ]
    half_repeated = " ".join([f"w{n}" for n in range(30)] + ["x"] * 30)
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated + " x",
        "a b c",
        "a b c",
        make_random_text(rng, 200_000, "a b c d e"),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)
    ]
    docs_df = documents(texts).withColumn("n_words", F.lit("mine"))
    results = collect_by_key(
        score_quality(docs_df, fit_quality_model(docs_df, table(LABEL_SCHEMA, [])))
    )
    assert [
        extract_quality_metrics(results[doc_id]) for doc_id in range(len(texts))
    ] == list(map(plain_measures, texts))
    assert all(
        row["kept"] != row["base_failed"] and row["p_quality"] == 0.5
        for row in results.values()
    )


def reference_probability(text: str, model: QualityModel) -> float:
    word_hashes = [
        xxhash.xxh3_64_intdigest(word.encode()) for word in split_words(text)
    ]
    margin = model.intercept
    for tokens, ngram_sizes, weights in zip(
        (word_hashes, list(map(ord, text))),
        ((1, 2), (2, 3)),
        model.weights.reshape(2, -1),
    ):
        counts = Counter(
            reduce(
                lambda acc, token: (acc + token) * int(GOLDEN_RATIO_64) % 2**64,
                tokens[start : start + n],
                n << 32,
            )
            >> 49
            for n in ngram_sizes
            for start in range(len(tokens) - n + 1)
        )
        margin += sum(
            weights[bucket] * math.sqrt(count / counts.total())
            for bucket, count in counts.items()
        )
    return 1 / (1 + math.exp(-margin))


@pytest.mark.parametrize("slice_bytes", [1, 50, 2**18])
def test_quality_probabilities_match_reference_for_any_slice_size(
    documents, monkeypatch, slice_bytes
):
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(
        quality,
        "with_text_fields",
        partial(batches.with_text_fields, slice_bytes=slice_bytes),
    )
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(
            make_random_text(rng, n_words, "é # 日").replace("# #", "\n")
            for n_words in range(0, 200, 7)
        ),
    ]
    model = QualityModel(np.random.default_rng(0).normal(size=2**16), 0.3)
    results = collect_by_key(score_quality(documents(texts), model))
    for doc_id, text in enumerate(texts):
        assert extract_quality_metrics(results[doc_id]) == plain_measures(text)
        assert results[doc_id]["p_quality"] == pytest.approx(
            reference_probability(text, model), rel=1e-9
        )


def test_feature_extraction_has_bounded_peak_memory_on_long_text():
    text = pa.array([(make_random_text(random.Random(5), 100_000) + "\n") * 15])
    tracemalloc.start()
    quality._extract_features(text)
    language._extract_ngram_features(text, (1, 2, 3), 16)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * text.nbytes


def test_quality_model_predicts_smoothed_prior_for_single_class_labels(
    table, documents
):
    docs_df = documents(
        [
            *(make_random_text(random.Random(seed), 60) for seed in range(4)),
            None,
            "too short to learn from",
        ]
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (5, 0),
        (None, 0),
        (99, 0),
    ]
    model = fit_quality_model(docs_df, table(LABEL_SCHEMA, labels))
    assert score_quality(docs_df, model).first().p_quality == pytest.approx(3 / 4)
    assert (
        score_quality(
            documents([]),
            fit_quality_model(documents([]), table(LABEL_SCHEMA, [(0, 1)])),
        ).collect()
        == []
    )


@pytest.mark.training
def test_probabilities_are_calibrated_under_noisy_labels(table, documents):
    rng = random.Random(2)
    docs_df = documents(
        make_random_text(rng, 60, "ka lo mi ten" if doc_id % 2 else "$$ ## xq zz")
        for doc_id in range(3000)
    )
    labels_df = table(
        LABEL_SCHEMA,
        [
            (doc_id, int(rng.random() < (0.8 if doc_id % 2 else 0.3)))
            for doc_id in range(2400)
        ],
    )
    scored_df = score_quality(
        docs_df.where("doc_id >= 2400"), fit_quality_model(docs_df, labels_df)
    )
    means = dict(
        scored_df.groupBy(F.col("doc_id") % 2).agg(F.avg("p_quality")).collect()
    )
    assert means == pytest.approx({0: 0.3, 1: 0.8}, abs=0.07)


@pytest.mark.training
def test_quality_predictions_are_accurate_on_holdout(spark, tmp_path):
    tables_dir = get_tables_dir("sf0.1")
    load(spark, tables_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    load(spark, tables_dir, "labels").where("doc_id % 2 = 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    predictions = collect_by_key(jobs.quality_verdicts(spark, str(tmp_path)))
    holdout_rows = [
        row | predictions[row["doc_id"]]
        for row in read_rows(tables_dir, "labels")
        if row["doc_id"] % 2
    ]
    pass_rates = {
        label: np.mean([row["kept"] for row in holdout_rows if row["quality"] == label])
        for label in (0, 1)
    }
    assert pass_rates[1] > 0.93 and pass_rates[0] < 0.1, pass_rates
