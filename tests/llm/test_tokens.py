from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldwright.llm import jobs, token_counts, tokenizing
from foldwright.llm.token_counts import PrefixTokenCounter, prefix_token_counts
from foldwright.llm.tokenizing import Encoder, encode, read_vocabulary, vocabulary_path
from tests.llm.corpus import (
    BYTES,
    EDGE_CASE_TEXTS,
    WORDS,
    collect_by_key,
    make_random_text,
    token_ids,
)
from tests.support import read_rows

# Fragments whose boundaries trigger edge cases in normalization, pre-tokenization and BPE merging.
FRAGMENTS = [
    *"the ing a I re ve ll s 7 42 ' 're 'll . , ! - <| |> <|endoftext|> <|startoftext|> AB aaaa".split(),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x1c", "\x00"),
    *("\u0085", "\u00a0", "\u2000", "\u2028", "\u3000"),
    *(
        "é",
        "e",
        "\u0301",
        "\u0323",
        "\u0338",
        "=",
        "İ",
        "Σ",
        "ẞ",
        "\u212b",
        "\u0958",
        "»",
    ),
    *(
        "\u1100",
        "\u1161",
        "\u11a8",
        "日本",
        "\u200d",
        "\U0001f600",
        "\u0600",
        "\u180e",
        "\ufeff",
    ),
]


def make_edge_case_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def count_prefix_tokens(vocabulary: str, text: str) -> list[int]:
    return [len(token_ids(vocabulary, text[: end + 1])) for end in range(len(text))]


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
def test_chunked_encoding_matches_full_text_encoding_when_cache_overflows(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    encoder = Encoder(read_vocabulary(vocabulary_path(vocabulary)))
    assert encoder.memo
    for seed in range(8):
        texts = make_edge_case_texts(1500, seed)
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [[*token_ids(vocabulary, text), 7] for text in texts]


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
def test_prefix_counts_match_encoding_each_prefix(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_PAIRS", 5000)
    counter = PrefixTokenCounter(read_vocabulary(vocabulary_path(vocabulary)))
    texts = [
        *make_edge_case_texts(5000, 1),
        make_random_text(random.Random(1), 150),
        "a" * 300,
        " " * 300 + "x",
        "=" * 300,
    ]
    rng = random.Random(2)
    decomposed_fragments = [
        " ",
        "e",
        "re",
        "th",
        "'",
        "=",
        "\u0301",
        "\u0323",
        "\u0338",
        "\u1100",
        "\u1161",
    ]
    texts += ["".join(rng.choices(decomposed_fragments, k=30)) for _ in range(600)]
    for text, counts in zip(texts, counter(pa.array(texts)).to_pylist(), strict=True):
        assert counts == count_prefix_tokens(vocabulary, text), ascii(text)


def test_unsupported_tokenizer_falls_back_to_full_text_encoding_and_rejects_prefix_counts(
    documents, tmp_path
):
    tokenizer_config = json.loads(read_vocabulary(vocabulary_path(BYTES)))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "spaced.json"
    path.write_text(json.dumps(tokenizer_config))
    (row,) = encode(documents(["one, two.\nthree"]), str(path)).collect()
    assert (
        np.frombuffer(row.token_ids, "<u4").tolist()
        == Tokenizer.from_file(str(path)).encode(row.text).ids
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        prefix_token_counts(documents([]), str(path))


def test_token_totals_and_truncation_use_prefix_counts(documents):
    texts = [*EDGE_CASE_TEXTS, "an internationalization of everything", "one"]
    docs_df = (
        documents(texts)
        .withColumn("prefix_counts", F.lit("replaced"))
        .withColumn("_fields", F.lit("kept"))
    )
    result_df = prefix_token_counts(docs_df, vocabulary_path(WORDS)).select(
        "doc_id",
        "_fields",
        token_counts.total_tokens("prefix_counts").alias("total"),
        token_counts.tokens_in_prefix("prefix_counts", 7).alias("in_seven"),
        token_counts.truncate_to_budget("text", "prefix_counts", 2).alias("cut"),
    )
    for doc_id, row in collect_by_key(result_df).items():
        text = texts[doc_id] or ""
        lengths_within_budget = [
            end + 1
            for end, n_tokens in enumerate(count_prefix_tokens(WORDS, text))
            if n_tokens <= 2
        ]
        assert (row["total"], row["in_seven"]) == (
            len(token_ids(WORDS, text)),
            len(token_ids(WORDS, text[:7])),
        )
        assert row["cut"] == (
            texts[doc_id] and text[: max(lengths_within_budget, default=0)]
        )
        assert row["_fields"] == "kept"
    assert collect_by_key(result_df)[len(EDGE_CASE_TEXTS)]["cut"].startswith(
        "an international"
    )


def test_prefix_counts_handle_long_texts_and_empty_input(documents):
    texts = [
        make_random_text(random.Random(2), 350_000),
        "ab" * 100_000,
        "x" + " " * 200_000 + "e\u0301" * 30_000,
    ]
    counts_df = prefix_token_counts(documents(texts), vocabulary_path(WORDS))
    sizes_df = counts_df.select(
        "doc_id", token_counts.total_tokens("prefix_counts"), F.size("prefix_counts")
    )
    assert sorted(sizes_df.collect()) == [
        (doc_id, len(token_ids(WORDS, text)), len(text))
        for doc_id, text in enumerate(texts)
    ]
    assert prefix_token_counts(documents([]), vocabulary_path(WORDS)).collect() == []


def test_token_budget_report_matches_reference_tokenizer(spark, tiny_dir):
    report = collect_by_key(jobs.token_budget_report(spark, tiny_dir))
    docs = read_rows(tiny_dir, "documents")
    assert len(report) == len(docs) and any(
        row["over_limit"] for row in report.values()
    )
    for doc in docs:
        row, n_tokens = report[doc["doc_id"]], len(token_ids(WORDS, doc["text"]))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 2048,
        )
        assert (
            min(n_tokens, 2046)
            <= len(token_ids(WORDS, doc["text"][: row["chars_within_limit"]]))
            <= 2048
        )
