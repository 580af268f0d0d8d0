from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import WORDS, collect_by_key, make_random_text, token_ids

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ("score", "size", "secrets", "taken", "row", "component_id")


@pytest.fixture(scope="module")
def results(spark, table, tmp_path_factory):
    """Run the pipeline on a corpus with one test case per rule and return the input and each stage's output."""
    rng = random.Random(1)
    syllables = {"aa": "ka lo mi ten ra", "bb": "schü ber ung ein ach"}
    texts = {
        key: (make_random_text(rng, 200, syllables[lang]), lang)
        for key, lang in enumerate(["aa", "bb"] * 20)
    }
    texts |= {
        100: (None, "aa"),
        101: ("", None),
        102: ("12 34 !!", "bb"),
        103: texts[0],
        104: (texts[1][0] + " extra words", "bb"),
        # Dummy password, not a real credential.
        105: (
            make_random_text(rng, 80)
            + " password=Xk29vQm4Lp81Zr "
            + make_random_text(rng, 5),
            "aa",
        ),
        106: (make_random_text(rng, 30_000), None),
    }
    rows = [
        (key, text, lang, ["x", "y", None][key % 3], len(text or ""))
        for key, (text, lang) in texts.items()
    ]
    docs = table(DOCUMENT_SCHEMA, [*rows, rows[5]]).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )
    base_dir = tmp_path_factory.mktemp("pipeline")
    docs.write.parquet(str(base_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(base_dir), str(base_dir / "out"))
    stage_outputs = {
        name: spark.read.parquet(str(base_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    return {"input": docs, **stage_outputs}


def test_intermediate_stages_preserve_input_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == results["input"].dtypes
        assert results[name].select(*CONFLICTING_COLUMNS).distinct().collect() == [
            ("mine",) * len(CONFLICTING_COLUMNS)
        ]


def test_filters_drop_only_expected_documents(results):
    assert sorted(row.doc_id for row in results["language_id"].collect()) == sorted(
        [*range(40), 5, *range(103, 107)]
    )
    assert sorted(collect_by_key(results["near_duplicates"])) == [*range(40), 105, 106]


def test_redacts_only_the_secret(results):
    before = collect_by_key(results["near_duplicates"])
    after = collect_by_key(results["secret_scan"])
    redacted = before[105]["text"].replace("password=Xk29vQm4Lp81Zr", "[REDACTED]")
    assert after == before | {
        105: before[105] | {"text": redacted, "n_chars": len(redacted)}
    }


def test_mixing_upsamples_documents_and_every_copy_is_packed(results):
    mixed = results["source_mix"].collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    assert max(copy_counts.values()) == 2 and {
        copy_counts[key] for key in range(0, 40, 3)
    } == {2}
    expected = Counter()
    for row in mixed:
        ids = [*token_ids(WORDS, row.text), 1]
        expected.update(
            (row.doc_id, start, *ids[start : start + 4096])
            for start in range(0, len(ids), 4096)
        )
    chunks = results["best_fit_packing"].collect()
    assert (
        Counter(
            (row.doc_id, row.start, *np.frombuffer(row.token_ids, "<u4").tolist())
            for row in chunks
        )
        == expected
    )


def test_unlabeled_corpus_is_not_dropped(spark, table):
    docs = table(
        DOCUMENT_SCHEMA, [(1, "some words", None, "x", 10), (2, "12", None, "x", 2)]
    )
    with pytest.warns(UserWarning, match="no document has a language"):
        assert list(
            collect_by_key(corpus_pipeline.keep_known_languages(spark, docs, ""))
        ) == [1]


@pytest.mark.filterwarnings("ignore:no document has a language")
@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (0, 1, 2, 0, 2))),
)
def test_each_stage_handles_empty_input_and_null_rows(spark, table, stage, n_rows):
    assert stage(spark, table(DOCUMENT_SCHEMA, []), "").collect() == []
    assert (
        len(
            stage(
                spark, table(DOCUMENT_SCHEMA, [(1, *[None] * 4), (None,) * 5]), ""
            ).collect()
        )
        == n_rows
    )
