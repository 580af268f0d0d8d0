"""Test that task retries are idempotent: a task that fails partway through must not change the result."""

from __future__ import annotations

import random
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark import TaskContext

from foldwright.llm import (
    jaccard,
    jobs,
    language,
    lexical_search,
    packing,
    page_diff,
    prefix_trie,
    token_store,
)
from foldwright.llm.tokenizing import vocabulary_path
from tests.llm.corpus import BYTES, make_random_text, token_ids
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def crash(tmp_path_factory):
    """Yield a callable that fails the calling task's first attempt. Teardown asserts that a failure was injected."""
    marker_file = tmp_path_factory.mktemp("crashes") / "crashed"

    def crash_first_attempt() -> None:
        context = TaskContext.get()
        if context and context.attemptNumber() == 0:
            marker_file.touch()
            raise OSError("a crash made up for the test")

    yield crash_first_attempt
    assert marker_file.exists()


def inject_failure_at_end(generator_func, crash):
    def wrapper(*args):
        yield from generator_func(*args)
        crash()

    return wrapper


@pytest.mark.parametrize("is_renamed", [False, True])
def test_token_store_is_complete_when_writers_fail_before_or_after_rename(
    documents, tmp_path, monkeypatch, crash, is_renamed
):
    original_new_file = token_store.new_file

    @contextmanager
    def failing_new_file(directory, name):
        with original_new_file(directory, name) as file:
            yield file
            if not is_renamed:
                crash()
        crash()

    monkeypatch.setattr(token_store, "new_file", failing_new_file)
    texts = [make_random_text(random.Random(key), key) for key in range(60)]
    token_store.write_token_store(
        documents(texts), str(tmp_path), vocabulary_path(BYTES), end_id=2
    )

    expected = [[*token_ids(BYTES, text), 2] for text in texts]
    store = token_store.TokenStore(str(tmp_path))
    shards = [
        np.fromfile(shard, "<u2") for shard in sorted(tmp_path.glob("*/tokens/*.bin"))
    ]
    assert np.array_equal(np.concatenate(shards), np.concatenate(expected))
    assert [store.get(key)[1].tolist() for key in range(len(texts))] == expected


def test_packing_is_unchanged_after_mid_task_failure(table, monkeypatch, crash):
    class FailingPacker(packing._Packer):
        def place(self, length):
            if self.opened == 20:
                crash()
            return super().place(length)

    chunks = table(
        "doc_id long, length long",
        enumerate(random.Random(1).choices(range(1, 65), k=600)),
    )
    baseline = collect_rows(packing.pack_best_fit(chunks, 64, ["doc_id"], shards=3))
    monkeypatch.setattr(packing, "_Packer", FailingPacker)
    assert_same_rows(packing.pack_best_fit(chunks, 64, ["doc_id"], shards=3), baseline)


def test_retry_does_not_double_count_ngrams(table, monkeypatch, crash):
    samples = table(
        "text string, lang string",
        [
            (make_random_text(random.Random(key), 30), "xy"[key % 2])
            for key in range(40)
        ],
    )
    baseline = language.fit_language_model(samples)
    monkeypatch.setattr(
        language, "_count", inject_failure_at_end(language._count, crash)
    )
    assert np.array_equal(
        language.fit_language_model(samples).log_likelihoods, baseline.log_likelihoods
    )


def test_retry_does_not_duplicate_jaccard_links(documents, monkeypatch, crash):
    monkeypatch.setattr(
        jaccard, "_compare", inject_failure_at_end(jaccard._compare, crash)
    )
    result = jaccard.jaccard_join(
        documents(["a b c d", "a b c d e", "x y", "Y X", "z"]), width=1
    )
    assert_same_rows(result.links, [(0, 1, 4, 5, 0.8), (2, 3, 2, 2, 1.0)])


def test_retry_does_not_double_count_trie_partial_aggregates(
    spark, tiny_dir, monkeypatch, crash
):
    baseline = collect_rows(jobs.conversation_trie(spark, tiny_dir))
    monkeypatch.setattr(
        prefix_trie, "_batches", inject_failure_at_end(prefix_trie._batches, crash)
    )
    assert_same_rows(jobs.conversation_trie(spark, tiny_dir), baseline)


@pytest.mark.parametrize(
    ("job", "module", "step"),
    [
        (jobs.benchmark_matches, lexical_search, "_add_contributions"),
        (jobs.page_texts, page_diff, "_difference"),
    ],
)
def test_job_output_is_unchanged_when_step_fails_after_running(
    spark, tiny_dir, monkeypatch, crash, job, module, step
):
    baseline = collect_rows(job(spark, tiny_dir))
    original_step = getattr(module, step)
    monkeypatch.setattr(module, step, lambda *args: (original_step(*args), crash())[0])
    assert_same_rows(job(spark, tiny_dir), baseline)
