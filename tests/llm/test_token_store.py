from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.llm import jobs, token_store
from foldwright.llm.perfect_hash import bucket_count, find_pilots, compute_slot
from foldwright.llm.token_store import (
    TokenStore,
    fetch_tokens,
    read_token_store,
    write_token_store,
)
from foldwright.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    BYTES,
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_random_text,
    token_ids,
)
from tests.support import assert_same_rows, read_rows


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 100, 30_000])
def test_find_pilots_builds_minimal_perfect_hash(n_keys):
    rng = np.random.default_rng(n_keys)
    buckets = rng.integers(bucket_count(n_keys), size=n_keys)
    fingerprints = rng.integers(2**63, size=n_keys)
    pilots, slots = find_pilots(buckets, fingerprints.astype(np.uint64))
    assert sorted(slots) == list(range(n_keys))
    assert [
        compute_slot(int(key), int(pilots[bucket]), n_keys)
        for bucket, key in zip(buckets, fingerprints)
    ] == list(slots)


def test_find_pilots_raises_on_hash_collision():
    with pytest.raises(ValueError, match="same hash"):
        find_pilots(np.array([0, 0]), np.array([5, 5], np.uint64))


def test_shards_store_token_ids_in_key_order_and_support_index_lookup(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "SHARD_BYTES", 300_000)
    monkeypatch.setattr(token_store, "KEYS_PER_PART", 30)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 300_000),
        *(make_random_text(rng, rng.randint(1, 40)) for _ in range(200)),
    ]
    text_by_key = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    store_dir = tmp_path / "a store 100%"
    docs_df = table("doc_id long, text string", text_by_key.items()).withColumns(
        {"key": F.lit("x"), "start": F.lit(1)}
    )
    layout = write_token_store(
        docs_df, str(store_dir), vocabulary_path(BYTES), end_id=2
    )

    shards = sorted((store_dir / layout.export / "tokens").iterdir())
    token_stream = np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist()
    assert (
        len(shards) > 4
        and layout.index_parts > 4
        and layout.n_tokens == len(token_stream)
    )
    store, start = TokenStore(str(store_dir)), 0
    for key in sorted(text_by_key):
        expected = [*token_ids(BYTES, text_by_key[key]), 2]
        actual_start, actual = store.get(key)
        assert (
            actual_start == start
            and actual.tolist()
            == expected
            == token_stream[start : start + len(expected)]
        )
        start += len(expected)
    assert all(store.get(key) is None for key in range(5000))

    lookup_df = table(
        "doc_id long, n_tokens string",
        [(min(text_by_key), "old"), (3, "old"), (None, "old")],
    )
    fetched = collect_by_key(fetch_tokens(lookup_df, str(store_dir)))
    assert (
        fetched[min(text_by_key)]["start"] == 0
        and fetched[3]["token_ids"] is fetched[None]["n_tokens"] is None
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(store_dir), vocabulary_path(BYTES), end_id=2)


def test_round_trip_preserves_null_duplicate_and_string_keys_and_32_bit_ids(
    spark, table, tmp_path
):
    rows = [
        ("b", "same"),
        ("b", "same"),
        ("b", "other"),
        (None, "no key"),
        ("", None),
        ("None", "named None"),
    ]
    pages_df = table("url string, body string", rows)
    write_token_store(
        pages_df, str(tmp_path), vocabulary_path(BYTES), 2**20, "url", "body"
    )
    stored_rows = (
        read_token_store(spark, str(tmp_path), "url").orderBy("start").collect()
    )
    assert [(row.url, row["copy"]) for row in stored_rows] == [
        (None, 0),
        ("", 0),
        ("None", 0),
        ("b", 0),
        ("b", 1),
        ("b", 2),
    ]
    actual = [
        (row.url, str(np.frombuffer(row.token_ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert_same_rows(
        actual, [(key, str([*token_ids(BYTES, text), 2**20])) for key, text in rows]
    )


def test_failed_export_can_be_retried_and_read_opens_each_part_once(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "KEYS_PER_PART", 5)
    monkeypatch.setattr(token_store, "OPEN_FILES", 2)
    monkeypatch.setattr(token_store, "_IDS_PER_READ", 100)
    texts = [make_random_text(random.Random(key), key % 20) for key in range(400)]
    store_dir = str(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_store, "_write_index", lambda *_: 1 / 0)
        write_token_store(
            documents(["another corpus"]), store_dir, vocabulary_path(BYTES), end_id=2
        )
    write_token_store(documents(texts), store_dir, vocabulary_path(BYTES), end_id=2)

    original_part_name = token_store._part_name
    log_path = tmp_path / "opened"

    def spy_part_name(part):
        with log_path.open("a") as file:
            file.write(f"{part}\n")
        return original_part_name(part)

    monkeypatch.setattr(token_store, "_part_name", spy_part_name)
    stored_rows = collect_by_key(read_token_store(spark, store_dir))
    actual = [
        np.frombuffer(stored_rows[key]["token_ids"], "<u4").tolist()
        for key in range(len(texts))
    ]
    assert actual == [[*token_ids(BYTES, text), 2] for text in texts]
    opened_parts = log_path.read_text().split()
    assert len(opened_parts) == len(set(opened_parts)) > 70


def test_empty_input_writes_empty_store(spark, documents, tmp_path):
    assert (
        write_token_store(
            documents([]), str(tmp_path), vocabulary_path(BYTES), end_id=2
        ).n_tokens
        == 0
    )
    assert (
        read_token_store(spark, str(tmp_path)).collect() == []
        and TokenStore(str(tmp_path)).get(0) is None
    )


def test_token_export_job_reports_offsets_and_checksums(spark, tiny_dir):
    expected, start = [], 0
    for doc in sorted(read_rows(tiny_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*token_ids(BYTES, doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(jobs.token_export(spark, tiny_dir), expected)
