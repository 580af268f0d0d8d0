from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from foldwright.llm import jobs
from foldwright.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from foldwright.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, make_random_text, token_ids
from tests.support import assert_same_rows, read_rows, collect_rows


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    fills: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def check_contiguous_bin_fills(chunks: list, capacity: int) -> list[int]:
    fills: dict[int, int] = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == fills[chunk["sequence_id"]]
        fills[chunk["sequence_id"]] += chunk["length"]
    assert max(fills.values()) <= capacity
    return sorted(fills.values())


def test_segment_tree_matches_linear_scan():
    rng = random.Random(1)
    tree = OpenSequences(64)
    free_space = {}
    for sequence_id in range(3000):
        free_space[sequence_id] = rng.randint(1, 64)
        tree.add(sequence_id, free_space[sequence_id])
        length = rng.randint(1, 64)
        best_fit = min(
            (space for space in free_space.values() if space >= length), default=None
        )
        result = tree.take_tightest(length)
        assert (
            result is None
            if best_fit is None
            else free_space.pop(result[0]) == result[1] == best_fit
        )


def test_single_shard_matches_best_fit_decreasing_and_sharding_adds_little_padding(
    table,
):
    rng = random.Random(2)
    lengths = [min(100, 1 + int(rng.expovariate(1 / 25))) for _ in range(2000)]
    chunks = table("id long, length long", enumerate(lengths))
    assert check_contiguous_bin_fills(
        pack_best_fit(chunks, 100, ["id"], shards=1).collect(), 100
    ) == reference_bin_fills(lengths, 100)
    sharded = pack_best_fit(chunks, 100, ["id"], shards=5)
    assert (
        len(check_contiguous_bin_fills(sharded.collect(), 100))
        <= math.ceil(sum(lengths) / 100) + 5
    )
    assert_same_rows(
        pack_best_fit(chunks.repartition(7), 100, ["id"], shards=5),
        collect_rows(sharded),
    )


def test_chunks_with_invalid_length_are_left_unassigned(table):
    chunks = table(
        "id long, length int, offset string, _shard string",
        [(n, n, "old", "x") for n in (None, 0, 9, 4)],
    )
    expected = [
        (None, None, "x", None, None),
        (0, 0, "x", None, None),
        (9, 9, "x", None, None),
        (4, 4, "x", 0, 0),
    ]
    assert_same_rows(pack_best_fit(chunks, 8, ["id"], shards=1), expected)


def test_edge_case_long_and_duplicate_documents_round_trip(table):
    exact_fit_text = " ".join(["a"] * 31)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_random_text(random.Random(3), 20_000),
                exact_fit_text,
            ]
        ),
        (3, "one"),
        (None, "no key"),
    ]
    docs = table("doc_id long, text string", rows).withColumn("length", F.lit("clash"))
    packed = pack_documents(docs, vocabulary_path(WORDS), capacity=32, end_id=1)
    check_contiguous_bin_fills(packed.collect(), 32)

    actual = []
    for sequence in assemble_sequences(packed).collect():
        chunks = np.split(
            np.frombuffer(sequence.token_ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (key, str(chunk.tolist()))
            for key, chunk in zip(sequence["keys"], chunks, strict=True)
        ]
    encoded = [(key, [*token_ids(WORDS, text), 1]) for key, text in rows]
    assert_same_rows(
        actual,
        [
            (key, str(ids[start : start + 32]))
            for key, ids in encoded
            for start in range(0, len(ids), 32)
        ],
    )
    assert (
        pack_documents(
            docs.limit(0), vocabulary_path(WORDS), capacity=32, end_id=1
        ).collect()
        == []
    )


def test_packing_plan_covers_every_token(spark, tiny_dir):
    plan = jobs.packing_plan(spark, tiny_dir).collect()
    expected = []
    for doc in read_rows(tiny_dir, "documents"):
        ids = np.array([*token_ids(WORDS, doc["text"]), 1], "<u4")
        for i, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc["doc_id"], i, i * 4096, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    assert_same_rows([row[:5] for row in plan], expected)
    assert check_contiguous_bin_fills(plan, 4096) == reference_bin_fills(
        [row[3] for row in expected], 4096
    )
