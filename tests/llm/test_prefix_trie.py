"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foldwright.llm import jobs
from foldwright.llm.prefix_trie import SplitterTrie, prefix_trie, with_ending_digests
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, read_rows, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def build_reference_trie(conversations):
    """Return the expected row for every trie node, computed from a dictionary of all prefixes."""
    members = defaultdict(list)
    children = defaultdict(set)
    for key, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
            children[turns[:depth]] |= {turns[: depth + 1]} - {turns[:depth]}

    def node_size(node):
        return len(node[-1][1].encode()) if node else 0

    def subtree(node):
        return [
            node,
            *(descendant for child in children[node] for descendant in subtree(child)),
        ]

    return [
        (
            conv_ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[descendant] for descendant in subtree(node)),
            sum(
                (len(members[descendant]) - 1) * node_size(descendant)
                for descendant in subtree(node)
            ),
            node_size(node),
            hash_ids(key for key in conv_ids if len(conversations[key]) == len(node)),
        )
        for node, conv_ids in members.items()
    ]


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def to_turn_rows(conversations):
    return [
        (key, i, *turn)
        for key, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("shards", [1, 5, 60])
def test_trie_matches_reference_regardless_of_shard_count(table, shards):
    rng = random.Random(shards)
    turn_pool = [
        ("user", "hi"),
        ("user", "héllo"),
        ("bot", "hi"),
        ("use", "rhi"),
        (None, None),
        ("", ""),
    ]
    ids = rng.sample(range(-50, 5000), 400)
    conversations = {
        key: rng.choices(turn_pool, [9, 3, 1, 1, 1, 1], k=rng.randint(0, 6))
        for key in ids
    }
    conversations |= dict.fromkeys(ids[:130], turn_pool[:3])
    conversations |= {
        9000 + i: [("user", text)]
        for i, text in enumerate([*EDGE_CASE_TEXTS, "é" * 2_000_000] * 2)
    }
    rows = to_turn_rows(conversations)
    rng.shuffle(rows)
    conv_ids = table("conv_id long", [(key,) for key in conversations])
    trie = prefix_trie(table(TURN_SCHEMA, rows), conv_ids, shards=shards)
    assert_same_rows(with_ending_digests(trie), build_reference_trie(conversations))


def test_splitter_trie_has_one_node_per_distinct_prefix():
    rng = random.Random(1)
    for _ in range(200):
        paths = sorted(
            "".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in range(12)
        )

        def common_prefix(low, high, paths=paths):
            return next(
                paths[low][:end]
                for end in range(5, -1, -1)
                if paths[high].startswith(paths[low][:end])
            )

        splitters = {
            shard: common_prefix(shard - 1, shard) for shard in range(1, len(paths))
        }
        trie = SplitterTrie(
            (shard - 1, shard, len(path), len(common_prefix(max(shard - 2, 0), shard)))
            for shard, path in splitters.items()
        )
        prefix_nodes = {
            (path[:depth], node)
            for shard, path in splitters.items()
            for depth, node in enumerate(trie.path(shard))
        }
        prefixes = {
            path[:depth]
            for path in splitters.values()
            for depth in range(len(path) + 1)
        }
        assert sorted(prefix for prefix, _ in prefix_nodes) == sorted(prefixes)
        assert sorted(node for _, node in prefix_nodes) == list(range(trie.n_nodes))


def test_duplicate_conversations_are_spread_across_shards(spark):
    turns = spark.range(12_000).selectExpr(
        "id div 2 AS conv_id", "id % 2 AS turn", "'user' AS role", "'abc' AS text"
    )
    trie = prefix_trie(turns, shards=8)
    assert trie.endings.agg(F.max(F.size("members"))).first()[0] < 1500
    empty_digest = hash_ids([])
    all_ids_digest = hash_ids(range(6000))
    expected = [
        (0, 0, None, 6000, 1, 1, 6 * 5999, 0, empty_digest),
        (0, 1, 0, 6000, 1, 1, 6 * 5999, 3, empty_digest),
        (0, 2, 0, 6000, 0, 1, 3 * 5999, 3, all_ids_digest),
    ]
    assert_same_rows(with_ending_digests(trie), expected)


def test_handles_null_and_tied_turns_duplicates_and_column_conflicts(table):
    first = [
        (1, None, "system", "s"),
        (1, 4, "user", "a"),
        (1, 4, "user", "b"),
        (1, 9, "bot", "c"),
        (1, 9, "bot", "c"),
    ]
    second = [
        (2, -3, "system", "s"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "bot", "c"),
    ]
    turns = table(TURN_SCHEMA, [*first, *second, (None, 0, "user", "lost")])
    turns = turns.withColumns(
        dict.fromkeys(["path", "step", "depth", "shard", "size"], F.lit(10))
    )
    trie = prefix_trie(turns, size="size")
    expected = [(0, 2, 40), (1, 2, 40), (2, 2, 30), (3, 2, 20), (4, 2, 10), (5, 1, 0)]
    assert_same_rows(trie.nodes.select("depth", "n_convs", "saved_tokens"), expected)
    assert_same_rows(trie.endings, [(1, 4, [2]), (1, 5, [1])])


def test_handles_very_long_conversations(spark):
    turns = spark.range(60_000).selectExpr(
        "id % 3 AS conv_id", "id div 3 AS turn", "'' AS role", "'xy' AS text"
    )
    nodes = prefix_trie(turns, shards=3).nodes
    assert nodes.count() == 20_001
    assert collect_rows(
        nodes.where("depth = 0").select("n_leaves", "saved_tokens")
    ) == [(1, 80_000)]


@pytest.mark.parametrize(("leg_turns", "shards"), [(1, 3), (3, 11)])
def test_splitting_conversations_into_segments_gives_same_trie(
    table, leg_turns, shards
):
    rng = random.Random(leg_turns)
    turn_pool = [("user", "hi"), ("bot", "héllo"), (None, None)]
    conversations = {0: []}
    for key in rng.sample(range(1, 5000), 200):
        shared_prefix = rng.choice(list(conversations.values()))[: rng.randint(0, 15)]
        conversations[key] = shared_prefix + rng.choices(turn_pool, k=rng.randint(0, 4))
    # The same segments in a different order must not resolve to the same anchor.
    first, second, third = ([turn] * leg_turns for turn in turn_pool)
    conversations |= {-1: first + second + third, -2: second + first + third}
    conv_ids = table("conv_id long", [(key,) for key in conversations])
    trie = prefix_trie(
        table(TURN_SCHEMA, to_turn_rows(conversations)),
        conv_ids,
        shards=shards,
        leg_turns=leg_turns,
    )
    assert_same_rows(with_ending_digests(trie), build_reference_trie(conversations))


def test_long_conversation_of_duplicate_rows_is_spread_across_shards(spark):
    turns = spark.range(40_000).selectExpr(
        "7 AS conv_id", "1 AS turn", "'user' AS role", "'again' AS text"
    )
    nodes = prefix_trie(turns, shards=8, leg_turns=500).nodes
    assert (
        nodes.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )
    expected = [
        (7, depth, 7 if depth else None, 1, int(depth < 40_000), 1, 0)
        for depth in range(40_001)
    ]
    assert_same_rows(nodes.drop("size"), expected)


def test_runs_without_package_installed_on_executors(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(jobs.__file__).parents[2])!r})
from foldwright.llm.prefix_trie import prefix_trie, with_ending_digests
from foldwright.runtime import session
spark = session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
turns = spark.range(4).selectExpr("id AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text")
assert len(with_ending_digests(prefix_trie(turns)).collect()) == 2
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )


def test_empty_input_has_no_nodes(table):
    assert with_ending_digests(prefix_trie(table(TURN_SCHEMA, []))).count() == 0


def test_job_matches_reference_trie(spark, data_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_same_rows(
        jobs.conversation_trie(spark, data_dir), build_reference_trie(conversations)
    )
