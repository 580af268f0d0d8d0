"""Build a prefix trie of conversations to measure how much of them a prefix cache could reuse.

1. Each conversation is encoded as a path of turn digests, so no text is shuffled.
2. The paths are range-partitioned into sorted shards. The id is part of the sort key, so even identical conversations
   can be spread across shards.
3. The splitter between two shards is the common prefix of the last path in one and the first path in the next. The
   splitter trie (``skeleton``) therefore contains exactly the nodes that span shards. It is broadcast.
4. Each shard traverses its paths once with a stack. This finalizes every node outside the splitter trie and produces
   partial aggregates for the nodes inside it, which are then summed across shards.

A very long conversation is split into segments (the ``leg`` column), so that no row or task holds all of it. Each
segment after the first starts with an anchor: a digest of all preceding turns. These tail segments form a separate
trie, built by the same steps, in which an anchor represents the last node of the previous segment. The statistics of
an anchor's descendants are added to that node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.functions.columns import ColumnRef, column
from foldwright.functions.numeric import integer_divide
from foldwright.llm.frames import task_count, to_valid_text
from foldwright.operators.joins import DimensionTable, with_group_aggregates
from foldwright.operators.ordering import sort_and_number
from foldwright.runtime import checkpoint

NODE_KEY = ("conv_id", "depth")
TURNS_PER_SHARD = 2**20
TURNS_PER_SEGMENT = 4096
DIGEST_BYTES = 16
_SEGMENT_KEY = ("conv_id", "leg")
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = (
    "conv_id long, leg long, depth long, size long, skeleton long, parent_conv_id long, parent_skeleton long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, members array<long>"
)
_NODES_PER_BATCH = 10_000
# In-memory size of a Spark row with two ids.
_PAIR_BYTES = 24


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by their smallest member ``conv_id`` and their ``depth``.

    A node represents the first ``depth`` turns of that conversation. ``nodes`` also has ``parent_conv_id`` (null for
    the root), the ``size`` of the node's last turn, ``n_convs``, ``n_children``, the ``n_leaves`` of its subtree, and
    ``saved_tokens``: the sum of ``(n_convs - 1) * size`` over its subtree. ``endings`` lists the ``members`` that end
    at each node, in ascending order. A long list is split across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: ColumnRef | None = None,
    shards: int | None = None,
    leg_turns: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build the trie from a table of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Two turns are equal if their role and full text match, treating null as empty; they are compared by a SHA-256
    digest truncated to 128 bits. A null ``turn`` sorts first, ties are broken by digest, and a duplicate row counts as
    another turn. Rows with a null ``conv_id`` are dropped. ``conversations`` may list additional ids, which are members
    of the root even if they have no turns. ``size`` gives the size of a turn and defaults to the UTF-8 byte length of
    its text. If there are no conversations, the trie has no nodes. The result is independent of the number of
    ``shards`` and of ``leg_turns``, the maximum number of turns per segment row.
    """
    if leg_turns < 1:
        raise ValueError("leg_turns must be positive")
    segments = checkpoint(
        _split_into_segments(checkpoint(_steps(turns, conversations, size)), leg_turns)
    )
    tail_segments = segments.where(F.col("leg") > 0)
    if tail_segments.isEmpty():
        trie = _build_segment_trie(segments, shards)
        return PrefixTrie(trie.nodes.drop("leg"), trie.endings.drop("leg"))

    tail_segments = checkpoint(
        _prepend_anchors(tail_segments, segments.where(F.size("sizes") == leg_turns))
    )
    descendant_stats = DimensionTable(
        _aggregate_descendant_stats(tail_segments, shards), _SEGMENT_KEY
    )
    head, tail = (
        _build_segment_trie(descendant_stats.attach(df), shards)
        for df in (segments.where(F.col("leg") == 0), tail_segments)
    )
    depth = F.col("depth")

    def union_segments(head_df: DataFrame, tail_df: DataFrame) -> DataFrame:
        return head_df.union(
            tail_df.withColumn("depth", F.col("leg") * leg_turns + depth - 1)
        ).drop("leg")

    nodes = union_segments(head.nodes, tail.nodes.where(depth > 1))
    return PrefixTrie(
        nodes,
        union_segments(
            head.endings.where(depth < leg_turns),
            tail.endings.where(depth <= leg_turns),
        ),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the comma-joined ids that end there, for comparing tries.

    Partial SHA-256 digests cannot be merged, so the rows of a long list are streamed through one task, batch by batch.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, depth), node_rows in groupby(
            _rows(batches), itemgetter(*NODE_KEY)
        ):
            digest = hashlib.sha256()
            for i, row in enumerate(node_rows):
                digest.update(
                    (("," if i else "") + ",".join(map(str, row["members"]))).encode()
                )
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    schema = StructType.fromDDL("conv_id long, depth long, ends_sha256 string")
    sorted_endings = trie.endings.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, F.get("members", 0)
    )
    digests = sorted_endings.mapInArrow(
        lambda batches: _batches(compute_digests(batches), schema), schema
    )
    return trie.nodes.join(digests, list(NODE_KEY), "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


class SplitterTrie:
    """A trie of splitter paths with sequential node ids. Each splitter is identified by the shard that it starts.

    Each splitter adds one branch: the nodes below the depth at which it diverges from the previous splitter. Only the
    two shards adjacent to a splitter look up its nodes, so the trie needs no edge labels and stores just a few integers
    per shard, regardless of conversation length.
    """

    def __init__(self, splitters: Iterable[tuple[int, int, int, int]]):
        """Build from sorted tuples of (previous shard, shard, splitter length, turns shared with previous splitter)."""
        self.n_nodes = 0
        self.following: dict[int, int] = {}
        self.lengths: dict[int, int] = {}
        # Maps each splitter to its branch's start depth, first node id and parent splitter.
        self.branches: dict[int, tuple[int, int, int | None]] = {}
        for prev_shard, shard, length, prefix_length in splitters:
            start_depth, parent = (
                (prefix_length + 1, prev_shard)
                if prev_shard in self.branches
                else (0, None)
            )
            while parent is not None and self.branches[parent][0] >= start_depth:
                parent = self.branches[parent][2]
            self.following[prev_shard], self.lengths[shard] = shard, length
            self.branches[shard] = start_depth, self.n_nodes, parent
            self.n_nodes += length + 1 - start_depth

    def path(self, splitter: int | None) -> list[int]:
        """Return a splitter's node ids from the root down, or an empty list if there is no such splitter."""
        if splitter not in self.branches:
            return []
        reversed_ids, depth = [], self.lengths[splitter]
        while splitter is not None:
            start_depth, first_id, splitter = self.branches[splitter]
            reversed_ids += range(first_id + depth - start_depth, first_id - 1, -1)
            depth = start_depth - 1
        return reversed_ids[::-1]


def build_splitter_trie(sharded: DataFrame) -> SplitterTrie:
    """Build the splitter trie from ``shard`` and ``path``. Paths are compared in a task; only integers are collected."""

    @F.arrow_udf("long")
    def common_prefix_length(first: pa.Array, second: pa.Array) -> pa.Array:
        pairs = zip(first.to_pylist(), second.to_pylist(), strict=True)
        return pa.array(
            [_common_prefix_turns(left or b"", right) for left, right in pairs],
            pa.int64(),
        )

    window = Window.orderBy("shard")
    bounds = sharded.groupBy("shard").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    lag_cols = {
        f"last_{offset}": F.lag("last", offset).over(window) for offset in (1, 2)
    }
    bounds = bounds.withColumns(
        {"before": F.lag("shard").over(window), **lag_cols}
    ).dropna(subset="before")
    return SplitterTrie(
        sorted(
            bounds.select(
                "before",
                "shard",
                *(common_prefix_length(name, "first") for name in lag_cols),
            ).collect()
        )
    )


def _steps(
    turns: DataFrame, conversations: DataFrame | None, size: ColumnRef | None
) -> DataFrame:
    """Encode each turn as a ``step`` struct without its text, and add a null step for each listed conversation."""
    role = to_valid_text("role")
    text = to_valid_text("text")
    digest = _digest(F.length(role), role, text)
    turn_size = F.coalesce(
        (F.octet_length(text) if size is None else column(size)).cast("long"), F.lit(0)
    )
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    steps = turns.select(
        conv_id,
        F.struct("turn", digest.alias("digest"), turn_size.alias("size")).alias("step"),
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    return steps.dropna(subset="conv_id")


def _split_into_segments(steps: DataFrame, leg_turns: int) -> DataFrame:
    """Return one row per ``conv_id`` and ``leg``, with the concatenated turn digests as ``path`` and their ``sizes``.

    The last segment of a conversation is never full, so it may be empty.
    """
    turn_counts = steps.groupBy("conv_id").agg(F.count("step").alias("n_turns"))
    long_convs = DimensionTable(
        turn_counts.where(F.col("n_turns") >= leg_turns).drop("n_turns"), ["conv_id"]
    )
    segmented = long_convs.attach(steps, how="anti").withColumn(
        "leg", F.lit(0).cast("long")
    )
    if not long_convs.table.isEmpty():
        long_conv_steps = long_convs.attach(steps.dropna(subset="step"), how="semi")
        with_sentinels = long_conv_steps.unionByName(
            long_convs.table, allowMissingColumns=True
        )
        # A unique tiebreaker lets range partitioning split identical steps across partitions.
        with_sentinels = checkpoint(
            with_sentinels.withColumn("serial", F.monotonically_increasing_id())
        )
        numbered = sort_and_number(
            with_sentinels, ["conv_id", F.asc_nulls_last("step"), "serial"], "at"
        )
        numbered = with_group_aggregates(
            numbered, ["conv_id"], {"first_at": F.min("at")}
        )
        segmented = segmented.union(
            numbered.select(
                "conv_id",
                "step",
                integer_divide(F.col("at") - F.col("first_at"), leg_turns),
            )
        )
    grouped = segmented.groupBy(*_SEGMENT_KEY).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    path = F.unhex(F.array_join(F.transform("steps.digest", F.hex), ""))
    return grouped.select(
        *_SEGMENT_KEY, path.alias("path"), F.col("steps.size").alias("sizes")
    )


def _prepend_anchors(tail_segments: DataFrame, full_segments: DataFrame) -> DataFrame:
    """Prepend a zero-size anchor turn to each tail segment. Anchors match only if all preceding segments match."""
    hex_digest = F.hex(_digest("leg", F.hex("path")))
    halves = {
        f"half_{pos}": F.conv(F.substring(hex_digest, pos, 16), 16, -10).cast("long")
        for pos in (1, 17)
    }
    running_window = Window.partitionBy("conv_id").orderBy("leg")
    anchor = _digest("leg", *(F.bit_xor(name).over(running_window) for name in halves))
    anchors = (
        full_segments.withColumns(halves)
        .select("conv_id", F.col("leg") + 1, anchor)
        .toDF(*_SEGMENT_KEY, "anchor")
    )
    anchored_cols = {
        "path": F.concat("anchor", "path"),
        "sizes": F.array_prepend("sizes", F.lit(0).cast("long")),
    }
    return (
        tail_segments.join(anchors, list(_SEGMENT_KEY))
        .withColumns(anchored_cols)
        .drop("anchor")
    )


def _aggregate_descendant_stats(
    tail_segments: DataFrame, shards: int | None
) -> DataFrame:
    """Return, as ``below``, the descendant statistics to add to the last node of each full segment.

    An anchor's statistics propagate up through its smallest member. The last node of a segment already counts as a
    leaf in its own trie, so each anchor contributes ``n_leaves - 1``.
    """
    anchors = _build_segment_trie(tail_segments, shards).nodes.where(
        F.col("depth") == 1
    )
    deltas = anchors.select(
        *_SEGMENT_KEY,
        "n_children",
        (F.col("n_leaves") - 1).alias("n_leaves"),
        "saved_tokens",
    )
    deltas = (
        tail_segments.select(*_SEGMENT_KEY)
        .join(deltas, list(_SEGMENT_KEY), "left")
        .fillna(0)
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("leg"))
    stats = F.struct(
        "n_children",
        *(
            F.sum(name).over(suffix_window).alias(name)
            for name in ("n_leaves", "saved_tokens")
        ),
    )
    return deltas.select("conv_id", F.col("leg") - 1, stats).toDF(
        *_SEGMENT_KEY, "below"
    )


def _build_segment_trie(segments: DataFrame, shards: int | None) -> PrefixTrie:
    """Build the trie of the segments' paths. Nodes and endings keep ``leg``, and depths are relative to the segment."""
    shards = shards or task_count(
        segments, segments.agg(F.sum(F.size("sizes") + 1)).first()[0], TURNS_PER_SHARD
    )
    sharded = segments.repartitionByRange(
        shards, "path", "conv_id"
    ).sortWithinPartitions("path", "conv_id")
    sharded = checkpoint(sharded.withColumn("shard", F.spark_partition_id()))
    splitter_trie = build_splitter_trie(sharded)
    partial_nodes = checkpoint(_traverse_shards(sharded, splitter_trie))

    spans_shards = F.col("skeleton").isNotNull()
    min_cols = (*_SEGMENT_KEY, "depth", "size", "parent_conv_id", "parent_skeleton")
    agg_exprs = [
        *(F.min(name).alias(name) for name in min_cols),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    ]
    merged_nodes = checkpoint(
        partial_nodes.where(spans_shards).groupBy("skeleton").agg(*agg_exprs)
    )
    id_lookup = merged_nodes.select("skeleton", F.col("conv_id").alias("smallest"))
    id_lookup = DimensionTable(
        id_lookup, ["skeleton"], max_bytes=splitter_trie.n_nodes * _PAIR_BYTES
    )

    nodes = id_lookup.attach(
        partial_nodes.where(~spans_shards).drop("members").unionByName(merged_nodes),
        ["parent_skeleton"],
    )
    parent = F.coalesce("smallest", "parent_conv_id").alias("parent_conv_id")
    endings = id_lookup.attach(partial_nodes.where(F.size("members") > 0))
    return PrefixTrie(
        nodes.select(*NODE_KEY, parent, *_SUM_COLUMNS, "size", "leg"),
        endings.select(
            F.coalesce("smallest", "conv_id").alias("conv_id"),
            "depth",
            "members",
            "leg",
        ),
    )


def _digest(*parts: ColumnRef) -> Column:
    return F.unhex(
        F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 2 * DIGEST_BYTES)
    )


@dataclass
class _PartialNode:
    """One shard's partial aggregate for a node. ``waiting`` buffers finalized children until its ``conv_id`` is known."""

    conv_id: int
    leg: int
    depth: int
    size: int
    skeleton: int | None = None
    parent_conv_id: int | None = None
    parent_skeleton: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    members: list[int] = field(default_factory=list)
    waiting: list[_PartialNode] = field(default_factory=list)


def _traverse_shards(sharded: DataFrame, splitter_trie: SplitterTrie) -> DataFrame:
    # A plain broadcast would pickle the class by reference, and executors may not have this package installed.
    broadcast_trie = sharded.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(splitter_trie)
    )
    schema = StructType.fromDDL(_PARTIAL_NODE_SCHEMA)

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = cloudpickle.loads(broadcast_trie.value)
        for shard, rows in groupby(_rows(batches), itemgetter("shard")):
            partial_nodes = _traverse_sorted_paths(
                rows, trie.path(shard), trie.path(trie.following.get(shard))
            )
            yield from _batches(map(vars, partial_nodes), schema)

    return sharded.mapInArrow(traverse_partition, schema)


def _traverse_sorted_paths(
    rows: Iterable[dict], lower_splitter: list[int], upper_splitter: list[int]
) -> Iterator[_PartialNode]:
    """Yield the nodes of one shard's sorted paths. The first and last paths start with the given splitter nodes."""
    stack: list[_PartialNode] = []
    prev_path = None
    for row in rows:
        n_shared = (
            0 if prev_path is None else _common_prefix_turns(prev_path, row["path"]) + 1
        )
        while len(stack) > n_shared:
            yield from _finalize_node(stack, ends_here=True)
        sizes = [0, *row["sizes"]]
        stack += (
            _PartialNode(row["conv_id"], row["leg"], depth, sizes[depth])
            for depth in range(n_shared, len(sizes))
        )
        if prev_path is None:
            _assign_splitter_node_ids(stack, lower_splitter)
        end_node = stack[-1]
        end_node.members.append(row["conv_id"])
        if descendant_stats := row.get("below"):
            end_node.n_children += descendant_stats["n_children"]
            end_node.n_leaves += descendant_stats["n_leaves"]
            end_node.saved_tokens += descendant_stats["saved_tokens"]
        prev_path = row["path"]
    _assign_splitter_node_ids(stack, upper_splitter)
    while stack:
        yield from _finalize_node(stack, ends_here=len(stack) > len(upper_splitter))


def _assign_splitter_node_ids(stack: list[_PartialNode], numbers: list[int]) -> None:
    for node, node_id in zip(stack, numbers, strict=False):
        node.skeleton = node_id


def _finalize_node(
    stack: list[_PartialNode], ends_here: bool
) -> Iterator[_PartialNode]:
    """Pop the deepest node, yield its buffered children and add its statistics to its parent.

    Values counted once per node are counted by the last shard that contains it (``ends_here``). That shard can also
    tell whether the node is a leaf, because a path always sorts after its prefixes.
    """
    node = stack.pop()
    node.n_convs += len(node.members)
    node.n_leaves += ends_here and not node.waiting
    node.saved_tokens += (node.n_convs - ends_here) * node.size
    while node.waiting:
        child = node.waiting.pop()
        child.parent_conv_id, child.parent_skeleton = node.conv_id, node.skeleton
        yield child
    if not stack:
        yield node
        return
    parent = stack[-1]
    parent.conv_id = min(parent.conv_id, node.conv_id)
    parent.n_convs += node.n_convs
    parent.n_children += ends_here
    parent.n_leaves += node.n_leaves
    parent.saved_tokens += node.saved_tokens
    parent.waiting.append(node)


def _common_prefix_turns(first: bytes, second: bytes) -> int:
    min_length = min(len(first), len(second))
    differs = (
        np.frombuffer(first, np.uint8)[:min_length]
        != np.frombuffer(second, np.uint8)[:min_length]
    )
    return (int(differs.argmax()) if differs.any() else min_length) // DIGEST_BYTES


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batches(rows: Iterator[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _NODES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))
