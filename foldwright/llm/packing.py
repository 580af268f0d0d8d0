"""Pack documents into training sequences using best-fit decreasing, splitting only those that exceed the capacity.

Pieces are hash-partitioned into shards, so every shard has the same length distribution. Spark sorts each shard by
descending length, and a task streams through it keeping only the open sequences in memory. Sharding adds an overhead
of about one partially filled sequence per shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns, index_range
from foldwright.llm.batches import text_bytes
from foldwright.llm.frames import hash_partition_id, partition_count, expand_struct
from foldwright.llm.tokenizing import ID_DTYPE, encode

SHARD_BYTES = 32 * 2**20


class OpenSequences:
    """Sequences that are not yet full, indexed by remaining capacity in a segment tree.

    Leaf ``i`` holds ``i`` if some sequence has exactly that remaining capacity, and 0 otherwise. Each internal node
    holds the maximum of its children. Every operation takes O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self.first_leaf = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.first_leaf)
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, remaining: int) -> None:
        """Register a sequence with space for ``remaining`` more tokens."""
        self.by_room[remaining].append(sequence)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` tokens and return ``(sequence, remaining)``, or None if none fits."""
        if self.tree[1] < length:
            return None
        node = 1
        while node < self.first_leaf:
            node = 2 * node + (self.tree[2 * node] < length)
        remaining = node - self.first_leaf
        sequence = self.by_room[remaining].pop()
        if not self.by_room[remaining]:
            self._set_leaf(remaining, 0)
        return sequence, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self.first_leaf + remaining
        while node and self.tree[node] != value:
            self.tree[node] = value
            value = max(value, self.tree[node ^ 1])
            node //= 2


def split_into_pieces(
    encoded: DataFrame, capacity: int, key: str = "doc_id"
) -> DataFrame:
    """Split each row's ``token_ids`` into pieces of ``capacity`` tokens; only the last piece may be shorter.

    Returns ``key``, ``piece`` (0-based), ``start`` (token offset within the row), ``length`` and ``token_ids``.
    Rows with no tokens produce no pieces.
    """
    piece_bytes = capacity * ID_DTYPE.itemsize
    n_pieces = F.ceil(F.octet_length("token_ids") / piece_bytes).cast("int")
    token_slices = F.transform(
        index_range(n_pieces),
        lambda i: F.substring("token_ids", i * piece_bytes + 1, piece_bytes),
    )
    pieces = encoded.select(
        column(key), F.posexplode(token_slices).alias("piece", "token_ids")
    )
    start = F.col("piece").cast("long") * capacity
    length = F.floor(F.octet_length("token_ids") / ID_DTYPE.itemsize)
    return pieces.select(
        column(key), "piece", start.alias("start"), length.alias("length"), "token_ids"
    )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str],
    shards: int,
    length: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, which is filled contiguously from 0.

    Pieces of equal length are ordered by ``keys``, so the result is deterministic. Duplicate rows are each packed.
    A piece whose length is null, non-positive or greater than ``capacity`` is not packed and gets nulls.
    """
    placement_type = pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})

    @F.arrow_udf("sequence_id long, offset long")
    def assign_placements(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        packers: dict[int, _Packer] = {}
        for shard_ids, sizes in batches:
            placements = []
            for shard_id, size in zip(
                shard_ids.to_pylist(), sizes.to_pylist(), strict=True
            ):
                if shard_id not in packers:
                    packers[shard_id] = _Packer(capacity, shard_id, shards)
                placements.append(
                    packers[shard_id].place(size)
                    if 0 < (size or 0) <= capacity
                    else (None, None)
                )
            yield pa.array(placements, placement_type)

    shard = hash_partition_id(shards, *keys)
    sorted_pieces = pieces.repartitionById(shards, shard).sortWithinPartitions(
        column(length).desc(), *columns(keys)
    )
    # Only shard IDs and lengths go to Python. Mark the UDF nondeterministic because placements depend on earlier rows.
    return expand_struct(
        sorted_pieces.drop(*placement_type.names),
        assign_placements.asNondeterministic()(shard, column(length)),
    )


def shard_count(docs: DataFrame, text: str = "text") -> int:
    """Return the shard count, one per ``SHARD_BYTES`` of text. It depends only on the data, so all clusters pack identically."""
    return partition_count(docs.agg(F.sum(text_bytes(text))).first()[0], SHARD_BYTES)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize, split and pack documents into one row per piece. See :func:`split_into_pieces` and :func:`pack_best_fit`.

    ``end_id`` is appended to every document, so a null or empty text produces a single-token piece. Null and duplicate
    keys get no special handling.
    """
    texts = docs.select(column(key), column(text))
    pieces = split_into_pieces(encode(texts, vocabulary, text, end_id), capacity, key)
    return pack_best_fit(
        pieces, capacity, [key, "piece", "token_ids"], shard_count(texts, text)
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus the ordered ``keys`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(
            F.struct("offset", column(key).alias("key"), "length", "token_ids")
        )
    )
    sequences = (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.key").alias("keys"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
    )


class _Packer:
    """Best-fit packer for one shard. Sequence IDs are strided by the shard count, so they never collide across shards."""

    def __init__(self, capacity: int, shard: int, shards: int):
        self.capacity = capacity
        self.shard = shard
        self.shards = shards
        self.open = OpenSequences(capacity)
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        sequence, remaining = self.open.take_tightest(length) or (
            self.opened,
            self.capacity,
        )
        self.opened = max(self.opened, sequence + 1)
        if remaining > length:
            self.open.add(sequence, remaining - length)
        return sequence * self.shards + self.shard, self.capacity - remaining
