"""Build word shingle sets, with shingles ordered by ascending document frequency across the corpus.

One row per (shingle, document) pair would be many times larger than the texts. Instead, documents are partitioned into
blocks of a few megabytes. Each block sends each of its distinct shingles once, packed into one binary value per hash
bucket. The buckets sum the counts and reply with a one-byte frequency rank per shingle. This limits skew: even a
shingle that occurs in every document adds only one entry per block to its bucket.

With millions of buckets, a block would have only one shingle per bucket and packing would not help. The fan-out of each
sender is therefore capped at ``FAN_OUT``. Beyond that, the counts are tree-aggregated: intermediate relays sum the
counts of many senders for a range of buckets and forward them.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foldwright.functions.numeric import integer_divide
from foldwright.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    run_offsets,
    to_binary_array,
    to_bytes,
    rolling_hashes_by_row,
)
from foldwright.llm.frames import hash_partition_id, task_count

BLOCK_BYTES = 4 * 2**20
BUCKET_BYTES = 8 * 2**20
FAN_OUT = 4096
SHINGLE_DTYPE = np.dtype("<u8")
_COUNT_DTYPE = np.dtype("<u2")
_KEY_DTYPE = np.dtype("<u4")
# Resolution of the log-scale frequency ranks. Rank 0 means that the shingle occurs in only one document.
_RANKS_PER_DOUBLING = 6
_REPLY_SCHEMA = "bucket long, sender long, ranks binary"


def build_ordered_shingle_sets(
    texts: DataFrame, excluded: DataFrame, n_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Summarize the shingle set of every ``id`` and non-null ``text``, except for the ids in ``excluded``.

    ``n_bytes`` is the total size of the texts. The result has the columns ``id``, ``size`` and:

    - ``n_unique``: the number of shingles that occur in no other document. They sort first and can never match;
    - ``prefix``: the non-unique shingles among the first ``size - ceil(threshold * size) + 1``, rarest first. Any two
      sets that meet the threshold share at least one prefix shingle;
    - ``shared``: all non-unique shingles, as sorted ``SHINGLE_DTYPE`` values; empty if the prefix is empty.
    """
    n_blocks = task_count(texts, n_bytes, BLOCK_BYTES)
    n_buckets = task_count(texts, n_bytes, BUCKET_BYTES)
    # Route each excluded id to its text's block as a null-text tombstone, to avoid shuffling the texts for a join.
    with_tombstones = texts.unionByName(excluded.select("id"), allowMissingColumns=True)
    partitioned = with_tombstones.withColumn(
        "block", hash_partition_id(n_blocks, "id").cast("long")
    ).repartition("block")

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, shingles, _ = _extract_shingles(block, width)
        offsets = run_offsets(shingles)
        return shingles[offsets[:-1]], np.diff(offsets)

    def summarize_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _summarize_shingle_sets(block, replies, width, threshold)

    ranks = _exchange_shingle_ranks(
        partitioned.groupBy("block"), count_shingles, compute_fan_outs(n_buckets)
    )
    schema = "id long, size long, n_unique long, prefix array<long>, shared binary"
    return (
        partitioned.groupBy("block")
        .cogroup(ranks.groupBy("sender"))
        .applyInArrow(summarize_block, schema)
    )


def compute_fan_outs(n_buckets: int) -> list[int]:
    """Return the fan-out per level of the shallowest aggregation tree that reaches at least ``n_buckets`` buckets."""
    levels = next(levels for levels in count(1) if FAN_OUT**levels >= n_buckets)
    return [min(math.ceil(n_buckets ** (1 / levels)), FAN_OUT)] * levels


def _exchange_shingle_ranks(
    senders: GroupedData,
    count_fn: Callable[[pa.Table], tuple],
    fan_outs: list[int],
    n_ranges: int = 1,
) -> DataFrame:
    """Return the global frequency ranks of the shingles that ``count_fn`` finds in each group.

    All shingles of a group must fall within a single one of the ``n_ranges`` hash ranges.
    """
    (fan_out, *remaining), n_buckets = fan_outs, n_ranges * fan_outs[0]

    def send_counts(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return _build_messages(
            key[0],
            *count_fn(rows),
            n_buckets,
            SHINGLE_DTYPE if remaining else _KEY_DTYPE,
        )

    messages = senders.applyInArrow(
        send_counts, "bucket long, sender long, keys binary, counts binary"
    )
    if not remaining:
        return messages.groupBy("bucket").applyInArrow(_rank, _REPLY_SCHEMA)
    relay_id = integer_divide("sender", n_buckets) * n_buckets + F.col("bucket")
    relays = (
        messages.withColumn("relay", relay_id).repartition("relay").groupBy("relay")
    )
    replies = _exchange_shingle_ranks(
        relays,
        lambda received: _sum_counts_by_key(received, SHINGLE_DTYPE)[:2],
        remaining,
        n_buckets,
    )
    return relays.cogroup(replies.groupBy("sender")).applyInArrow(
        _relay_replies, _REPLY_SCHEMA
    )


def _extract_shingles(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's ids and its distinct (shingle, index into ids) pairs, sorted by shingle, then index."""
    excluded_ids = block["id"].filter(block["text"].is_null())
    block = block.filter(
        pc.invert(pc.is_in(block["id"], excluded_ids.combine_chunks()))
    )
    ids, doc_idx = np.unique(block["id"].to_numpy(), return_inverse=True)
    words = TokenizedTexts.of(pc.ascii_lower(block["text"].combine_chunks()))
    hashes, rows = words.hashes(), words.rows

    # Pad texts shorter than the shingle width with a sentinel hash that no word has, so each yields one shingle.
    n_words = np.bincount(rows, minlength=block.num_rows)
    short_rows = np.flatnonzero((n_words > 0) & (n_words < width))
    pad_rows = np.repeat(short_rows, width - n_words[short_rows])
    ends = np.cumsum(n_words)[pad_rows]
    shingles, rows = rolling_hashes_by_row(
        np.insert(hashes, ends, 0), np.insert(rows, ends, pad_rows), width
    )

    # Dictionary-encode the shingles first: sorting packed integers is several times faster than a stable sort of pairs.
    distinct, codes = np.unique(shingles, return_inverse=True)
    pairs = np.sort(codes << 32 | doc_idx[rows])
    pairs = pairs[run_offsets(pairs)[:-1]]
    return ids, distinct[pairs >> 32], pairs & 0xFFFFFFFF


def _build_messages(
    sender: pa.Scalar,
    shingles: np.ndarray,
    counts: np.ndarray,
    n_buckets: int,
    key: np.dtype,
) -> pa.Table:
    """Pack sorted shingles and their counts into one message per bucket.

    The high 32 bits of a hash select the bucket, so each bucket gets a contiguous run and only needs the low bits.
    """
    bucket = ((shingles >> 32) * n_buckets >> 32).astype(np.int64)
    offsets = run_offsets(bucket)
    return pa.table(
        {
            "bucket": bucket[offsets[:-1]],
            "sender": pa.repeat(sender, len(offsets) - 1),
            "keys": to_binary_array(shingles.astype(key), offsets),
            "counts": to_binary_array(
                np.minimum(counts, np.iinfo(_COUNT_DTYPE).max).astype(_COUNT_DTYPE),
                offsets,
            ),
        }
    )


def _sum_counts_by_key(
    messages: pa.Table, key: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys in ``messages``, their total counts, and each entry's index into the distinct keys."""
    keys, counts = (
        to_bytes(messages[name].combine_chunks())[0] for name in ("keys", "counts")
    )
    distinct, inverse = np.unique(keys.view(key), return_inverse=True)
    return distinct, np.bincount(inverse, counts.view(_COUNT_DTYPE)), inverse


def _rank(bucket: pa.Table) -> pa.Table:
    """Compute the frequency ranks of a bucket's shingles and return one reply per message.

    Shingles with colliding keys are counted together. This only makes them sort later, consistently across blocks.
    """
    _, frequencies, inverse = _sum_counts_by_key(bucket, _KEY_DTYPE)
    ranks = np.minimum(np.ceil(_RANKS_PER_DOUBLING * np.log2(frequencies)), 255).astype(
        np.uint8
    )
    return _build_replies(bucket, ranks[inverse])


def _relay_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
    return _build_replies(
        messages,
        _decode_reply_ranks(replies)[_sum_counts_by_key(messages, SHINGLE_DTYPE)[2]],
    )


def _build_replies(messages: pa.Table, ranks: np.ndarray) -> pa.Table:
    offsets = (
        lengths_to_offsets(pc.binary_length(messages["counts"]).to_numpy())
        // _COUNT_DTYPE.itemsize
    )
    return messages.select(["bucket", "sender"]).append_column(
        "ranks", to_binary_array(ranks, offsets)
    )


def _decode_reply_ranks(replies: pa.Table) -> np.ndarray:
    return to_bytes(replies.sort_by("bucket")["ranks"].combine_chunks())[0]


def _summarize_shingle_sets(
    block: pa.Table, replies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    ids, shingles, doc_idx = _extract_shingles(block, width)
    ranks = np.repeat(_decode_reply_ranks(replies), np.diff(run_offsets(shingles)))
    sizes = np.bincount(doc_idx, minlength=len(ids))
    n_unique = np.bincount(doc_idx[ranks == 0], minlength=len(ids))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_prefix = np.clip(sizes - min_overlap + 1 - n_unique, 0, sizes)

    shared_idx = np.flatnonzero((ranks > 0) & (n_prefix[doc_idx] > 0))
    shared_idx = shared_idx[np.argsort(doc_idx[shared_idx], kind="stable")]
    shingles = shingles[shared_idx]
    ranks = ranks[shared_idx]
    doc_idx = doc_idx[shared_idx]
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(ids)))
    by_frequency = shingles[np.lexsort((ranks, doc_idx))].view(np.int64)
    in_prefix = np.arange(len(doc_idx)) - offsets[doc_idx] < n_prefix[doc_idx]
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "n_unique": n_unique,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(n_prefix).astype(np.int32), by_frequency[in_prefix]
            ),
            "shared": to_binary_array(shingles, offsets),
        }
    )
