"""Utilities for running NumPy and Arrow kernels over a text column in size-bounded slices."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.functions.columns import ColumnRef, column
from foldwright.llm.frames import to_valid_text, expand_struct
from foldwright.runtime import limit_arrow_batch_size

SLICE_BYTES = 2**18
# Fixed per-row cost added to the text size, so that slices and shards of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64
# Split-point patterns for long texts: before any UTF-8 character, or only before whitespace.
AT_CHARACTER = rb"[^\x80-\xbf]"
AT_SPACE = rb"[\x09-\x0d ]"
# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def with_text_fields(
    df: DataFrame,
    text: ColumnRef,
    schema: str,
    kernel: Callable[[pa.Array], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel``, which returns one array per column, to slices of text.

    Only the text column is sent to the Python worker; the other columns stay in the JVM.
    """
    limit_arrow_batch_size(df)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    @F.arrow_udf(struct_type)
    def text_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                results = zip(kernel(texts[row_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(arr, field.type) for arr, field in results], fields=fields
                )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on one of its outputs.
    return expand_struct(df, text_fields.asNondeterministic()(to_valid_text(text)))


def text_bytes(text: ColumnRef) -> Column:
    """Return the text's byte length plus the per-row overhead, used to size slices, blocks and shards."""
    return (
        F.coalesce(F.octet_length(column(text).cast("string")), F.lit(0)).cast("long")
        + ROW_OVERHEAD_BYTES
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``slice_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop
    # Arrow's pool would otherwise retain scratch memory, even while this worker is idle and others are busy.
    pa.default_memory_pool().release_unused()


def is_long_text(texts: pa.Array) -> bool:
    """Return whether a slice is a single text over ``SLICE_BYTES``, which should be chunked with :func:`pieces`."""
    return len(texts) == 1 and pc.binary_length(texts)[0].as_py() > SLICE_BYTES


def pieces(text: pa.Array, split_pattern: bytes) -> Iterator[pa.Array]:
    """Split a single-text slice into chunks of about ``SLICE_BYTES``, only before matches of ``split_pattern``."""
    data = to_bytes(text)[0]
    start = 0
    pattern = re.compile(split_pattern)
    while start < len(data):
        match = pattern.search(data.data, start + SLICE_BYTES)
        stop = match.start() if match else len(data)
        yield to_binary_array(data[start:stop], np.array([0, stop - start])).view(
            pa.string()
        )
        start = stop


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values in a sorted array."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. ``bounds`` must span the whole array."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the offsets of its values."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of ``numbers`` into a binary value, which Spark transfers much faster than an array."""
    offsets = bounds.astype(np.int64) * numbers.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a text slice: ``codes`` index ``vocabulary``, and ``rows`` holds each word's row."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        row_indices = np.repeat(
            np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), row_indices[is_word])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def rolling_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` items. The high bits are well mixed."""
    hashes = np.full(max(len(items) - width + 1, 0), width << 32, np.uint64)
    for offset in range(width):
        hashes += items[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def rolling_hashes_by_row(
    items: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the :func:`rolling_hashes` of windows that do not cross a row boundary, and the row index of each."""
    hashes = rolling_hashes(items, width)
    is_within_row = rows[: len(hashes)] == rows[width - 1 :]
    return hashes[is_within_row], rows[: len(hashes)][is_within_row]
