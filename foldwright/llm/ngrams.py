"""Sparse counts of hashed character and word n-grams, used as features by the text classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwright.llm.batches import (
    AT_CHARACTER,
    TokenizedTexts,
    is_long_text,
    pieces,
    run_offsets,
    segment_sums,
    rolling_hashes,
    to_bytes,
    rolling_hashes_by_row,
)


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row (CSR) matrix with one row per text and ascending ``buckets`` as column indices."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return segment_sums(weights[self.buckets] * self.values, self.bounds)

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def root_shares(self) -> CsrMatrix:
        """L1-normalize each row and take the square root, so every non-empty row has unit L2 norm."""
        normalized = self.values / self.per_entry(
            segment_sums(self.values, self.bounds)
        )
        return CsrMatrix(self.bounds, self.buckets, np.sqrt(normalized))


def char_ngram_counts(texts: pa.Array, orders: Sequence[int], bits: int) -> CsrMatrix:
    """Count each text's code point n-grams of the given ``orders``, hashed into ``2**bits`` buckets."""
    if is_long_text(texts):
        return streaming_ngram_counts(
            map(_code_points, pieces(texts, AT_CHARACTER)), orders, bits
        )
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy()
    )
    return _counts(_code_points(texts), row_indices, len(texts), orders, bits)


def word_ngram_counts(
    words: TokenizedTexts, n_texts: int, orders: Sequence[int], bits: int
) -> CsrMatrix:
    """Count each text's word n-grams of the given ``orders``, hashed into ``2**bits`` buckets."""
    return _counts(words.hashes(), words.rows, n_texts, orders, bits)


def streaming_ngram_counts(
    chunks: Iterable[np.ndarray], orders: Sequence[int], bits: int
) -> CsrMatrix:
    """Count one long text's n-grams in chunks, prepending the previous tail to capture n-grams that span chunks."""
    counts = np.zeros(2**bits)
    tail = np.zeros(0, np.uint64)
    for chunk in chunks:
        tokens = np.concatenate([tail, chunk])
        for order in orders:
            chunk_with_overlap = tokens[max(len(tail) - order + 1, 0) :]
            counts += np.bincount(
                (rolling_hashes(chunk_with_overlap, order) >> (64 - bits)).astype(
                    np.intp
                ),
                minlength=2**bits,
            )
        tail = tokens[-max(orders) :]
    buckets = np.flatnonzero(counts)
    return CsrMatrix(np.array([0, len(buckets)]), buckets, counts[buckets])


def _code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        str(to_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    ).astype(np.uint64)


def _counts(
    tokens: np.ndarray,
    row_indices: np.ndarray,
    n_texts: int,
    orders: Sequence[int],
    bits: int,
) -> CsrMatrix:
    """Count n-grams per row. Row and bucket are packed into one integer key, so one sort groups them for counting."""
    key_dtype = np.uint32 if n_texts << bits < 2**32 else np.uint64
    row_bits = row_indices.astype(key_dtype) << bits
    hashed_ngrams = (rolling_hashes_by_row(tokens, row_bits, order) for order in orders)
    keys = np.concatenate(
        [
            (hashes >> (64 - bits)).astype(key_dtype) | row
            for hashes, row in hashed_ngrams
        ]
    )
    keys.sort()
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    row_offsets = np.searchsorted(keys, np.arange(n_texts + 1, dtype=key_dtype) << bits)
    return CsrMatrix(
        row_offsets,
        (keys & (2**bits - 1)).astype(np.intp),
        np.diff(key_offsets).astype(np.float64),
    )
