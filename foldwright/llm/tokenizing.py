"""Encode texts with a ``tokenizers`` vocabulary file.

Most words in a corpus repeat, and the library processes every occurrence. To avoid that cost, texts are split into
chunks at boundaries that no token can span. Each worker caches results by chunk and only calls the library on a
cache miss. The resulting ids are identical to those from encoding each text in full.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from foldwright.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    to_bytes,
    with_text_fields,
)

Tool = TypeVar("Tool")

ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 2**21
MEMO_BYTES = 48 * 2**20
_CHUNKS_PER_CALL = 1024
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer configs for which the boundaries chosen by ``split_chunks`` are safe.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE_CONFIG = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORDWISE_NORMALIZERS = [
    None,
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            _COLLAPSE_WHITESPACE_CONFIG,
            {"type": "Lowercase"},
        ],
    },
]
_WORDWISE_PRE_TOKENIZERS = [
    _BYTE_LEVEL_CONFIG | {"use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [
            _WORD_SPLIT_CONFIG,
            _BYTE_LEVEL_CONFIG | {"use_regex": False},
        ],
    },
]


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE_MASK = _byte_mask(b" \t\n\v\f\r")
_PUNCTUATION_MASK = _byte_mask(b"!\"#$%&'()*+,-.")
_ALPHANUMERIC_MASK = _byte_mask(
    bytes(byte for byte in range(128) if chr(byte).isalnum())
)
_VISIBLE_MASK = _byte_mask(bytes(range(0x21, 0x100)))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_vocabulary(path: str) -> str:
    """Read the tokenizer definition from a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
    return Path(path).read_text(encoding="utf-8")


def is_wordwise(definition: str) -> bool:
    """Whether a vocabulary is a byte-level BPE that is known to encode each chunk on its own."""
    config = json.loads(definition)
    added_tokens = config["added_tokens"]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    probe_texts = pa.array(
        [f"word{token['content']}" for token in added_tokens], pa.string()
    )
    return (
        config["normalizer"] in _WORDWISE_NORMALIZERS
        and config["pre_tokenizer"] in _WORDWISE_PRE_TOKENIZERS
        and config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and not any(token[flag] for token in added_tokens for flag in unsupported_flags)
        and len(split_chunks(probe_texts)[0]) == len(added_tokens)
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], Tool], definition: str
) -> Callable[[], Tool]:
    """Broadcast a vocabulary and return a getter that calls ``build`` on it once per worker, not once per task."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = build(state["definition"])
        return state["tool"]

    return get_or_create


def load_plain_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It is single-threaded by default, since a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return the chunks with the offsets delimiting each text's chunks.

    A chunk starts at ASCII whitespace that follows non-whitespace, or at punctuation that follows an ASCII letter
    or digit. These positions are token boundaries regardless of what follows.
    """
    data, text_offsets = to_bytes(texts)
    candidates = np.flatnonzero(data[3:] <= ord(".")) + 3
    current = data[candidates]
    previous = data[candidates - 1]
    third_previous = data[candidates - 3]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    may_follow_space = (data[candidates - 2] == 0xC2) | (
        (third_previous >= 0xE1) & (third_previous <= 0xE3)
    )
    is_split = (
        _WHITESPACE_MASK[current] & _VISIBLE_MASK[previous] & ~may_follow_space
    ) | (_PUNCTUATION_MASK[current] & _ALPHANUMERIC_MASK[previous])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_split]] = is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).view(pa.string()), np.searchsorted(
        chunk_offsets, text_offsets
    )


class ChunkCache:
    """Caches a list of numbers per chunk, using roughly ``MEMO_BYTES`` of memory at most."""

    def __init__(self, dtype: np.dtype):
        self.number_type = dtype
        self.chunks = _BinaryArrayBuffer()
        self.results = _BinaryArrayBuffer()

    def apply(
        self, compute: Callable[[list[str]], list], texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results of all chunks, in order, and the offsets delimiting each text's results."""
        chunks, first_chunk_indices = split_chunks(texts)
        encoded = chunks.dictionary_encode()
        cache_indices = self._places(compute, encoded.dictionary)
        data, offsets = to_bytes(
            self.results.view().take(cache_indices).take(encoded.indices)
        )
        return (
            data.view(self.number_type),
            offsets[first_chunk_indices] // self.number_type.itemsize,
        )

    def _places(
        self, compute: Callable[[list[str]], list], distinct_chunks: pa.Array
    ) -> np.ndarray:
        """Return the cache index of each distinct chunk, computing and caching results for any cache misses."""
        while self.chunks.n_bytes + self.results.n_bytes > MEMO_BYTES:
            # Evict the newer half, since frequent chunks tend to be seen early.
            self.chunks.count = self.results.count = self.chunks.count // 2
        matches = pc.index_in(
            self.chunks.view(), value_set=distinct_chunks.view(pa.binary())
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_miss = cache_indices < 0
        new_chunks = distinct_chunks.filter(is_miss)
        cache_indices[is_miss] = self.chunks.count + np.arange(len(new_chunks))
        self.results.extend(
            pa.chunked_array(
                self._computed(compute, new_chunks), pa.binary()
            ).combine_chunks()
        )
        self.chunks.extend(new_chunks)
        return cache_indices

    def _computed(
        self, compute: Callable[[list[str]], list], chunks: pa.Array
    ) -> Iterator[pa.Array]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            yield to_binary_array(*_flatten_lists(compute(batch), self.number_type))


class Encoder:
    """Encodes batches of texts. Vocabularies that fail :func:`is_wordwise` bypass the chunk cache."""

    def __init__(self, definition: str):
        self.tokenizer = load_plain_tokenizer(definition)
        self.memo = ChunkCache(ID_DTYPE) if is_wordwise(definition) else None

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        if self.memo:
            ids, offsets = self.memo.apply(self._ids, texts)
        else:
            ids, offsets = _flatten_lists(self._ids(texts.to_pylist()), ID_DTYPE)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def encode(
    docs: DataFrame, vocabulary: str, text: str = "text", end_id: int | None = None
) -> DataFrame:
    """Add ``token_ids``: the full text's token ids, followed by ``end_id`` if given, packed as little-endian uint32.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file. No special tokens are added, and special token strings
    in the text get the library's default handling. Null or empty text produces no ids other than ``end_id``.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_vocabulary(vocabulary)
    )
    return with_text_fields(
        docs,
        text,
        "token_ids binary",
        lambda texts: [to_binary_array(*get_encoder().encode(texts, end_id))],
        ENCODE_BATCH_BYTES,
    )


class _BinaryArrayBuffer:
    """A growable buffer of binary values with amortised appends and zero-copy Arrow views."""

    def __init__(self):
        self.data = np.zeros(0, np.uint8)
        self.bounds = np.zeros(1, np.int32)
        self.count = 0

    @property
    def n_bytes(self) -> int:
        return int(self.bounds[self.count]) + self.count * self.bounds.itemsize

    def view(self) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            self.count,
            [None, *map(pa.py_buffer, (self.bounds, self.data))],
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_bytes(values)
        used_bytes = int(self.bounds[self.count])
        self.data, self.bounds = _write_to_buffer(
            self.data, used_bytes, data
        ), _write_to_buffer(self.bounds, self.count, used_bytes + offsets)
        self.count += len(values)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocating with spare capacity if they do not fit."""
    if start + len(values) > len(buffer):
        resized = np.empty(2 * (start + len(values)), buffer.dtype)
        resized[:start] = buffer[:start]
        buffer = resized
    buffer[start : start + len(values)] = values
    return buffer


def _flatten_lists(
    lists: list[Sequence[int]], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), dtype), lengths_to_offsets(
        [len(values) for values in lists]
    )
