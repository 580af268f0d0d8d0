"""Exact token counts for every prefix of a text, and column functions that query them without re-encoding.

Truncating a text changes its last tokens, so prefix counts cannot be derived from the offsets of a single encoding.
However, under byte-pair encoding (BPE), a token sequence is the encoding of its text if and only if every adjacent
pair is the encoding of that pair's text. The encoding of a prefix is therefore that of a shorter prefix plus the one
token that can follow it, so a single dynamic programming pass computes all counts. They are stored as an array
column and queried with native column expressions.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column
from foldwright.llm.batches import segment_sums, with_text_fields
from foldwright.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    ChunkCache,
    is_wordwise,
    cache_per_worker,
    load_plain_tokenizer,
    read_vocabulary,
)

MAX_REMEMBERED_PAIRS = 1_000_000
_MAX_CONTRACTION_LENGTH = 3
# Clusters that are normalised independently: a run of whitespace, or a character with its combining marks.
_CLUSTER_PATTERN = regex.compile(
    r"(\s+)|\S[\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]*"
)


def prefix_token_counts(
    docs: DataFrame, vocabulary: str, text: str = "text"
) -> DataFrame:
    """Add ``prefix_counts``, whose n-th element is the number of tokens in the text's first n code points.

    Counts match the ``tokenizers`` library for the JSON file ``vocabulary``, with no special tokens added.
    Null or empty text produces an empty array. Raises ValueError if the vocabulary is not a byte-level BPE.
    """
    definition = read_vocabulary(vocabulary)
    model_config = json.loads(definition)["model"]
    unsupported_options = (
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if not is_wordwise(definition) or any(
        model_config.get(option) for option in unsupported_options
    ):
        raise ValueError(f"{vocabulary} is not a plain byte-level BPE vocabulary")
    get_counter = cache_per_worker(docs.sparkSession, PrefixTokenCounter, definition)
    return with_text_fields(
        docs,
        text,
        "prefix_counts array<int>",
        lambda texts: [get_counter()(texts)],
        ENCODE_BATCH_BYTES,
    )


def tokens_in_prefix(counts: ColumnRef, n_chars: Column | int) -> Column:
    """Return the number of tokens in the first ``n_chars`` code points, or in the whole text if it is shorter."""
    last_index = F.least(F.lit(n_chars), F.size(column(counts))).cast("int") - 1
    return F.coalesce(F.get(column(counts), last_index), F.lit(0)).cast("long")


def total_tokens(counts: ColumnRef) -> Column:
    """Return the number of tokens in the whole text."""
    return tokens_in_prefix(counts, F.size(column(counts)))


def longest_prefix_within(counts: ColumnRef, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Counts can decrease as a word is completed, so the search does not stop at the first prefix over budget.
    """
    valid_lengths = F.transform(
        column(counts), lambda count, index: F.when(count <= budget, index + 1)
    )
    max_length = F.when(
        total_tokens(counts) <= budget, F.size(column(counts))
    ).otherwise(F.array_max(valid_lengths))
    return F.coalesce(max_length, F.lit(0))


def truncate_to_budget(
    text: ColumnRef, counts: ColumnRef, budget: Column | int
) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens, or null for null text."""
    return F.left(column(text), longest_prefix_within(counts, budget))


@dataclass(frozen=True)
class _EncodingState:
    """Encoding state at a position in an unfinished word. ``last_token`` is empty at the start of the word."""

    last_token: str
    count: int
    word_end: int


class PrefixTokenCounter:
    """Computes prefix token counts by dynamic programming.

    Internal count lists have one entry per prefix, starting with the empty prefix.
    """

    def __init__(self, definition: str):
        tokenizer = load_plain_tokenizer(definition)
        self.model = tokenizer.model
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.word_end = self.model.end_of_word_suffix or ""
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self.memo = ChunkCache(np.dtype(np.int16))

        # For each mid-word or end-of-word token, cache whether it can follow each preceding token seen so far.
        self.follows: dict[str, dict[str, bool]] = {
            token: {} for token in tokenizer.get_vocab(False)
        }
        self.remembered_pairs = 0
        self.matcher = ahocorasick.Automaton()
        for token in {token.removesuffix(self.word_end) for token in self.follows}:
            entry = (
                token,
                len(token),
                self.follows.get(token),
                self.follows.get(token + self.word_end),
            )
            self.matcher.add_word(token, entry)
        self.matcher.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's prefix counts as the cumulative sum of its per-character count deltas."""
        deltas, offsets = self.memo.apply(self._steps, texts)
        totals = segment_sums(deltas, offsets).astype(np.int32)
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(
            np.cumsum(totals, dtype=np.int32) - totals, np.diff(offsets)
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)

    def _steps(self, chunks: list[str]) -> list[list[int]]:
        if self.remembered_pairs > MAX_REMEMBERED_PAIRS:
            self.remembered_pairs = 0
            for pair_cache in self.follows.values():
                pair_cache.clear()
        return [
            list(map(sub, counts[1:], counts))
            for counts in map(self._chunk_counts, chunks)
        ]

    def _chunk_counts(self, chunk: str) -> list[int]:
        """Return a chunk's prefix counts. A special token counts as plain text until complete, then as one token."""
        counts, start = [0], 0
        while match := self.special.search(chunk, start):
            segment_counts = [
                counts[-1] + count
                for count in self._ordinary_counts(chunk[start : match.end()])
            ]
            counts += [*segment_counts[1:-1], segment_counts[match.start() - start] + 1]
            start = match.end()
        tail_counts = self._ordinary_counts(chunk[start:])
        return (
            counts + [counts[-1] + count for count in tail_counts[1:]]
            if start
            else tail_counts
        )

    def _ordinary_counts(self, text: str) -> list[int]:
        """Compute prefix counts on the normalised text and map them back to positions in the original text."""
        normalized = self.normalize(text)
        if (
            normalized == text
            or len(normalized) == len(text) == len(text.lower())
            and unicodedata.is_normalized("NFC", text)
        ):
            return self._normal_counts(normalized)
        states: dict[int, _EncodingState] = {0: _EncodingState("", 0, len(normalized))}
        normalized_counts = self._normal_counts(normalized, states)
        counts, offset = [0], 0
        for cluster in _CLUSTER_PATTERN.finditer(text):
            # Every prefix of a whitespace run collapses to the same single space.
            for cluster_prefix in [" "] if cluster[1] else accumulate(cluster[0]):
                tail = self.normalize(cluster_prefix)
                is_prefix = normalized.startswith(tail, offset)
                counts.append(
                    normalized_counts[offset + len(tail)]
                    if is_prefix
                    else self._branch_count(normalized, offset, tail, states)
                )
            counts += counts[-1:] * (cluster.end() + 1 - len(counts))
            offset += len(tail)
        return [*counts[:-1], normalized_counts[-1]]

    def _branch_count(
        self, normalized: str, offset: int, tail: str, states: dict[int, _EncodingState]
    ) -> int:
        """Count the tokens in ``normalized[:offset] + tail``, e.g. a word truncated before its last combining accent.

        Resumes from the nearest state whose last token can be followed by the encoding of the remaining text.
        """
        for position in range(max(offset - _MAX_CONTRACTION_LENGTH, 0), -1, -1):
            if (state := states.get(position)) and (
                not state.last_token or offset <= state.word_end
            ):
                remaining_tokens = self._tokens(normalized[position:offset] + tail)
                first_token = remaining_tokens[0].removesuffix(self.word_end)
                if not state.last_token or self._can_follow(
                    state.last_token,
                    first_token,
                    remaining_tokens[0][len(first_token) :],
                ):
                    break
        return state.count + len(remaining_tokens)

    def _normal_counts(
        self, text: str, states: dict[int, _EncodingState] | None = None
    ) -> list[int]:
        """Concatenate the prefix counts of the pre-tokenized words. Text between words adds no tokens.

        If given, ``states`` is populated with the encoding state before each character of each word.
        """
        counts, base_count, previous_word = [0], 0, (0, 0)
        for word, (start, end) in self.split(text):
            counts += [base_count] * (start + 1 - len(counts))
            word_end_counts, mid_word_counts, last_tokens = self._word_counts(
                word, base_count
            )
            if len(word) == end - start and states is None:
                counts += word_end_counts[1:]
            else:
                char_ends = list(accumulate(map(len, map(str.encode, text[start:end]))))
                counts += [word_end_counts[byte_offset] for byte_offset in char_ends]
                for position, byte_offset in enumerate(
                    [0, *char_ends[:-1]] if states else (), start
                ):
                    states[position] = _EncodingState(
                        last_tokens[byte_offset], mid_word_counts[byte_offset], end
                    )
            # Truncation changes pre-tokenization: a contraction such as 're splits in two,
            # and the last space of a whitespace run merges with the rest of the run.
            if text[start] == "'" and end - start == _MAX_CONTRACTION_LENGTH:
                counts[start + 2] = base_count + len(
                    self._tokens(text[start : start + 2])
                )
            elif start and text[start - 1 : start + 1].isspace():
                run_start, run_base_count = previous_word
                counts[start + 1] = run_base_count + len(
                    self._tokens(text[run_start : start + 1])
                )
            previous_word = (start, base_count)
            base_count = word_end_counts[-1]
        return counts + [base_count] * (len(text) + 1 - len(counts))

    def _word_counts(
        self, word: str, before: int
    ) -> tuple[list[int], list[int], list[str]]:
        """Return, per byte offset, the count if the word ends there, the count if it continues, and the last token.

        Both counts include ``before``, the number of tokens preceding the word.
        """
        last_tokens = [""] + [None] * len(word)
        mid_word_counts = [before] * len(last_tokens)
        word_end_counts = [before] + [None] * len(word)
        for position, (
            token,
            token_length,
            mid_word_cache,
            word_end_cache,
        ) in self.matcher.iter(word):
            position += 1
            previous = last_tokens[position - token_length]
            if mid_word_cache is not None and last_tokens[position] is None:
                if previous not in mid_word_cache:
                    mid_word_cache[previous] = self._can_follow(previous, token, "")
                if mid_word_cache[previous]:
                    last_tokens[position], mid_word_counts[position] = (
                        token,
                        mid_word_counts[position - token_length] + 1,
                    )
            if word_end_cache is not None and word_end_counts[position] is None:
                if previous not in word_end_cache:
                    word_end_cache[previous] = self._can_follow(
                        previous, token, self.word_end
                    )
                if word_end_cache[previous]:
                    word_end_counts[position] = (
                        mid_word_counts[position - token_length] + 1
                    )
        return word_end_counts, mid_word_counts, last_tokens

    def _can_follow(self, previous: str, token: str, suffix: str) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens."""
        self.remembered_pairs += 1
        # A literal space is not in the byte-level alphabet, so the model drops it along with the end-of-word suffix.
        merged = [
            result.value
            for result in self.model.tokenize(
                previous + token + ("" if suffix else " ")
            )
        ]
        return merged == ([previous, token + suffix] if previous else [token + suffix])

    def _tokens(self, normalized: str) -> list[str]:
        return [
            token.value
            for word, _ in self.split(normalized)
            for token in self.model.tokenize(word)
        ]
