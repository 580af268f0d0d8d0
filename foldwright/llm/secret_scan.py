"""Detect credentials in text using three regexes and a model for random strings that the regexes miss.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long token is flagged as a secret if it is much more likely under the first chain than the second.
Training is a Spark aggregation; scanning is a single pass with no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, index_range
from foldwright.functions.seeded import DEFAULT_SEED, uniform
from foldwright.llm.batches import lengths_to_offsets, segment_sums, with_text_fields
from foldwright.llm.frames import to_valid_text
from foldwright.runtime import checkpoint

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
MIN_ASSIGNED_CHARS, MIN_RANDOM_CHARS = 12, 16
SCAN_BYTES = 2**22
_PATTERNS = {
    ASSIGN: r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{14,}",
    HEX: r"[0-9a-f]{16,}",
}
_TOKEN_CHAR_CLASS = r"A-Za-z0-9+/_-"
_RESULT_SCHEMA = "secrets array<struct<kind string, start int, end int, score double>>, redacted string"
# Characters are encoded by their index in the alphabet. One extra code represents start-of-string padding.
_START, _SYMBOLS = "^", len(ALPHABET) + 1
_CHAR_CODES = np.array([(ALPHABET + _START).find(chr(byte)) for byte in range(128)])
_MARKOV_ORDER = 2


@dataclass(frozen=True)
class SecretModel:
    """Markov classifier where ``log_ratios[a, b, c]`` is ``log(P(c | a, b, random) / P(c | a, b, identifier))``."""

    log_ratios: np.ndarray
    min_score: float = 1.0

    def scores(self, tokens: list[str]) -> np.ndarray:
        """Return each token's mean log-likelihood ratio per character. Tokens must be non-empty, over ``ALPHABET``."""
        codes = _encode_chars(
            "".join(_START * _MARKOV_ORDER + token for token in tokens)
        )
        idx = np.flatnonzero(codes != _SYMBOLS - 1)
        lengths = [len(token) for token in tokens]
        return (
            segment_sums(
                self.log_ratios[codes[idx - 2], codes[idx - 1], codes[idx]],
                lengths_to_offsets(lengths),
            )
            / lengths
        )


def fit_secret_model(
    samples: DataFrame,
    value: str = "value",
    label: str = "is_random",
    backoff: float = 20.0,
    holdout_fraction: float = 0.1,
    false_positive_rate: float = 0.001,
    seed: int = DEFAULT_SEED,
) -> SecretModel:
    """Train both second-order Markov chains on labelled strings and select the score threshold on a holdout set.

    At most ``false_positive_rate`` of the long negative holdout samples exceed the threshold. It defaults to 1 if
    either class has no long holdout samples. Use ``secret_samples`` to generate training data if none is available.

    Characters outside ``ALPHABET`` are removed and rows with nulls are ignored. Each chain is smoothed towards its next
    lower order with a weight of ``backoff`` pseudo-counts. If either class has no samples, the model detects nothing.
    """
    cleaned = F.regexp_replace(to_valid_text(value), f"[^{_TOKEN_CHAR_CLASS}]", "")
    labelled = samples.select(
        cleaned.alias("value"), column(label).cast("boolean").alias("is_random")
    ).dropna()
    labelled = checkpoint(labelled)
    is_holdout = uniform(seed, "secret threshold", "value") < holdout_fraction
    positions = labelled.where(~is_holdout).select(
        "*", F.explode(index_range(F.length("value"))).alias("place")
    )
    trigram = F.substring(
        F.concat(F.lit(_START * _MARKOV_ORDER), "value"),
        F.col("place") + 1,
        _MARKOV_ORDER + 1,
    )
    # Safe to collect: at most two rows for each of the 67**3 trigrams.
    trigram_counts = (
        positions.groupBy("is_random", trigram.alias("gram")).count().toArrow()
    )

    counts = np.zeros((2, _SYMBOLS, _SYMBOLS, _SYMBOLS))
    trigram_codes = _encode_chars("".join(trigram_counts["gram"].to_pylist())).reshape(
        -1, _MARKOV_ORDER + 1
    )
    counts[trigram_counts["is_random"].to_numpy().astype(int), *trigram_codes.T] = (
        trigram_counts["count"].to_numpy()
    )
    if not counts.any(axis=(1, 2, 3)).all():
        return SecretModel(np.zeros(counts.shape[1:], np.float32))
    identifier_probs, random_probs = (
        _transition_probabilities(class_counts, backoff) for class_counts in counts
    )
    log_ratios = np.log(random_probs / identifier_probs).astype(np.float32)
    return SecretModel(
        log_ratios,
        _select_threshold(labelled.where(is_holdout), log_ratios, false_positive_rate),
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    min_chars: int = MIN_RANDOM_CHARS,
    min_score: float | None = None,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Add a ``secrets`` column with the spans (``kind``, ``start``, ``end``, ``score``) detected in the full text.

    Offsets are 0-based code point indices with exclusive ends. Spans are sorted by start, then in ``KINDS`` order.
    Spans of the same kind never overlap. Null or empty texts have no spans.

    - ``assign``: a keyword such as ``password`` or ``api_key`` together with its value of at least 12 characters;
    - ``access``: ``AKIA`` plus at least 14 uppercase letters or digits; ``hex``: at least 16 lowercase hex digits;
    - ``random``: a run of at least ``min_chars`` characters from ``ALPHABET``, not contained in another span, whose
      per-character log-likelihood ratio exceeds ``min_score`` (the model's by default). Only this kind has a score.

    Also add a ``redacted`` column: the text with each group of overlapping spans replaced by ``marker``. Null texts and
    texts without spans are passed through unchanged.
    """
    log_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    min_score = model.min_score if min_score is None else min_score

    def scan_batch(texts: pa.Array) -> tuple[list[list[tuple]], list[str | None]]:
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for kind, pattern in _PATTERNS.items():
            for row, match in _matches(texts, pattern):
                if kind != ASSIGN or len(match[2]) >= MIN_ASSIGNED_CHARS:
                    spans[row].append((kind, *match.span(), None))
        tokens = list(_matches(texts, f"[{_TOKEN_CHAR_CLASS}]{{{min_chars},}}"))
        scores = SecretModel(log_ratios.value).scores([match[0] for _, match in tokens])
        for token_idx in np.flatnonzero(scores > min_score):
            row, match = tokens[token_idx]
            spans[row].append((RANDOM, *match.span(), scores[token_idx]))
        spans = [list(_drop_covered_spans(row_spans)) for row_spans in spans]
        return spans, [
            _redact_spans(texts[row].as_py(), row_spans, marker) if row_spans else None
            for row, row_spans in enumerate(spans)
        ]

    # Texts without secrets are not serialized back from Python, so fall back to the input column.
    scanned = with_text_fields(docs, text, _RESULT_SCHEMA, scan_batch, SCAN_BYTES)
    return scanned.withColumn(
        "redacted", F.coalesce("redacted", column(text).cast("string"))
    )


def _encode_chars(chars: str) -> np.ndarray:
    return _CHAR_CODES[np.frombuffer(chars.encode("ascii"), np.uint8)]


def _transition_probabilities(trigram_counts: np.ndarray, backoff: float) -> np.ndarray:
    probabilities = np.full(_SYMBOLS, 1 / len(ALPHABET))
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        probabilities = (counts + backoff * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + backoff
        )
    return probabilities


def _select_threshold(
    holdout: DataFrame, log_ratios: np.ndarray, false_positive_rate: float
) -> float:
    """Return the midpoint between a high quantile of negative scores and a low quantile of positive scores.

    The threshold is never below the quantile of the negative scores, or below zero.
    """
    broadcast_ratios = holdout.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(SecretModel(broadcast_ratios.value).scores(values.to_pylist()))

    def quantile(condition: Column, probability: float) -> Column:
        return F.percentile_approx(
            F.when(condition, F.col("score")), probability, 100_000
        )

    scored = holdout.where(F.length("value") >= MIN_RANDOM_CHARS).withColumn(
        "score", score("value")
    )
    neg_high, pos_low = scored.agg(
        quantile(~F.col("is_random"), 1 - false_positive_rate),
        quantile(F.col("is_random"), 0.02),
    ).first()
    return (
        SecretModel.min_score
        if None in (neg_high, pos_low)
        else max(neg_high, (neg_high + pos_low) / 2, 0.0)
    )


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering with Arrow's regex engine so only matching texts are decoded."""
    compiled = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _drop_covered_spans(spans: list[tuple]) -> Iterator[tuple]:
    max_end = 0
    for span in sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))):
        kind, _, end, _ = span
        if kind != RANDOM or end > max_end:
            yield span
        max_end = max(max_end, end)


def _redact_spans(text: str, spans: list[tuple], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
