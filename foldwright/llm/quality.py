"""Quality filtering with count-based heuristics and a calibrated logistic regression on hashed n-grams.

The model is fitted with MLlib on a bounded sample of labelled documents and calibrated on a held-out split of that
sample. Scoring is a single scan with no shuffle: the heuristics and the model share each Arrow batch's tokenization.
"""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from foldwright.functions.columns import column
from foldwright.functions.seeded import DEFAULT_SEED, seeded_hash, uniform
from foldwright.llm.batches import (
    AT_SPACE,
    TokenizedTexts,
    lengths_to_offsets,
    is_long_text,
    pieces,
    segment_sums,
    rolling_hashes,
    iter_slices,
    to_bytes,
    with_text_fields,
)
from foldwright.llm.frames import hash_partition_id, partition_count, to_valid_text
from foldwright.llm.ngrams import (
    CsrMatrix,
    char_ngram_counts,
    streaming_ngram_counts,
    word_ngram_counts,
)
from foldwright.runtime import checkpoint

WORD_ORDERS, CHAR_ORDERS = (1, 2), (2, 3)
# Word and character n-grams each have 2**HASH_BITS hash buckets.
HASH_BITS = 15
TRAINING_ROWS_PER_TASK = 1000
_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """A logistic model: the probability of good quality is ``sigmoid(dot(weights, features) + intercept)``."""

    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. They are fixed, so its result never depends on other documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def fail(
        self, n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether a text fails the count-based heuristics, regardless of its model score."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 6000,
    calibration_fraction: float = 0.25,
    penalty: float = 1e-4,
    thresholds: QualityThresholds = QualityThresholds(),
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model on the full texts of a seeded sample of at most ``max_rows`` labelled documents (1 good, 0 bad).

    Texts that fail the heuristics in ``thresholds`` are excluded, since they are rejected regardless of their score.
    Other label values and null keys are ignored. Duplicate keys are deduplicated, keeping the lowest label.
    ``calibration_fraction`` of the sample is held out for Platt scaling, which is skipped if the holdout lacks a class
    or the fitted slope is not positive. If the training split has fewer than two classes, the model predicts the
    smoothed fraction of good labels for every text.
    """
    sample = _sample_labelled_docs(docs, labels, key, text, label, max_rows, seed)
    sample = sample.select(
        "text",
        "label",
        (uniform(seed, "calibration", "key") < calibration_fraction).alias("held"),
    )
    schema = StructType(
        [*sample.drop("text").schema, StructField("features", VectorUDT())]
    )
    vectors = checkpoint(
        sample.mapInArrow(lambda batches: _vectorize(batches, thresholds), schema)
    )
    counts = {
        (is_holdout, int(value)): n
        for is_holdout, value, n in vectors.groupBy("held", "label").count().collect()
    }
    if not all((False, value) in counts for value in (0, 1)):
        n_bad, n_good = (
            1 + counts.get((False, value), 0) + counts.get((True, value), 0)
            for value in (0, 1)
        )
        return QualityModel(np.zeros(2 << HASH_BITS), float(np.log(n_good / n_bad)))

    estimator = LogisticRegression(
        regParam=penalty, maxIter=40, tol=1e-4, standardization=False
    )
    model = estimator.fit(vectors.where(~F.col("held")))
    slope, offset = 1.0, 0.0
    if all((True, value) in counts for value in (0, 1)):
        margins = model.transform(vectors.where("held")).withColumn(
            "margin", vector_to_array("rawPrediction")[1]
        )
        slope, offset = _fit_platt_scaling(margins, counts[True, 0], counts[True, 1])
    return QualityModel(
        slope * model.coefficients.toArray(), slope * model.intercept + offset
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, a score and filter flags for each full text. Words are split on ASCII whitespace. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a trigram that occurs more than once;
    - ``p_quality``: the calibrated probability of good quality;
    - ``base_failed``: too few words or too many repeated words;
    - ``kept``: not ``base_failed``, and ``p_quality`` meets the minimum probability.

    A null or empty text has zero for every count and is not kept. A very long text is processed in chunks and needs
    about 24 bytes of memory per word in addition to the text itself.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights.reshape(2, -1))
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        metrics, features = _extract_features(texts)
        margin = intercept + sum(map(CsrMatrix.dot, features, weights.value))
        return [*metrics, 0.5 + 0.5 * np.tanh(margin / 2)]

    scored = with_text_fields(
        docs, text, f"{_METRICS_SCHEMA}, p_quality double", score_batch
    )
    fails_heuristics = thresholds.fail(F.col("n_words"), F.col("n_repeat_words"))
    is_likely_good = F.col("p_quality") >= thresholds.min_probability
    return scored.withColumns(
        {"base_failed": fails_heuristics, "kept": ~fails_heuristics & is_likely_good}
    )


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample the labels first and broadcast-join them to the documents, so only the sampled texts are shuffled."""
    valid_labels = labels.select(
        column(key).alias("key"), column(label).cast("double").alias("label")
    ).dropna()
    valid_labels = (
        valid_labels.where(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select(column(key).alias("key")), "key", "semi"
    )
    sampled_labels = checkpoint(
        matched_labels.orderBy(seeded_hash(seed, "quality sample", "key"), "key").limit(
            max_rows
        )
    )
    texts = docs.select(column(key).alias("key"), to_valid_text(text).alias("text"))
    n_partitions = partition_count(sampled_labels.count(), TRAINING_ROWS_PER_TASK)
    sample = (
        texts.join(F.broadcast(sampled_labels), "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
    )
    return sample.repartitionById(
        n_partitions, hash_partition_id(n_partitions, "key")
    ).sortWithinPartitions("key")


def _fit_platt_scaling(
    margins: DataFrame, n_bad: int, n_good: int
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to the margins. Label smoothing keeps both finite."""
    target = F.when(F.col("label") == 1, (n_good + 1) / (n_good + 2)).otherwise(
        1 / (n_bad + 2)
    )
    label_weights = F.create_map(F.lit(1.0), target, F.lit(0.0), 1 - target)
    weighted = margins.select(
        array_to_vector(F.array("margin")).alias("x"),
        F.explode(label_weights).alias("y", "weight"),
    )
    estimator = LogisticRegression(
        featuresCol="x", labelCol="y", weightCol="weight", maxIter=30, tol=1e-5
    )
    model = estimator.fit(checkpoint(weighted).coalesce(1))
    return (
        (float(model.coefficients[0]), model.intercept)
        if model.coefficients[0] > 0
        else (1.0, 0.0)
    )


def _extract_features(texts: pa.Array) -> tuple[list[np.ndarray], list[CsrMatrix]]:
    """Return the ``_METRICS_SCHEMA`` values and the word and character n-gram features for a slice of texts."""
    n_words, word_chars, n_repeat_words, word_ngrams = (
        _compute_long_text_word_stats if is_long_text(texts) else _compute_word_stats
    )(texts)
    data, offsets = to_bytes(texts)
    text_bytes = np.split(data, offsets[1:-1])
    n_symbols = np.array(
        [
            np.count_nonzero(is_symbol)
            for is_symbol in np.split(_SYMBOL_MASK[data], offsets[1:-1])
        ]
    )
    metrics = [
        n_words,
        word_chars,
        n_symbols,
        np.array(list(map(_count_duplicate_lines, text_bytes))),
        n_repeat_words,
    ]
    return metrics, [
        word_ngrams.root_shares(),
        char_ngram_counts(texts, CHAR_ORDERS, HASH_BITS).root_shares(),
    ]


def _vectorize(
    batches: Iterator[pa.RecordBatch], thresholds: QualityThresholds
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that pass the heuristics, replacing ``text`` with an MLlib sparse ``features`` vector."""
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))
    for input_batch in batches:
        for row_slice in iter_slices(input_batch["text"]):
            batch = input_batch[row_slice]
            (n_words, *_, n_repeat_words), (words, chars) = _extract_features(
                batch["text"]
            )
            row_numbers = np.arange(batch.num_rows)
            order = np.argsort(
                np.r_[words.per_entry(row_numbers), chars.per_entry(row_numbers)],
                kind="stable",
            )
            offsets = (words.bounds + chars.bounds).astype(np.int32)
            field_values = [
                np.zeros(batch.num_rows, np.int8),
                np.full(batch.num_rows, 2 << HASH_BITS, np.int32),
                pa.ListArray.from_arrays(
                    offsets,
                    np.r_[words.buckets, chars.buckets + 2**HASH_BITS][order].astype(
                        np.int32
                    ),
                ),
                pa.ListArray.from_arrays(
                    offsets, np.r_[words.values, chars.values][order]
                ),
            ]
            arrays = [
                pa.array(values).cast(field.type)
                for values, field in zip(field_values, vector_fields, strict=True)
            ]
            vectors = pa.StructArray.from_arrays(arrays, fields=vector_fields)
            vectorized = batch.drop_columns(["text"]).append_column("features", vectors)
            yield vectorized.filter(~thresholds.fail(n_words, n_repeat_words))


def _compute_word_stats(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, CsrMatrix]:
    """Return each text's word count, word character count, repeated word count and word n-gram counts."""
    words = TokenizedTexts.of(texts)
    n_words = np.bincount(words.rows, minlength=len(texts))
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    sums = (
        segment_sums(per_word, lengths_to_offsets(n_words))
        for per_word in (lengths, _is_in_repeated_trigram(words))
    )
    return n_words, *sums, word_ngram_counts(words, len(texts), WORD_ORDERS, HASH_BITS)


def _compute_long_text_word_stats(
    text: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, CsrMatrix]:
    """Chunked :func:`_compute_word_stats` that keeps only each chunk's word hashes and compares trigrams by hash."""
    chunks, word_chars = [], 0
    for words in map(TokenizedTexts.of, pieces(text, AT_SPACE)):
        chunks.append(words.hashes())
        word_chars += pc.utf8_length(words.vocabulary).to_numpy()[words.codes].sum()
    n_words = sum(map(len, chunks))
    ngrams = streaming_ngram_counts(chunks, WORD_ORDERS, HASH_BITS)
    trigram_hashes = rolling_hashes(np.concatenate(chunks), 3)
    chunks = np.array_split(trigram_hashes, len(chunks))

    sorted_hashes = np.sort(trigram_hashes)
    is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
    repeated = sorted_hashes[1:][is_duplicate & np.diff(is_duplicate, prepend=False)]
    is_start = np.concatenate(
        [
            repeated.searchsorted(chunk) < repeated.searchsorted(chunk, "right")
            for chunk in chunks
        ]
    )
    n_repeat_words = np.count_nonzero(
        np.pad(is_start, (0, 2)) | np.pad(is_start, 1) | np.pad(is_start, (2, 0))
    )
    return (
        np.array([n_words]),
        np.array([word_chars]),
        np.array([n_repeat_words]),
        ngrams,
    )


def _count_duplicate_lines(text: np.ndarray) -> int:
    line_counts = Counter(
        line.rstrip(b"\n") for line in io.BytesIO(text) if not line.isspace()
    )
    return line_counts.total() - len(line_counts)


def _is_in_repeated_trigram(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text.

    Trigrams are dictionary-encoded one word at a time, which is exact and cannot overflow.
    """
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    vocab_size = len(words.vocabulary)
    ngram_ids = words.rows[starts] * vocab_size + words.codes[starts]
    for offset in (1, 2):
        extended_ids = (
            ngram_ids.astype(np.int64) * vocab_size + words.codes[starts + offset]
        )
        ngram_ids = pa.array(extended_ids).dictionary_encode().indices.to_numpy()
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[np.r_[repeat_starts, repeat_starts + 1, repeat_starts + 2]] = True
    return is_repeated
