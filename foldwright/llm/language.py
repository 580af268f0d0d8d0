"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training takes one scan: each task computes partial n-gram counts, which are then summed. Scoring takes another scan
and needs no shuffle: the log-probability matrix is broadcast and multiplied by the sparse counts of each batch.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column
from foldwright.llm.batches import (
    limit_arrow_batch_size,
    segment_sums,
    iter_slices,
    with_text_fields,
)
from foldwright.llm.frames import to_valid_text, row_as_struct
from foldwright.llm.ngrams import CsrMatrix, char_ngram_counts

UNDETERMINED_LANGUAGE = "und"
# Prior probability that a text is in none of the trained languages.
UNKNOWN_PRIOR = 1e-3
# Limit on languages times buckets, which caps the broadcast matrix at 64 MB.
MAX_MATRIX_CELLS = 2**24
DEFAULT_HASH_BITS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language (sorted) and one column per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    orders: Sequence[int]
    bits: int


def fit_language_model(
    labelled_docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    orders: Sequence[int] = (1, 2, 3),
    bits: int | None = None,
    smoothing: float = 0.1,
    max_cells: int = MAX_MATRIX_CELLS,
) -> LanguageModel:
    """Fit a naive Bayes model on the n-gram counts of the full text of each labelled document.

    Rows with a null label or no letters are ignored, and duplicate rows are each counted. ``smoothing`` is added to
    every count. The model has ``2**bits`` buckets, and languages times buckets may not exceed ``max_cells``. ``bits``
    defaults to 16, reduced as needed to fit that limit; an explicit value that does not fit raises a ValueError.
    """
    samples = labelled_docs.select(
        to_valid_text(text).alias("text"), column(label).cast("string").alias("lang")
    )
    samples = samples.where(F.col("lang").isNotNull())
    n_languages = samples.select("lang").distinct().count()
    bits = bits or min(
        max((max_cells // max(n_languages, 1)).bit_length() - 1, 1), DEFAULT_HASH_BITS
    )
    if n_languages > max_cells >> bits:
        raise ValueError(
            f"{label} has more than {max_cells >> bits} values; lower bits or raise max_cells"
        )

    limit_arrow_batch_size(samples)
    partial_counts = samples.mapInArrow(
        lambda batches: _count(batches, orders, bits),
        "lang string, bucket long, n double",
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    by_language = totals.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "n")).alias("cells")
    )
    table = by_language.toArrow().sort_by("lang")

    counts = np.zeros((table.num_rows, 2**bits + 1))
    for row, cells in zip(counts, table["cells"], strict=True):
        row[cells.values.field("bucket").to_numpy()] = cells.values.field(
            "n"
        ).to_numpy()
    ngram_counts = counts[:, :-1] + smoothing
    doc_counts = counts[:, -1]
    log_likelihoods = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        table["lang"].to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        orders,
        bits,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    The posterior includes a background class with a uniform n-gram distribution, so text in an unknown script scores
    close to 0. Ties resolve to the first language in sorted order. Null texts and texts without letters get ``und``
    with score 0, as does every text if the model has no languages. Very long texts are processed in chunks.
    """
    log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array(model.languages, dtype=object)
    log_priors = model.log_priors
    orders = model.orders
    bits = model.bits

    def predict(texts: pa.Array) -> tuple[Sequence[str], np.ndarray]:
        if not len(labels):
            return [UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))
        counts = _extract_ngram_features(texts, orders, bits)
        log_joint = (
            np.column_stack(
                [counts.dot(weights) for weights in log_likelihoods_bc.value]
            )
            + log_priors
        )
        log_unknown = np.log(UNKNOWN_PRIOR) - segment_sums(
            counts.values, counts.bounds
        ) * np.log(2**bits)
        posterior = np.exp(
            log_joint.max(axis=1)
            - np.logaddexp(np.logaddexp.reduce(log_joint, axis=1), log_unknown)
        )
        has_letter = _has_letter(texts)
        return np.where(
            has_letter, labels[log_joint.argmax(axis=1)], UNDETERMINED_LANGUAGE
        ), np.where(has_letter, posterior, 0.0)

    return with_text_fields(docs, text, "lang_pred string, score double", predict)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Matching rows are returned unchanged.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = identify_language(
        docs.select(row_as_struct(docs), column(text).alias("text")), model
    )
    is_allowed = F.col("lang_pred").isin(allowed_languages) & (
        F.col("lang_pred") != UNDETERMINED_LANGUAGE
    )
    return predictions.where(is_allowed & (F.col("score") >= min_score)).select("row.*")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_ngram_features(
    texts: pa.Array, orders: Sequence[int], bits: int
) -> CsrMatrix:
    return char_ngram_counts(pc.utf8_lower(texts), orders, bits)


def _count(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int], bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero n-gram counts per language. An extra final bucket holds the document count."""
    ngram_counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(2**bits))
    doc_counts: Counter[str] = Counter()
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            doc_counts[language] += len(texts)
            for rows in iter_slices(texts):
                features = _extract_ngram_features(texts[rows], orders, bits)
                ngram_counts[language] += np.bincount(
                    features.buckets, features.values, 2**bits
                )
    for language, n_documents in doc_counts.items():
        counts = np.append(ngram_counts[language], n_documents)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )
