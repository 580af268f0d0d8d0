"""Exact top-k BM25 search in integer arithmetic, using a term-partitioned pipeline.

A single scan builds a segmented inverted index, and each term is assigned to one pipeline stage. Queries (items) are
batched into bundles. Each stage cogroups the bundles with the postings of its terms and adds their score contributions
to each bundle's sparse accumulators. The final stage selects the top-k hits.

Terms are processed from rarest to most frequent, so accumulators are still sparse whenever they are shuffled. Each
bundle is scored separately per segment, so no task holds all of a frequent term's postings or a query's accumulators.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.functions.columns import column, index_range
from foldwright.functions.numeric import integer_divide
from foldwright.llm.batches import (
    TokenizedTexts,
    limit_arrow_batch_size,
    run_offsets,
    iter_slices,
    to_binary_array,
    to_bytes,
)
from foldwright.llm.frames import partition_count, to_valid_text
from foldwright.operators.joins import DimensionTable, lookup_join
from foldwright.operators.ordering import sort_and_number, top_k
from foldwright.runtime import checkpoint, repartition_by_key, spread

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A segment is flushed once it reaches either limit. A task scores one bundle against one segment.
SEGMENT_DOCUMENTS = 16_384
SEGMENT_POSTINGS = 2**21
BUNDLE_ITEMS = 256
# Document frequency grows by up to this factor from one stage to the next.
STAGE_RATIO = 16
# Size of the Bloom filter that skips most non-query postings during the scan: bits per query term, capped at 16 MB.
FILTER_BITS_PER_TERM = 1024
MAX_FILTER_BITS = 2**27
_SLICE_BYTES = 2**20
# The seed used by Spark's xxhash64.
_SPARK_HASH_SEED = 42
# Lookup table that lowercases ASCII letters and maps term separators to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        code if code > 127 or chr(code).isalnum() else 32
        for code in bytes(range(256)).lower()
    ],
    np.uint8,
)
_POSTING_DTYPE = np.dtype([("slot", "<u2"), ("tf", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("n_terms", "<u4")])
_ACCUMULATOR_DTYPE = np.dtype([("cell", "<u4"), ("score", "<i8")])
# Each segment has one posting list row per term, plus a header row with a null term that lists its documents.
_INDEX_SCHEMA = "segment long, term string, n_docs long, n_terms long, entries binary"
_BUNDLE_KEYS = ("segment", "bundle")
_BUNDLE_SCHEMA = "segment long, bundle long, documents binary, accumulators binary"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring for a corpus of ``n_docs`` documents and ``n_terms`` term occurrences."""

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_frequency: Column) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return F.floor(1000 * F.ln((2.0 * self.n_docs + 2) / (2 * doc_frequency + 1)))

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization, ``k1 * (1 - b + b * length / mean length)``, in thousandths."""
        scaled_lengths = [
            self.b_percent * length * self.n_docs // self.n_terms
            for length in doc_lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )

    @staticmethod
    def saturation(tf: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, ``tf / (tf + length_norms)``, in millionths."""
        return 1_000_000_000 * tf // (1000 * tf + length_norms)


def bm25_search(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    item_key: str = "item_id",
    key: str = "doc_id",
    text: str = "text",
    k1_tenths: int = 20,
    b_percent: int = 50,
    stages: int = 3,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query.

    The output columns are ``item_key`` (the query key), ``rank`` (1-based), ``key`` and ``score``.

    Terms are the matches of ``TERM_PATTERN`` in the full text, with A-Z lowercased. A score is the sum of weight times
    saturation (see :class:`Bm25`) over the query's distinct terms. Ties go to the smaller ``key``, an integer column.

    Rows with a null key or no terms, such as null and empty texts, are excluded from both results and statistics.
    Duplicate documents are each counted and returned. Query rows that share a key have their terms merged.
    Other columns are ignored, and the number of ``stages`` does not affect the result.
    """
    if k < 1 or stages < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k and stages must be positive, k1_tenths not negative, and b_percent from 0 to 100"
        )
    tokenized_queries = queries.select(
        column(item_key).alias("id"), _terms(text).alias("terms")
    ).dropna()
    query_ids = sort_and_number(
        tokenized_queries.select("id").distinct(), ["id"], "item"
    )
    query_terms = (
        tokenized_queries.select("id", F.explode("terms").alias("term"))
        .distinct()
        .join(query_ids, "id")
    )
    query_terms = checkpoint(query_terms.select("term", "item"))
    n_query_terms, max_query_index = query_terms.agg(
        F.count("*"), F.max("item")
    ).first()

    texts = docs.select(
        column(key).cast("long").alias("id"), to_valid_text(text).alias("text")
    ).dropna(subset="id")
    index = checkpoint(
        _build_inverted_index(
            spread(texts, "id"), _build_term_bloom_filter(query_terms, n_query_terms)
        )
    )
    segments = index.where(F.col("term").isNull())
    postings = index.dropna(subset="term")
    n_docs, n_terms = segments.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    model = Bm25(n_docs or 0, n_terms or 0, k1_tenths, b_percent)
    term_stages = DimensionTable(
        _assign_terms_to_stages(query_terms, postings, model, stages), ["term"]
    )

    bundle_id = F.explode(
        index_range(
            F.lit(partition_count((max_query_index or 0) + 1, BUNDLE_ITEMS)).cast(
                "long"
            )
        )
    )
    bundles = segments.select("segment", bundle_id, "entries", F.lit(b"")).toDF(
        *_BUNDLE_KEYS, "documents", "accumulators"
    )
    routed_postings = term_stages.attach(
        postings.select("segment", "term", "entries"), how="inner"
    )
    for stage in range(stages):
        stage_postings = routed_postings.where(F.col("stage") == stage).drop(
            "term", "stage"
        )
        bundles = _score_stage(
            bundles, stage_postings, model, select=k if stage == stages - 1 else None
        )

    top_hits = top_k(bundles, [F.desc("score"), "doc"], k, by=["item"], rank="rank")
    return (
        top_hits.join(query_ids, "item")
        .select("id", "rank", "doc", "score")
        .toDF(item_key, "rank", key, "score")
    )


def _terms(text: str) -> Column:
    lowercased = F.translate(
        to_valid_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


def _build_term_bloom_filter(query_terms: DataFrame, n_query_terms: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the query terms as 64-bit words. The exact join drops false positives."""
    n_bits = min(FILTER_BITS_PER_TERM << n_query_terms.bit_length(), MAX_FILTER_BITS)
    bit_index = F.pmod(F.xxhash64("term"), F.lit(n_bits)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    nonzero_words = (
        query_terms.groupBy(F.shiftright(bit_index, 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return words.view(np.uint64)


def _build_inverted_index(texts: DataFrame, term_filter: np.ndarray) -> DataFrame:
    """Build the ``_INDEX_SCHEMA`` rows. A segment covers consecutive rows of one partition, so no text is shuffled."""
    term_filter_bc = texts.sparkSession.sparkContext.broadcast(term_filter)
    schema = StructType.fromDDL(_INDEX_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = _IndexSegment(
            TaskContext.get().partitionId() << 32, to_arrow_schema(schema)
        )
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                segment.add(
                    batch["id"][rows].to_numpy(),
                    batch["text"][rows],
                    term_filter_bc.value,
                )
                if (
                    segment.n_docs >= SEGMENT_DOCUMENTS
                    or segment.n_postings >= SEGMENT_POSTINGS
                ):
                    yield from segment.rows()
                    segment = _IndexSegment(segment.number + 1, segment.schema)
        if segment.n_docs:
            yield from segment.rows()

    limit_arrow_batch_size(texts)
    return texts.mapInArrow(index_partition, schema)


class _IndexSegment:
    """In-memory builder for one inverted index segment. A document's slot is its position within the segment."""

    def __init__(self, segment_id: int, schema: pa.Schema):
        self.number, self.schema = segment_id, schema
        self.n_docs = self.n_postings = 0
        self._documents = []
        self._terms = []
        self._postings = []

    def add(self, ids: np.ndarray, texts: pa.Array, term_filter: np.ndarray) -> None:
        data, offsets = to_bytes(texts)
        tokens = TokenizedTexts.of(
            to_binary_array(_BYTE_NORMALIZATION_TABLE[data], offsets).view(pa.string())
        )
        doc_lengths = np.bincount(tokens.rows, minlength=len(texts))
        slots = self.n_docs + np.cumsum(doc_lengths > 0) - 1

        term_bytes = tokens.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(term, _SPARK_HASH_SEED) for term in term_bytes),
            np.uint64,
        )
        term_mask = (
            term_filter[(hashes >> 6) % len(term_filter)] >> (hashes & 63) & 1
        ).astype(bool)
        token_mask = term_mask[tokens.codes]
        codes = (np.cumsum(term_mask) - 1)[tokens.codes[token_mask]]
        term_doc_keys, counts = np.unique(
            codes * len(texts) + tokens.rows[token_mask], return_counts=True
        )

        self._terms.append(
            pa.DictionaryArray.from_arrays(
                term_doc_keys // len(texts), tokens.vocabulary.filter(term_mask)
            )
        )
        self._postings.append(
            np.rec.fromarrays(
                [slots[term_doc_keys % len(texts)], counts], _POSTING_DTYPE
            )
        )
        self._documents.append(
            np.rec.fromarrays([ids, doc_lengths], _DOCUMENT_DTYPE)[doc_lengths > 0]
        )
        self.n_docs += len(self._documents[-1])
        self.n_postings += len(term_doc_keys)

    def rows(self) -> Iterator[pa.RecordBatch]:
        documents = np.concatenate(self._documents)
        header_row = (
            self.number,
            None,
            self.n_docs,
            int(documents["n_terms"].sum()),
            documents.tobytes(),
        )
        yield pa.record_batch([[value] for value in header_row], self.schema)
        if not self.n_postings:
            return
        terms = pa.chunked_array(self._terms).unify_dictionaries().combine_chunks()
        codes = terms.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        offsets = run_offsets(codes[order])
        unique_terms = terms.dictionary.take(codes[order[offsets[:-1]]])
        posting_lists = to_binary_array(np.concatenate(self._postings)[order], offsets)
        segment_ids = np.full(len(unique_terms), self.number)
        yield pa.record_batch(
            [
                segment_ids,
                unique_terms,
                np.diff(offsets),
                pa.nulls(len(unique_terms), pa.int64()),
                posting_lists,
            ],
            self.schema,
        )


def _assign_terms_to_stages(
    query_terms: DataFrame, postings: DataFrame, model: Bm25, stages: int
) -> DataFrame:
    """Return one row per ``term`` and ``bundle`` with its ``weight``, ``stage`` and matching queries (``items``)."""
    doc_frequency = F.sum("n_docs")
    rarity = F.floor(F.log(float(STAGE_RATIO), model.n_docs / doc_frequency))
    stage = F.greatest(stages - 1 - rarity, F.lit(0))
    term_stats = postings.groupBy("term").agg(
        model.weight(doc_frequency).alias("weight"), stage.alias("stage")
    )
    query_indices = F.collect_list((F.col("item") % BUNDLE_ITEMS).cast("short")).alias(
        "items"
    )
    queries_by_term = query_terms.groupBy(
        "term", integer_divide("item", BUNDLE_ITEMS).alias("bundle")
    ).agg(query_indices)
    return lookup_join(
        queries_by_term,
        term_stats.where(F.col("weight") > 0).join(query_terms, "term", "semi"),
        ["term"],
        how="inner",
    )


def _score_stage(
    bundles: DataFrame, postings: DataFrame, model: Bm25, select: int | None
) -> DataFrame:
    """Add one stage's scores to the bundles. The final stage instead returns the top ``select`` hits per query and segment."""

    def score_bundle(bundle: pa.Table, posting_lists: pa.Table) -> pa.Table:
        (bundle_row,) = bundle.to_pylist()
        documents = np.frombuffer(bundle_row["documents"], _DOCUMENT_DTYPE)
        accumulators = np.frombuffer(bundle_row["accumulators"], _ACCUMULATOR_DTYPE)
        scores = np.zeros((BUNDLE_ITEMS, len(documents)), np.int64)
        scores.put(accumulators["cell"], accumulators["score"])
        _add_contributions(scores, posting_lists, model.damping(documents["n_terms"]))
        if select:
            return _top_k_hits(
                scores, bundle_row["bundle"] * BUNDLE_ITEMS, documents["id"], select
            )
        nonzero_indices = np.flatnonzero(scores)
        accumulators = np.rec.fromarrays(
            [nonzero_indices, scores.take(nonzero_indices)], _ACCUMULATOR_DTYPE
        )
        return pa.Table.from_pylist(
            [bundle_row | {"accumulators": accumulators.tobytes()}]
        )

    # Both sides derive from the index, so rename one side's keys to avoid ambiguous column references in the cogroup.
    posting_keys = [f"at_{name}" for name in _BUNDLE_KEYS]
    postings = postings.withColumnsRenamed(
        dict(zip(_BUNDLE_KEYS, posting_keys, strict=True))
    )
    cogrouped = (
        repartition_by_key(bundles, _BUNDLE_KEYS)
        .groupBy(*_BUNDLE_KEYS)
        .cogroup(repartition_by_key(postings, posting_keys).groupBy(*posting_keys))
    )
    return cogrouped.applyInArrow(
        score_bundle, "item long, doc long, score long" if select else _BUNDLE_SCHEMA
    )


def _add_contributions(
    scores: np.ndarray, posting_lists: pa.Table, length_norms: np.ndarray
) -> None:
    data, offsets = to_bytes(posting_lists["entries"].combine_chunks())
    postings = data.view(_POSTING_DTYPE)
    offsets = offsets // _POSTING_DTYPE.itemsize
    slots = postings["slot"].astype(np.intp)
    weights = np.repeat(posting_lists["weight"].to_numpy(), np.diff(offsets))
    contributions = weights * Bm25.saturation(
        postings["tf"].astype(np.int64), length_norms[slots]
    )
    for query_indices, start, stop in zip(
        posting_lists["items"].to_pylist(), offsets[:-1], offsets[1:], strict=True
    ):
        for query_index in query_indices:
            scores[query_index][slots[start:stop]] += contributions[start:stop]


def _top_k_hits(
    scores: np.ndarray, query_offset: int, ids: np.ndarray, k: int
) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    for query_index in np.flatnonzero(scores.any(axis=1)):
        query_scores = scores[query_index]
        kth_score = np.partition(query_scores, -k)[-k] if len(query_scores) > k else 0
        candidates = np.flatnonzero(query_scores >= max(kth_score, 1))
        top_slots = candidates[
            np.lexsort((ids[candidates], -query_scores[candidates]))[:k]
        ]
        hits.append(
            np.stack(
                [
                    np.full(len(top_slots), query_offset + query_index),
                    ids[top_slots],
                    query_scores[top_slots],
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), ["item", "doc", "score"])
