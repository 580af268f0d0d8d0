"""Corpus-wide term statistics, vocabularies and TF-IDF weights. ``terms`` is always an array column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns
from foldwright.functions.numeric import square
from foldwright.functions.text import strip_suffixes
from foldwright.operators.ordering import top_k

_STEM_CACHE_SIZE = 200_000


def term_statistics(
    documents: DataFrame, terms: ColumnRef, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the occurrence count ``n_uses`` and document frequency ``n_docs`` per group and ``term``.

    Each document's terms are concatenated with its distinct terms before exploding, so both counts are plain
    map-side sums and no (document, term) pair is ever shuffled.
    """
    terms_df = documents.select(*columns(by), column(terms).alias("_terms"))
    exploded_terms = F.posexplode(F.concat("_terms", F.array_distinct("_terms"))).alias(
        "_place", "term"
    )
    is_occurrence = F.col("_place") < F.col("_length")
    exploded_df = terms_df.withColumn("_length", F.size("_terms")).select(
        *columns(by), "_length", exploded_terms
    )
    return exploded_df.groupBy(*columns(by), "term").agg(
        F.count_if(~is_occurrence).alias("n_docs"),
        F.count_if(is_occurrence).alias("n_uses"),
    )


def top_terms(
    documents: DataFrame, terms: ColumnRef, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent terms per group with their ``term_rank``, breaking ties lexicographically."""
    return top_k(
        term_statistics(documents, terms, by),
        [F.desc("n_uses"), "term"],
        k,
        by,
        rank="term_rank",
    )


def fit_vocabulary(
    documents: DataFrame,
    terms: ColumnRef,
    max_terms: int = 1000,
    min_docs: int = 2,
    max_share: float = 0.8,
) -> DataFrame:
    """Return the most frequent terms within the document frequency bounds, with ``term_rank`` and smoothed ``idf``."""
    num_docs = documents.count()
    eligible = term_statistics(documents, terms).where(
        F.col("n_docs").between(min_docs, max_share * num_docs)
    )
    vocabulary = top_k(
        eligible, [F.desc("n_uses"), "term"], max_terms, rank="term_rank"
    )
    return vocabulary.withColumn(
        "idf", 1 + F.ln((1 + num_docs) / (1 + F.col("n_docs")))
    )


def count_vectors(
    documents: DataFrame,
    id_cols: Sequence[str],
    terms: ColumnRef,
    vocabulary: DataFrame,
    binary: bool = False,
) -> DataFrame:
    """Return ``term_count`` and ``idf`` per document and term, for the terms in a :func:`fit_vocabulary` result."""
    occurrences = documents.select(
        *columns(id_cols), F.explode(column(terms)).alias("term")
    )
    # Safe to broadcast: the vocabulary has at most max_terms rows.
    matched_df = occurrences.join(F.broadcast(vocabulary.select("term", "idf")), "term")
    count = F.least(F.count("*"), F.lit(1)) if binary else F.count("*")
    return matched_df.groupBy(*columns(id_cols), "term").agg(
        count.alias("term_count"), F.max("idf").alias("idf")
    )


def tfidf(
    counts: DataFrame, id_cols: Sequence[str], sublinear: bool = False
) -> DataFrame:
    """Add ``tfidf`` to the result of :func:`count_vectors`, L2-normalised within each document."""
    weight = (1 + F.ln("term_count") if sublinear else F.col("term_count")) * F.col(
        "idf"
    )
    l2_norm = F.sqrt(F.sum(square(weight)).over(Window.partitionBy(*columns(id_cols))))
    return counts.withColumn("tfidf", weight / l2_norm).drop("idf")


def stem_corpus(
    documents: DataFrame,
    tokens: ColumnRef,
    stemmer: Sequence[str] | Callable[[str], str],
    output_col: str = "stemmed_text",
) -> DataFrame:
    """Add a column with each document's stemmed tokens, separated by spaces.

    ``stemmer`` is either a list of suffixes to strip in the JVM, or a callable that stems one word. A callable runs
    in a pandas UDF, and its results are cached per task.
    """
    joined_tokens = F.array_join(column(tokens), " ")
    if not callable(stemmer):
        return documents.withColumn(output_col, strip_suffixes(joined_tokens, stemmer))

    @F.pandas_udf("string")
    def stem_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cached_stem = lru_cache(_STEM_CACHE_SIZE)(stemmer)
        for texts in batches:
            yield texts.map(
                lambda text: " ".join(map(cached_stem, text.split())),
                na_action="ignore",
            )

    return documents.withColumn(output_col, stem_udf(joined_tokens))
