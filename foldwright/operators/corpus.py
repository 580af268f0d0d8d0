"""Build a parallel corpus: translation mining, sentence alignment and text augmentation."""

from __future__ import annotations

import random
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, evaluate_once, columns, index_range
from foldwright.functions.passages import (
    extract_anchor_context,
    clause_sentences,
    detect_language,
    extract_quotes,
    lower_preserving_offsets,
    extract_anchor_words,
    punctuated_sentences,
)
from foldwright.functions.seeded import DEFAULT_SEED, seeded_hash, uniform
from foldwright.functions.text import word_count, words
from foldwright.operators.cleaning import dedupe
from foldwright.operators.joins import semi_join, lookup_join

# Bounds for a valid sentence pair: the character length of each side, and the target-to-source word count ratio.
VALID_LENGTH_RANGE = (10, 500)
VALID_RATIO_RANGE = (0.5, 3.0)


def page_quotes(pages: DataFrame, ids: Sequence[str], text: str) -> DataFrame:
    """Return one row per quotation on each page, with a 1-based ``quote_no``, ``quote_text`` and ``language``."""
    quotes = pages.select(
        *columns(ids),
        F.posexplode(extract_quotes(text)).alias("quote_no", "quote_text"),
    )
    return quotes.withColumns(
        {"quote_no": F.col("quote_no") + 1, "language": detect_language("quote_text")}
    )


def mine_translations(
    texts: DataFrame, source: str, pages: DataFrame, text: str, page_key: Sequence[str]
) -> DataFrame:
    """Join each text to its page and add the quotation near its opening words as ``mined_text``, with its ``language``.

    Texts with no matching quotation are dropped.
    """
    cited_pages = semi_join(
        pages.select(*columns([*page_key, text])), texts, page_key
    ).dropDuplicates(list(page_key))
    joined_df = lookup_join(
        texts,
        cited_pages.withColumn("_lowered", lower_preserving_offsets(text)),
        page_key,
        how="inner",
    )
    context = extract_anchor_context(extract_anchor_words(source), text, "_lowered")
    first_quote = evaluate_once(
        context, lambda passage: extract_quotes(passage, limit=1)
    )
    mined_df = joined_df.select(
        *columns(texts.columns), F.explode(first_quote).alias("mined_text")
    )
    return mined_df.where(F.col("mined_text") != "").withColumn(
        "language", detect_language("mined_text")
    )


def split_sentences(
    df: DataFrame, ids: Sequence[str], sides: dict[str, Column]
) -> DataFrame:
    """Explode named sentence arrays into rows of ``side``, 1-based ``sentence_no``, ``sentence`` and ``n_words``."""
    side_structs = F.array(
        *(
            F.struct(F.lit(side).alias("side"), array.alias("_sentences"))
            for side, array in sides.items()
        )
    )
    sentences = df.select(*columns(ids), F.inline(side_structs))
    sentences = sentences.select(
        *columns(ids),
        "side",
        F.posexplode("_sentences").alias("sentence_no", "sentence"),
    )
    return sentences.withColumns(
        {"sentence_no": F.col("sentence_no") + 1, "n_words": word_count("sentence")}
    )


def align_sentences(
    df: DataFrame,
    ids: Sequence[str],
    source: ColumnRef,
    target: ColumnRef,
    method: str = "progress",
    tolerance: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Align the clauses of a transliteration with the sentences of its translation.

    ``position`` pairs them one-to-one by index. ``progress`` iterates over both sides and pairs two sentences when
    their cumulative word count fractions differ by less than ``tolerance``; otherwise it advances the side that is
    behind. Returns ``source_no``, ``target_no``, both sentences and their word count ratio as ``length_ratio``.
    """

    @F.pandas_udf("array<array<int>>")
    def align_by_progress_udf(
        source_lengths: pd.Series, target_lengths: pd.Series
    ) -> pd.Series:
        length_pairs = zip(source_lengths, target_lengths, strict=True)
        return pd.Series(
            [
                _align_by_progress(left.tolist(), right.tolist(), tolerance)
                for left, right in length_pairs
            ]
        )

    sources = F.col("_sources")
    targets = F.col("_targets")
    alignments = {
        "progress": align_by_progress_udf(
            F.transform(sources, word_count), F.transform(targets, word_count)
        ),
        "position": F.transform(
            index_range(F.least(F.size(sources), F.size(targets))),
            lambda i: F.array(i, i),
        ),
    }

    def build_sentence_pair(index_pair: Column) -> Column:
        return F.struct(
            (index_pair[0] + 1).alias("source_no"),
            (index_pair[1] + 1).alias("target_no"),
            sources[index_pair[0]].alias("source_sentence"),
            targets[index_pair[1]].alias("target_sentence"),
        )

    sentences_df = df.select(
        *columns(ids),
        clause_sentences(source).alias("_sources"),
        punctuated_sentences(target).alias("_targets"),
    )
    pairs = sentences_df.select(
        *columns(ids), F.inline(F.transform(alignments[method], build_sentence_pair))
    )
    return pairs.withColumn(
        "length_ratio", word_count("target_sentence") / word_count("source_sentence")
    )


def build_parallel_corpus(
    documents: DataFrame, source: str, target: str, prefer: Sequence[ColumnRef]
) -> DataFrame:
    """Align document pairs and deduplicate the sentence pairs by source sentence.

    Keeps the first pair ordered by ``prefer``, then by sentence position. ``n_found`` is the number of pairs before
    deduplication, and ``passes_filter`` indicates whether the retained pair's lengths and length ratio are in range.
    """
    ids = [name for name in documents.columns if name not in (source, target)]
    pairs = dedupe(
        align_sentences(documents, ids, source, target),
        ["source_sentence"],
        [*prefer, "source_no"],
        "n_found",
    )
    length_checks = [
        F.length(side).between(*VALID_LENGTH_RANGE)
        for side in ("source_sentence", "target_sentence")
    ]
    return pairs.withColumn(
        "passes_filter",
        length_checks[0]
        & length_checks[1]
        & F.col("length_ratio").between(*VALID_RATIO_RANGE),
    )


def augment_text(
    df: DataFrame,
    ids: Sequence[str],
    text: str,
    copies: int = 1,
    dropout: float = 0.1,
    distance: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row as ``copy_no`` 0, followed by its augmented copies. Words are rejoined with single spaces.

    Two augmentations are each applied to a copy with probability 0.5: ``dropped`` removes each word with probability
    ``dropout``, except in single-word texts, and ``swapped`` swaps each position with one at most ``distance`` away.
    """
    copy_keys = [*ids, "copy_no"]
    is_augmented = F.col("copy_no") > 0

    @F.pandas_udf("array<int>")
    def swap_nearby_udf(lengths: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _swap_nearby(*row, distance)
                for row in zip(lengths.tolist(), seeds.tolist(), strict=True)
            ]
        )

    def apply_word_dropout(tokens: Column) -> Column:
        retained = F.filter(
            tokens, lambda _, i: uniform(seed, "word", *copy_keys, i) >= dropout
        )
        return F.when(F.col("dropped") & (F.size(tokens) > 1), retained).otherwise(
            tokens
        )

    variants = df.withColumn("copy_no", F.explode(F.sequence(F.lit(0), F.lit(copies))))
    variants = variants.withColumns(
        {
            augmentation: is_augmented & (uniform(seed, augmentation, *copy_keys) < 0.5)
            for augmentation in ("dropped", "swapped")
        }
    )
    retained_words = F.col("_words")
    permutation = swap_nearby_udf(
        F.when(F.col("swapped"), F.size(retained_words)).otherwise(0),
        seeded_hash(seed, "swaps", *copy_keys),
    )
    reordered_words = F.when(
        F.col("swapped"), F.transform("_order", lambda i: retained_words[i])
    ).otherwise(retained_words)
    variants = variants.withColumn(
        "_words", evaluate_once(words(text), apply_word_dropout)
    ).withColumn("_order", permutation)
    return variants.withColumn(text, F.array_join(reordered_words, " ")).drop(
        "_words", "_order"
    )


def _align_by_progress(
    source_lengths: list[int], target_lengths: list[int], tolerance: Fraction
) -> list[tuple[int, int]]:
    """Return aligned index pairs. Fractions are cross-multiplied so that comparisons with the tolerance are exact."""
    source_cumsum = list(accumulate(source_lengths))
    target_cumsum = list(accumulate(target_lengths))
    index_pairs, i, j = [], 0, 0
    while i < len(source_cumsum) and j < len(target_cumsum):
        scaled_diff = (
            source_cumsum[i] * target_cumsum[-1] - target_cumsum[j] * source_cumsum[-1]
        )
        is_close = (
            abs(scaled_diff) * tolerance.denominator
            < tolerance.numerator * source_cumsum[-1] * target_cumsum[-1]
        )
        if is_close:
            index_pairs.append((i, j))
        i = i + (is_close or scaled_diff < 0)
        j = j + (is_close or scaled_diff >= 0)
    return index_pairs


def _swap_nearby(length: int, seed: int, distance: int) -> list[int]:
    permutation = list(range(length))
    rng = random.Random(seed) if permutation else None
    for i in range(length):
        j = rng.randint(max(i - distance, 0), min(i + distance, length - 1))
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation
