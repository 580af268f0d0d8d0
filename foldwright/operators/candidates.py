"""Score candidate texts and select one answer from the outputs of several models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns
from foldwright.functions.numeric import all_of, row_sum
from foldwright.functions.text import word_count, word_ngrams, words
from foldwright.operators.joins import with_group_aggregates
from foldwright.runtime import repartition_by_key

SCORE_TOLERANCE = 1e-9


def bleu(
    df: DataFrame,
    keys: Sequence[str],
    reference: str,
    candidate: str,
    max_order: int = 4,
) -> DataFrame:
    """Compute sentence-level ``bleu`` for each row, identified by ``keys``, on lowercased whitespace-separated tokens.

    No smoothing is applied, so a row scores 0 if any n-gram order has no matches. The texts are shuffled once, and
    their n-grams are then matched within each partition.
    """
    orders = range(1, max_order + 1)
    sides = {"_candidate": candidate, "_truth": reference}
    tokens_df = repartition_by_key(df, keys).select(
        *columns(keys),
        *(words(F.lower(column(text))).alias(side) for side, text in sides.items()),
    )
    with_lengths = tokens_df.withColumns(
        {f"{side}_length": F.size(side) for side in sides}
    )
    group_cols = [*columns(keys), "_candidate_length", "_truth_length"]
    ngram_structs = [
        F.struct(
            F.lit(side).alias("_side"),
            F.lit(order).alias("_order"),
            word_ngrams(side, [order]).alias("_grams"),
        )
        for side in sides
        for order in orders
    ]
    ngrams_df = with_lengths.select(
        *group_cols, F.inline(F.array(*ngram_structs))
    ).select(*group_cols, "_side", "_order", F.explode_outer("_grams").alias("_gram"))
    ngram_counts = [
        F.count(F.when(F.col("_side") == side, F.col("_gram"))) for side in sides
    ]
    clipped_counts_df = ngrams_df.groupBy(*group_cols, "_order", "_gram").agg(
        F.least(*ngram_counts).alias("_matches")
    )

    candidate_length = F.col("_candidate_length")
    match_counts = {
        order: F.sum(F.when(F.col("_order") == order, F.col("_matches")))
        for order in orders
    }
    log_precision = (
        row_sum(
            F.ln(F.try_divide(count, candidate_length - order + 1))
            for order, count in match_counts.items()
        )
        / max_order
    )
    log_brevity_penalty = F.least(
        1 - F.try_divide("_truth_length", candidate_length), F.lit(0.0)
    )
    score = F.when(
        all_of(count > 0 for count in match_counts.values()),
        F.exp(log_precision + log_brevity_penalty),
    ).otherwise(0.0)
    return (
        clipped_counts_df.groupBy(*group_cols)
        .agg(score.alias("bleu"))
        .select(*columns(keys), "bleu")
    )


def majority_vote(
    df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str]
) -> DataFrame:
    """Return the most frequent non-null value per key as ``winner``, breaking ties by ascending ``order``.

    ``n_rows`` counts the rows per key, ``n_given`` those with a non-null value and ``n_votes`` those with the winner.
    """
    has_value = column(value).isNotNull()
    vote_counts_df = df.groupBy(*columns([*keys, value])).agg(
        F.count("*").alias("_votes"), F.min(F.struct(*columns(order))).alias("_first")
    )
    votes = F.when(has_value, F.col("_votes")).otherwise(0)
    return vote_counts_df.groupBy(*columns(keys)).agg(
        F.min_by(column(value), F.struct(-votes, "_first")).alias("winner"),
        F.sum("_votes").alias("n_rows"),
        F.sum(votes).alias("n_given"),
        F.max(votes).alias("n_votes"),
    )


def select_best_candidate(
    candidates: DataFrame, keys: Sequence[str], text: str, order: str, score: str
) -> DataFrame:
    """Select one text per key with each of six strategies, breaking ties by ascending ``order``.

    ``by_first``, ``by_vote``, ``by_longest`` and ``by_shortest`` hold the first, most frequent, longest and shortest
    text. ``by_median`` has the word count closest to the median, and ``by_score`` the highest non-null ``score``.
    """

    def select_by(*criteria: Column, condition: Column | None = None) -> Column:
        sort_key = F.struct(*criteria, column(order))
        return F.min_by(
            column(text), sort_key if condition is None else F.when(condition, sort_key)
        )

    with_word_counts = candidates.withColumn("_words", word_count(text))
    # Spark's exact median stores one entry per distinct word count, regardless of the number of candidates.
    with_group_stats = with_group_aggregates(
        with_word_counts,
        keys,
        {"_median": F.median("_words"), "_top": F.max(column(score))},
    )
    selected_df = with_group_stats.groupBy(*columns(keys)).agg(
        F.count("*").cast("int").alias("n_candidates"),
        select_by().alias("by_first"),
        select_by(-F.length(column(text))).alias("by_longest"),
        select_by(F.length(column(text))).alias("by_shortest"),
        select_by(F.abs(F.col("_words") - F.col("_median"))).alias("by_median"),
        select_by(condition=column(score) >= F.col("_top") - SCORE_TOLERANCE).alias(
            "by_score"
        ),
    )
    votes_df = majority_vote(candidates, keys, text, [order]).select(
        *columns(keys), F.col("winner").alias("by_vote")
    )
    return selected_df.join(votes_df, list(keys))
