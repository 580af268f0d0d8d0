"""Word-for-word translation models learned from parallel text.

These baselines depend only on Spark. Each model is a lookup table, so texts are matched to it by a join on language.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns
from foldwright.functions.text import words
from foldwright.operators.joins import semi_join, lookup_join
from foldwright.runtime import checkpoint

_ALIGNMENT_WINDOW_WORDS = 3
_PUNCTUATION = '.,;:!?"'
_EDGE_PUNCTUATION_PATTERNS = (
    f"^[{_PUNCTUATION}]*",
    f"(?<![{_PUNCTUATION}])[{_PUNCTUATION}]*+$",
)


def fit_lexicon(pairs: DataFrame) -> DataFrame:
    """Learn a ``translation`` for every word of each ``language`` from pairs of ``source`` and ``target`` text.

    Each word is aligned only to a small window of target words at the same relative position, so the cost is linear
    in the text length. Its translation is the aligned word with the highest Dice coefficient.
    """

    def tokenise(text_col: str) -> Column:
        return F.array_remove(F.transform(words(text_col), _normalize_word), "")

    def align_word(word: Column, index: Column) -> Column:
        center = F.floor((index + 0.5) / F.size("source") * F.size("target")).cast(
            "int"
        )
        start = F.greatest(center + 1 - _ALIGNMENT_WINDOW_WORDS // 2, F.lit(1))
        return F.struct(
            word.alias("word"),
            F.slice("target", start, _ALIGNMENT_WINDOW_WORDS).alias("band"),
        )

    tokenised_df = pairs.select(
        "language",
        tokenise("source").alias("source"),
        tokenise("target").alias("target"),
    )
    alignments = tokenised_df.select(
        "language", F.inline(F.transform("source", align_word))
    )
    alignments = alignments.withColumn("translation", F.explode("band"))
    alignments = checkpoint(
        alignments.groupBy("language", "word", "translation").count()
    )
    for side in ("word", "translation"):
        alignments = lookup_join(
            alignments,
            alignments.groupBy("language", side).agg(F.sum("count").alias(f"n_{side}")),
            ["language", side],
        )
    dice = 2 * F.col("count") / (F.col("n_word") + F.col("n_translation"))
    return alignments.groupBy("language", "word").agg(
        F.min_by("translation", F.struct(-dice, "translation")).alias("translation"),
        F.sum("count").alias("n_links"),
    )


def translate(
    passages: DataFrame,
    keys: Sequence[str],
    text_col: str,
    lexicon: DataFrame,
    output_col: str = "translation",
) -> DataFrame:
    """Translate each passage, identified by ``keys``, word by word using the :func:`fit_lexicon` of its ``language``.

    Adds ``output_col`` and ``untranslated_share``, the fraction of words missing from the lexicon. Those words are
    left unchanged, as is the punctuation around a word. Passages with no words or in an unsupported language pass
    through unchanged, with a null ``untranslated_share``.
    """
    passages = checkpoint(passages)
    translatable = semi_join(passages, lexicon, ["language"])
    tokens = translatable.select(
        *columns(keys),
        "language",
        F.posexplode(words(text_col)).alias("_place", "_token"),
    )
    entries = lexicon.select(
        "language", F.col("word").alias("_word"), F.col("translation").alias("_found")
    )
    joined = lookup_join(
        tokens.withColumn("_word", _normalize_word(F.col("_token"))),
        entries,
        ["language", "_word"],
    )
    prefix, suffix = (
        F.regexp_extract("_token", pattern, 0) for pattern in _EDGE_PUNCTUATION_PATTERNS
    )
    word = F.coalesce(F.concat(prefix, "_found", suffix), "_token").alias("word")
    ordered_words = F.sort_array(F.collect_list(F.struct("_place", word)))
    translated = joined.groupBy(*columns(keys)).agg(
        F.array_join(ordered_words["word"], " ").alias(output_col),
        F.avg(F.col("_found").isNull().cast("int")).alias("untranslated_share"),
    )
    return passages.join(translated, list(keys), "left").withColumn(
        output_col, F.coalesce(column(output_col), column(text_col))
    )


def _normalize_word(word: Column) -> Column:
    return F.btrim(F.lower(word), F.lit(_PUNCTUATION))
