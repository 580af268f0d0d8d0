"""Prepare transliterated tablets and their known translations for training a translation model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import named
from foldwright.functions.passages import clause_sentences, punctuated_sentences
from foldwright.functions.text import (
    length_ratio,
    to_latin1_mojibake,
    normalize_chars,
    normalize_whitespace,
    word_count,
)
from foldwright.learning.splits import assign_curriculum_stages
from foldwright.operators.corpus import align_sentences, augment_text, split_sentences
from foldwright.operators.profiling import describe
from foldwright.operators.projection import filter_rows
from foldwright.operators.subwords import train_bpe
from foldwright.runtime import checkpoint, create_literal_df, run_concurrently, spread
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

SOURCE_COLUMN = "transliteration"
TARGET_COLUMN = "translated_text"
# Characters that are often mis-decoded as Latin-1, mapped to their ASCII replacements.
OCR_CORRECTIONS = {
    "á": "a",
    "à": "a",
    "â": "a",
    "ṭ": "t",
    "ḫ": "h",
    "ṣ": "s",
    "š": "sh",
}
# Accented vowels mapped to their unaccented forms.
VOWEL_ACCENT_MAP = {"áä": "a", "éèêë": "e", "íìîï": "i", "óòôö": "o", "úùûü": "u"}
SUBWORD_VOCABULARY_SIZE = 5000


def load_tablets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalogued tablet texts."""
    return spread(load(spark, data_dir, "tablet_texts"))


def normalise_text_columns() -> dict[str, Column]:
    """Return expressions that fix mojibake, strip accents and lowercase the source, and unescape target quotes."""
    mojibake_replacements = {
        to_latin1_mojibake(char): replacement
        for char, replacement in OCR_CORRECTIONS.items()
    }
    return {
        "source_clean": normalize_chars(
            SOURCE_COLUMN, mojibake_replacements, VOWEL_ACCENT_MAP, lower=True
        ),
        "target_clean": normalize_chars(TARGET_COLUMN, {'""': '"'}),
    }


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise encoding, accents and whitespace in the source and target texts, and add their word counts."""
    normalised = load_tablets(spark, data_dir).select(
        "text_id", *named(normalise_text_columns())
    )
    with_word_counts = normalised.withColumns(
        {f"{side}_words": word_count(f"{side}_clean") for side in ("source", "target")}
    )
    return with_word_counts.withColumn(
        "length_ratio", length_ratio("source_words", "target_words")
    )


def length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the source and target word counts of translated texts, and for their ratio."""
    lengths = _load_translated_tablets(spark, data_dir).select(
        word_count(SOURCE_COLUMN).alias("source_words"),
        word_count(TARGET_COLUMN).alias("target_words"),
    )
    lengths = checkpoint(lengths).withColumn(
        "length_ratio", length_ratio("source_words", "target_words")
    )
    return describe(lengths, lengths.columns).drop("n_null", "n_not_finite")


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text into numbered sentences: transliterations at clause markers, translations at punctuation."""
    sentences_by_side = {
        "source": clause_sentences(SOURCE_COLUMN),
        "target": punctuated_sentences(TARGET_COLUMN),
    }
    return split_sentences(
        load_tablets(spark, data_dir), ["text_id"], sentences_by_side
    )


def sentence_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align source and target sentences by their relative position within each text."""
    return align_sentences(
        load_tablets(spark, data_dir).dropna(subset=[SOURCE_COLUMN, TARGET_COLUMN]),
        ["text_id"],
        SOURCE_COLUMN,
        TARGET_COLUMN,
    )


def augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each translated text plus one noisy copy, marked with the augmentations applied."""
    augmented = augment_text(
        _load_translated_tablets(spark, data_dir), ["text_id"], SOURCE_COLUMN
    )
    augmented = augmented.select(
        "text_id", "copy_no", SOURCE_COLUMN, TARGET_COLUMN, "dropped", "swapped"
    )
    return augmented.withColumnsRenamed(
        {SOURCE_COLUMN: "source_text", TARGET_COLUMN: "target_text"}
    )


def curriculum_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank translated texts from easy to hard into three curriculum stages, by length and by length mismatch."""
    source_words = word_count(SOURCE_COLUMN) + 1
    difficulty_by_strategy = {
        "length": F.length(normalize_whitespace(SOURCE_COLUMN)),
        "complexity": F.abs(word_count(TARGET_COLUMN) - source_words) / source_words,
    }
    stages = assign_curriculum_stages(
        _load_translated_tablets(spark, data_dir), ["text_id"], difficulty_by_strategy
    )
    return stages.select("strategy", "text_id", "difficulty", "sort_position", "stage")


def subword_merges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a BPE model on all transliterations and return its ordered merges. Also writes the vocabulary."""
    outputs = OutputStore(spark, out_dir)
    model = train_bpe(
        load_tablets(spark, data_dir), SOURCE_COLUMN, SUBWORD_VOCABULARY_SIZE
    )
    merge_rows = [(merge_no, *merge) for merge_no, merge in enumerate(model.merges, 1)]
    merges = create_literal_df(
        spark,
        merge_rows,
        "merge_no int, left_symbol string, right_symbol string, pair_count bigint",
    )
    vocabulary = create_literal_df(
        spark, model.vocabulary.items(), "token string, token_id int"
    )
    return run_concurrently(
        lambda: outputs.table("merges", merges),
        lambda: outputs.table("vocabulary", vocabulary),
    )[0]


def _load_translated_tablets(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_rows(
        load_tablets(spark, data_dir), non_blank=[SOURCE_COLUMN, TARGET_COLUMN]
    )
