"""Generate labelled training samples (``value``, ``is_random``) for the secret scanner when a corpus has none."""

from __future__ import annotations

import re
import string
import sysconfig
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import evaluate_once, constant, index_range
from foldwright.functions.seeded import DEFAULT_SEED, seeded_hash
from foldwright.llm.frames import to_valid_text
from foldwright.llm.secret_scan import ALPHABET
from foldwright.runtime import create_literal_df

# Character sets commonly used for API keys and tokens.
_KEY_ALPHABETS = (
    string.hexdigits[:16],
    string.hexdigits[:16].upper(),
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    ALPHABET[:64],
    ALPHABET[:62] + "_-",
)
_MAX_IDENTIFIER_PARTS = 5


def build_corpus_samples(
    docs: DataFrame,
    text: str = "text",
    max_documents: int = 1000,
    max_pairs: int = 40_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the output of :func:`build_default_samples` plus identifiers built from the corpus's word bigrams.

    These identifiers prevent long words in the corpus's languages from being misclassified as keys. At most
    ``max_pairs`` are generated, from a seeded sample of at most ``max_documents`` distinct texts.
    """
    texts = docs.select(to_valid_text(text).alias("text")).withColumn(
        "draw", seeded_hash(seed, "secret sample", "text")
    )
    sampled_hashes = (
        texts.select("draw").distinct().orderBy("draw").limit(max_documents)
    )
    sampled_texts = (
        texts.join(F.broadcast(sampled_hashes), "draw").select("text").distinct()
    )
    # Match whole words only, so that fragments of keys in the corpus are not learned as negative samples.
    word_pattern = r"(?<![A-Za-z0-9+/])(?:[A-Za-z][a-z]+|[A-Z]{2,12})(?![A-Za-z0-9+/])"
    words = sampled_texts.select(
        F.regexp_extract_all("text", F.lit(word_pattern), 0).alias("first")
    )
    words = words.withColumn("second", F.slice("first", 2, F.size("first")))
    pairs = words.select(F.inline(F.arrays_zip("first", "second"))).dropna().distinct()
    pairs = (
        pairs.withColumn("draw", seeded_hash(seed, "word pair", "first", "second"))
        .orderBy("draw")
        .limit(max_pairs)
    )
    pairs = pairs.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    corpus_samples = pairs.select(
        _build_identifier(F.array(F.lower("first"), F.lower("second"))), F.lit(False)
    )
    return build_default_samples(docs.sparkSession, seed=seed).union(corpus_samples)


def build_default_samples(
    spark: SparkSession, size: int = 40_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build training samples suitable for a corpus in any writing system.

    The positives are ``size`` random keys over common alphabets. The negatives are identifiers from the Python standard
    library, plus ``size`` synthetic identifiers and paths that combine their words with acronyms and numbers.
    """
    names, words = _load_stdlib_vocabulary()
    row_seeds = spark.range(size).select(
        seeded_hash(seed, "stock sample", "id").alias("draw")
    )

    def random_part(index: Column) -> Column:
        part_seed = F.xxhash64("draw", index)
        acronym = _random_string(
            F.lit(string.ascii_uppercase),
            _random_int(part_seed, "length", 3) + 2,
            part_seed,
        )
        word = F.get(
            constant(words, "array<string>"), _random_int(part_seed, "word", len(words))
        )
        kind = _random_int(part_seed, "kind", 12)
        return (
            F.when(kind == 0, acronym)
            .when(kind == 1, _random_int(part_seed, "number", 130).cast("string"))
            .otherwise(word)
        )

    parts = F.transform(
        index_range(_random_int(F.col("draw"), "parts", _MAX_IDENTIFIER_PARTS - 1) + 2),
        random_part,
    )
    alphabet = _random_choice([F.lit(alphabet) for alphabet in _KEY_ALPHABETS])
    by_label = F.create_map(
        F.lit(False),
        _build_identifier(parts),
        F.lit(True),
        _random_string(alphabet, F.lit(20), F.col("draw")),
    )
    synthetic = row_seeds.select(F.explode(by_label).alias("is_random", "value"))
    return create_literal_df(
        spark, [(name, False) for name in names], "value string, is_random boolean"
    ).unionByName(synthetic)


@cache
def _load_stdlib_vocabulary() -> tuple[list[str], list[str]]:
    """Return the identifiers defined in top-level stdlib modules and their words, with one entry per occurrence."""
    definition_pattern = (
        r"(?m)^\s*(?:(?:def|class) |self\.(?=\w+ =)|(?=\w+ = ))([A-Za-z_]\w+)"
    )
    sources = (
        path.read_text("latin-1")
        for path in Path(sysconfig.get_path("stdlib")).glob("*.py")
    )
    names = sorted(
        {
            name
            for source in sources
            for name in re.findall(definition_pattern, source, re.ASCII)
        }
    )
    return names, [
        word.lower()
        for name in names
        for word in re.findall("[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])", name)
    ]


def _build_identifier(parts: Column) -> Column:
    number = _random_int(F.col("draw"), "number", 2100)
    date = F.date_add(F.make_date(F.lit(1990), F.lit(1), F.lit(1)), number * 7)

    def join_parts(parts: Column) -> Column:
        capitalised = F.transform(
            parts, lambda part: F.overlay(part, F.upper(F.left(part, F.lit(1))), 1)
        )
        camel = F.concat_ws(
            "", parts[0], F.slice(capitalised, 2, _MAX_IDENTIFIER_PARTS)
        )
        snake = F.concat_ws("_", parts)
        return _random_choice(
            [
                F.concat_ws("", parts),
                F.initcap(F.concat_ws("", parts)),
                F.upper(F.concat_ws("", parts)),
                camel,
                F.concat_ws("", capitalised),
                F.concat_ws("", F.lit("_"), capitalised),
                snake,
                F.upper(snake),
                F.concat(snake, number),
                F.concat_ws("-", parts),
                F.concat_ws("-", capitalised),
                F.concat_ws("-", date, parts),
                F.concat_ws("/", F.lit(""), parts, number),
            ]
        )

    return evaluate_once(parts, join_parts)


def _random_string(alphabet: Column, length: Column, seed: Column) -> Column:
    def build_string(chars: Column) -> Column:
        def random_char(index: Column) -> Column:
            return F.substring(chars, _random_int(seed, index, F.length(chars)) + 1, 1)

        return F.array_join(F.transform(index_range(length), random_char), "")

    return evaluate_once(alphabet, build_string)


def _random_choice(options: list[Column]) -> Column:
    return F.elt(_random_int(F.col("draw"), "option", len(options)) + 1, *options)


def _random_int(seed: Column, salt: Column | str, upper_bound: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(upper_bound)).cast("int")
