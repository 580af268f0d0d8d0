"""Mine tablet translations from scanned publications."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.passages import (
    DEFAULT_LANGUAGE,
    LANGUAGE_HINTS,
    detect_language,
)
from foldwright.functions.text import has_text
from foldwright.learning.splits import TRAIN, VALID
from foldwright.learning.translation import fit_lexicon, translate
from foldwright.operators import corpus
from foldwright.operators.candidates import bleu
from foldwright.operators.mentions import mention_join
from foldwright.operators.reshape import stack
from foldwright.plans.corpus.texts import (
    SOURCE_COLUMN,
    TARGET_COLUMN,
    normalise_text_columns,
    load_tablets,
)
from foldwright.runtime import checkpoint, parallel_map, run_concurrently, spread
from foldwright.sources import schemas
from foldwright.sources.files import escape_glob
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import deduplicate_scan, load, read_csv

PAGE_KEY = ("pdf_name", "page_no")
ITEM_KEY = ("origin", "item_id")
# Shorter source fragments are not worth searching for.
MIN_SOURCE_LENGTH = 10
MIN_TRANSLATED_LENGTH = 5
# Hold out 15% of the sentence pairs to validate the translations.
VALID_CYCLE, VALID_REMAINDERS = 20, (3, 4, 5)
# Roughly the size of one page. Smaller input splits would mostly contain partial records.
MIN_PAGE_SPLIT_BYTES = 4096


def find_first_mentions(texts: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each labelled text that meets the minimum length to the first page mentioning its label, if any."""
    eligible_texts = texts.where(
        (F.col("catalog_label") != "") & (F.length(SOURCE_COLUMN) >= MIN_SOURCE_LENGTH)
    )
    return mention_join(
        eligible_texts, "catalog_label", spread(pages), "page_text", PAGE_KEY
    )


def mine(texts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the texts whose first mention yields a translation, with ``mined_text`` and ``language`` columns."""
    return corpus.mine_translations(
        find_first_mentions(texts, pages), SOURCE_COLUMN, pages, "page_text", PAGE_KEY
    )


def load_pages(
    spark: SparkSession, csv_file: str, out_dir: str | None = None
) -> DataFrame:
    """Load a single CSV file of scanned pages, of any size, reading its splits in parallel on all cores.

    Writes all loaded rows and the row count. Returns each distinct page with its text, length and number of copies.
    """
    outputs = OutputStore(spark, out_dir)
    raw_pages = read_csv(
        spark,
        escape_glob(csv_file),
        schemas.PUBLICATION_PAGES_SCHEMA,
        smallest_piece=MIN_PAGE_SPLIT_BYTES,
    )
    pages = outputs.table("publication_pages", raw_pages)
    outputs.json("rows_loaded", pages.agg(F.count("*").alias("n_rows")))
    distinct_pages = pages.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("n_copies"), F.max("page_text").alias("page_text")
    )
    return distinct_pages.select(
        *PAGE_KEY,
        "n_copies",
        F.length("page_text").cast("bigint").alias("n_chars"),
        "page_text",
    )


def label_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first scanned page that mentions each catalogued text's label."""
    return find_first_mentions(
        load_tablets(spark, data_dir), _load_pages(spark, data_dir)
    ).select("text_id", "catalog_label", *PAGE_KEY)


def page_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quoted passages from each scanned page as candidate translations, with their language."""
    return corpus.page_quotes(
        deduplicate_scan(_load_pages(spark, data_dir), PAGE_KEY), PAGE_KEY, "page_text"
    )


def mined_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text, extract the quotation near its opening words on the first page that mentions it."""
    return mine(load_tablets(spark, data_dir), _load_pages(spark, data_dir)).select(
        "text_id", *PAGE_KEY, "mined_text", "language"
    )


def reconstruct(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a sentence-aligned parallel corpus from seed and mined translations, preferring seed rows on duplicates.

    Reads ``texts.csv`` and ``pages.csv``. Writes the mined translations, the corpus and a summary.
    """
    outputs = OutputStore(spark, out_dir)
    texts, pages = run_concurrently(
        lambda: checkpoint(
            spread(read_csv(spark, f"{csv_dir}/texts.csv", schemas.TABLET_TEXTS_SCHEMA))
        ),
        lambda: checkpoint(
            spread(
                read_csv(
                    spark, f"{csv_dir}/pages.csv", schemas.PUBLICATION_PAGES_SCHEMA
                )
            )
        ),
    )
    mined = outputs.table(
        "mined_translations", mine(texts, pages).drop("catalog_label", TARGET_COLUMN)
    )
    seed = texts.dropna(subset=TARGET_COLUMN).select(
        "text_id", *normalise_text_columns().values(), F.lit(DEFAULT_LANGUAGE)
    )
    dfs_by_origin = {
        "seed": seed,
        "mined": mined.select("text_id", SOURCE_COLUMN, "mined_text", "language"),
    }
    documents = _union_with_origin(
        dfs_by_origin, "text_id", "source", "target", "language"
    )

    seed_first_order = [F.col("origin") != "seed", "text_id"]
    pairs = checkpoint(
        corpus.build_parallel_corpus(
            documents, "source", "target", prefer=seed_first_order
        )
    )
    result = pairs.select(
        "source_sentence",
        "target_sentence",
        "origin",
        "text_id",
        "language",
        "length_ratio",
        "passes_filter",
    )
    summary = pairs.groupBy("origin", "language").agg(
        F.count("*").alias("n_pairs"),
        F.sum(F.col("n_found") - 1).alias("n_duplicates_removed"),
    )
    run_concurrently(
        lambda: outputs.csv("corpus", result),
        lambda: outputs.json("corpus_summary", summary),
    )
    return result


def batch_translate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Translate all source sentences and mined quotations into English, using one model per language.

    Each model is a word lexicon, fitted on the training pairs and saved separately. English and very short texts pass
    through unchanged. Also writes the text count per language and the mean BLEU score on the validation pairs.
    """
    outputs = OutputStore(spark, out_dir)
    is_validation = F.pmod("pair_id", F.lit(VALID_CYCLE)).isin(*VALID_REMAINDERS)
    key_columns = {
        "origin": F.when(is_validation, VALID).otherwise(TRAIN),
        "item_id": F.col("pair_id"),
    }
    pairs = spread(load(spark, data_dir, "sentence_pairs")).withColumns(key_columns)
    non_blank_pairs = pairs.where(has_text("source_text") & has_text("target_text"))
    lexicons = checkpoint(
        fit_lexicon(_select_non_english_pairs(non_blank_pairs.where(~is_validation)))
    )

    def save_model(language: str) -> DataFrame:
        return outputs.table(
            f"models/{language}", lexicons.where(F.col("language") == language)
        )

    models = stack(parallel_map(save_model, LANGUAGE_HINTS))
    mined = mined_translations(spark, data_dir).select(
        F.lit("mined"), "text_id", "mined_text"
    )
    texts = (
        pairs.select(*ITEM_KEY, "source_text")
        .union(mined)
        .withColumn("detected", detect_language("source_text"))
    )
    model_inputs = texts.withColumn(
        "language",
        F.when(F.length("source_text") >= MIN_TRANSLATED_LENGTH, F.col("detected")),
    )
    translated = translate(
        model_inputs, ITEM_KEY, "source_text", models, "english_text"
    )
    output_rows = translated.select(
        *ITEM_KEY, "source_text", F.col("detected").alias("language"), "english_text"
    )
    result = outputs.table("translations", output_rows)

    scores = bleu(
        non_blank_pairs.where(is_validation).join(result, list(ITEM_KEY)),
        ITEM_KEY,
        "target_text",
        "english_text",
    )
    validation_score = scores.agg(
        F.count("*").alias("n_pairs"), F.avg("bleu").alias("mean_bleu")
    )
    run_concurrently(
        lambda: outputs.json("validation_score", validation_score),
        lambda: outputs.json("texts_per_language", result.groupBy("language").count()),
    )
    return result


def _select_non_english_pairs(pairs: DataFrame) -> DataFrame:
    """Label pairs with their recorded language, or else the detected one. Drop English pairs, which add no signal."""
    language = F.coalesce("source_language", detect_language("source_text"))
    non_english_pairs = pairs.where("source_text != target_text")
    return non_english_pairs.select(language, "source_text", "target_text").toDF(
        "language", "source", "target"
    )


def _union_with_origin(
    dfs_by_origin: Mapping[str, DataFrame], *column_names: str
) -> DataFrame:
    """Union DataFrames by column position under ``column_names``, adding an ``origin`` column."""
    return stack(
        {origin: df.toDF(*column_names) for origin, df in dfs_by_origin.items()},
        "origin",
    )


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "publication_pages")
