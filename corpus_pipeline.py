"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. :func:`run` materializes each result as Parquet to avoid recomputing stages.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm import jobs
from foldwright.llm.frames import to_valid_text, row_as_struct, word_count
from foldwright.llm.jaccard import drop_near_duplicates
from foldwright.llm.language import fit_language_model, filter_by_language
from foldwright.llm.mixing import mix_sources, resample_documents
from foldwright.llm.packing import pack_documents
from foldwright.llm.secret_scan import find_secrets
from foldwright.llm.tokenizing import vocabulary_path
from foldwright.runtime import spread
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents it cannot confidently classify.

    Null texts and texts with no letters are dropped. Unlabelled documents are kept if their language is recognised.
    If no document is labelled, all documents containing a letter are kept and a warning is issued. Duplicate rows
    are kept or dropped together, and long texts are classified without truncation.
    """
    docs = spread(docs, "doc_id")
    model = fit_language_model(docs)
    if model.languages:
        return filter_by_language(docs, model)
    warnings.warn(
        "no document has a language to learn from, so none is dropped for its language",
        stacklevel=2,
    )
    return docs.where(to_valid_text("text").rlike(r"\pL"))


def keep_one_per_duplicate_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster.

    Texts with no words never match and are kept. Rows with a null id are dropped, and duplicate ids are kept once.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update ``n_chars``.

    Documents without secrets, including null and empty texts, are unchanged. Duplicate rows are preserved.
    """
    input_df = spread(docs, "doc_id").select(row_as_struct(docs), "text")
    scanned_df = find_secrets(input_df, jobs.build_secret_model(docs, sf_dir))
    n_chars = F.length("redacted").cast(docs.schema["n_chars"].dataType)
    redacted_row = (
        F.col("row").withField("text", F.col("redacted")).withField("n_chars", n_chars)
    )
    return scanned_df.select(
        F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents so that each source reaches its target share of the word count.

    Texts with no words are dropped. Null is treated as a separate source, and duplicate rows are sampled as
    distinct documents.
    """
    sized_df = docs.select(
        row_as_struct(docs), "doc_id", "source", word_count("text").alias("size")
    )
    mixed_df = mix_sources(
        sized_df, jobs.MIX_WEIGHTS, "size", jobs.MIX_BUDGET, jobs.MIX_PASSES
    )
    return resample_documents(mixed_df).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Every copy of an upsampled document is packed. A null or empty text yields only the end-of-document token.
    """
    vocab_path = vocabulary_path(jobs.WORD_VOCABULARY)
    return pack_documents(
        spread(docs, "doc_id"), vocab_path, jobs.SEQUENCE_TOKENS, jobs.PACKING_END_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_duplicate_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, writing each result to ``out_dir`` under its name."""
    output_store = OutputStore(spark, out_dir)
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_store.table(name, stage(spark, docs, sf_dir))
    return docs
