"""Jobs that run each operator with production settings on a directory of tables such as ``documents`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm import secret_scan
from foldwright.llm.frames import to_valid_text, word_count
from foldwright.llm.jaccard import jaccard_components
from foldwright.llm.language import (
    MAX_MATRIX_CELLS,
    fit_language_model,
    identify_language,
)
from foldwright.llm.lexical_search import bm25_search
from foldwright.llm.mixing import mix_sources
from foldwright.llm.packing import pack_best_fit, split_into_pieces, shard_count
from foldwright.llm.page_diff import extract_main_text
from foldwright.llm.prefix_trie import prefix_trie, with_ending_digests
from foldwright.llm.quality import fit_quality_model, score_quality
from foldwright.llm.search import quantize, top_k_search
from foldwright.llm.secret_samples import build_corpus_samples
from foldwright.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)
from foldwright.llm.token_store import read_token_store, write_token_store
from foldwright.llm.tokenizing import encode, vocabulary_path
from foldwright.llm.warc import parse_records, resolve_revisits
from foldwright.llm.warc_files import attach_payloads, read_warc
from foldwright.runtime import checkpoint, spread
from foldwright.sources.files import exists
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID, PACKING_END_ID = 2, 1
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 2048
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_PASSES = 2
QUERY_STRIDE = 50
NEIGHBORS = 5
QUANTIZATION_SCALE = 256
MATCHES_PER_ITEM = 50


def revisit_resolution(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Resolve each not-modified revisit in a directory of WARC files to its original response, with headers and body."""
    return attach_payloads(
        resolve_revisits(parse_records(read_warc(spark, warc_dir)))
    ).drop("original_location")


def build_secret_model(docs: DataFrame, data_dir: str) -> secret_scan.SecretModel:
    """Fit the secret model on the corpus, plus ``value`` and ``is_random`` from ``secret_samples`` if it exists."""
    samples = build_corpus_samples(docs)
    if exists(docs.sparkSession, f"{data_dir}/secret_samples.parquet"):
        custom_samples = load(docs.sparkSession, data_dir, "secret_samples")
        samples = samples.union(
            custom_samples.select("value", F.col("is_random").cast("boolean"))
        )
    return secret_scan.fit_secret_model(samples)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document, with a digest of the spans matched by the fixed patterns."""
    docs = _documents(spark, data_dir, "text")
    scanned = secret_scan.find_secrets(docs, build_secret_model(docs, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    fixed_kinds = secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        F.sha2(format_spans(filter_spans(*fixed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_spans(secret_scan.RANDOM)).cast("long").alias("n_random"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        load(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents, then compute metrics and a keep decision for every document."""
    model = fit_quality_model(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )
    scored = score_quality(_documents(spark, data_dir, "text"), model)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "p_quality")


def token_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to an indexed token store, then read each back by key with a checksum of its token ids."""
    store_path = OutputStore(spark, out_dir).path("token_store")
    write_token_store(
        load(spark, data_dir, "documents"),
        store_path,
        vocabulary_path(BYTE_VOCABULARY),
        STORE_END_ID,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", _ids_checksum()
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence, with a checksum of its token ids."""
    encoded = encode(
        _documents(spark, data_dir, "text"),
        vocabulary_path(WORD_VOCABULARY),
        end_id=PACKING_END_ID,
    )
    chunks = split_into_pieces(encoded, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", _ids_checksum()
    )
    return pack_best_fit(
        chunks,
        SEQUENCE_TOKENS,
        ["doc_id", "piece"],
        shard_count(load(spark, data_dir, "documents")),
    )


def language_predictions(
    spark: SparkSession, data_dir: str, max_cells: int = MAX_MATRIX_CELLS
) -> DataFrame:
    """Fit a language classifier on 80% of the documents and predict on all; ``held_out`` flags the other 20%."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _documents(spark, data_dir, "text", "lang").withColumn("held_out", held_out)
    model = fit_language_model(docs.where(~F.col("held_out")), max_cells=max_cells)
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by inner product of the quantized vectors."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", QUANTIZATION_SCALE)
    )
    vectors = checkpoint(vectors.toDF("vec_id", "vector"))
    return top_k_search(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBORS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix sized at 150% of the corpus, in at most two epochs."""
    sizes = load(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed = mix_sources(checkpoint(sizes), MIX_WEIGHTS, "size", MIX_BUDGET, MIX_PASSES)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def token_budget_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, flag those over 2,048, and report how many characters fit within that limit."""
    token_counts = prefix_token_counts(
        _documents(spark, data_dir, "text"), vocabulary_path(WORD_VOCABULARY)
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(to_valid_text("text")).cast("long").alias("n_bytes"),
        total_tokens("prefix_counts").alias("n_tokens"),
        (total_tokens("prefix_counts") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within("prefix_counts", TOKEN_LIMIT)
        .cast("long")
        .alias("chars_within_limit"),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with its members and the bytes saved by sharing it."""
    return with_ending_digests(prefix_trie(load(spark, data_dir, "conversations")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page as a single line, removing the site template and boilerplate."""
    extracted = extract_main_text(
        load(spark, data_dir, "pages").select("page_id", "url", "html"), separator=" "
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_lines", "n_shared_lines"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item, as candidates for contamination."""
    return bm25_search(
        load(spark, data_dir, "benchmark"),
        load(spark, data_dir, "documents"),
        MATCHES_PER_ITEM,
    )


def _documents(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return spread(load(spark, data_dir, "documents").select("doc_id", *cols), "doc_id")


def _ids_checksum() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")
