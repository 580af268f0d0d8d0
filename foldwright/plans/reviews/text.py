"""Text cleaning, term counts and vectorisation for deduplicated shop reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.bins import bands
from foldwright.functions.columns import named
from foldwright.functions.fields import fill_template, truncate_text
from foldwright.functions.numeric import percent
from foldwright.functions.text import (
    char_ngrams,
    clean_text,
    has_text,
    remove_stopwords,
    normalize_whitespace,
    text_stats,
    tokens,
    word_ngrams,
)
from foldwright.operators.ordering import top_k
from foldwright.operators.projection import filter_rows
from foldwright.operators.reshape import stack
from foldwright.operators.terms import (
    count_vectors,
    fit_vocabulary,
    stem_corpus,
    tfidf,
    top_terms,
)
from foldwright.runtime import checkpoint, repartition_by_key
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import deduplicate_scan, load

REVIEW_KEY = ("review_id", "order_id")
MESSAGE_COLUMN = "review_comment_message"
# Frequent Portuguese words that carry no sentiment. Negations are deliberately omitted from this list.
STOP_WORDS = ("que", "com", "para", "uma", "foi", "mas", "por", "muito", "prazo")
# Portuguese suffixes removed by stemming.
SUFFIXES = ("ções", "mente", "ando", "inho", "ção", "ado", "os", "as", "ar", "o", "a")
NUM_TOP_TERMS = 20
NEGATIVE_RATINGS = (1, 2)
TICKET_SUBJECT = "Order {order_id}, {review_score} of 5: {opening}"
SUBJECT_CHARS = 60


def load_distinct_reviews(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load deduplicated reviews with their key, message and ``extra_cols``."""
    return deduplicate_scan(
        load(spark, data_dir, "order_reviews").select(
            *REVIEW_KEY, MESSAGE_COLUMN, *extra_cols
        ),
        REVIEW_KEY,
    )


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's length statistics and strip its URLs, dates, prices, numbers and punctuation."""
    return load_distinct_reviews(spark, data_dir).select(
        *REVIEW_KEY,
        *named(text_stats(MESSAGE_COLUMN)),
        clean_text(MESSAGE_COLUMN).alias("clean_text"),
    )


def stemmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise and stem each message, removing stop words but keeping negations."""
    tokens_df = load_distinct_reviews(spark, data_dir).select(
        *REVIEW_KEY, remove_stopwords(tokens(MESSAGE_COLUMN), STOP_WORDS).alias("words")
    )
    return stem_corpus(tokens_df, "words", SUFFIXES).select(
        *REVIEW_KEY, "stemmed_text", F.size("words").alias("n_stems")
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words for each sentiment: negative, neutral and positive."""
    sentiment = bands("review_score", [3, 4], ["negative", "neutral", "positive"])
    rated_df = (
        load_distinct_reviews(spark, data_dir, "review_score")
        .dropna(subset="review_score")
        .withColumn("sentiment", sentiment)
    )
    top_terms_df = top_terms(
        rated_df,
        remove_stopwords(tokens(MESSAGE_COLUMN), STOP_WORDS),
        NUM_TOP_TERMS,
        ["sentiment"],
    )
    top_terms_df = top_terms_df.select(
        "sentiment", "term_rank", "term", "n_uses", "n_docs"
    )
    return top_terms_df.withColumnsRenamed(
        {"term_rank": "word_rank", "term": "word", "n_docs": "n_reviews"}
    )


def tfidf_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute term counts and TF-IDF weights per review over a pruned vocabulary of unigrams and bigrams.

    Also writes the vocabulary and the terms with the highest mean weight.
    """
    outputs = OutputStore(spark, out_dir)
    tokens_df = load_distinct_reviews(spark, data_dir).select(
        *REVIEW_KEY, tokens(MESSAGE_COLUMN, min_length=2).alias("words")
    )
    documents = checkpoint(tokens_df).where(F.size("words") > 0)
    terms = word_ngrams("words", [1, 2])
    vocabulary = outputs.table("vocabulary", fit_vocabulary(documents, terms))
    tfidf_df = checkpoint(
        tfidf(
            count_vectors(
                repartition_by_key(documents, REVIEW_KEY), REVIEW_KEY, terms, vocabulary
            ),
            REVIEW_KEY,
            sublinear=True,
        )
    )
    term_means = tfidf_df.groupBy("term").agg(F.sum("tfidf").alias("total"))
    term_means = term_means.select(
        "term",
        (F.col("total") / documents.agg(F.count("*")).scalar()).alias("mean_tfidf"),
    )
    outputs.csv(
        "top_terms", top_k(term_means, [F.desc("mean_tfidf"), "term"], NUM_TOP_TERMS)
    )
    return tfidf_df


def char_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most frequent character n-grams across words (``char``) and within words (``char_wb``)."""
    texts = load_distinct_reviews(spark, data_dir).select(
        normalize_whitespace(F.lower(MESSAGE_COLUMN)).alias("text")
    )
    documents = checkpoint(texts).where(F.col("text") != "")
    analyzers = {
        "char": char_ngrams("text", [2, 3, 4]),
        "char_wb": char_ngrams("text", [3, 4, 5], word_bounded=True),
    }
    vocabularies = {
        name: fit_vocabulary(documents, ngrams, max_terms=2000, max_share=0.9)
        for name, ngrams in analyzers.items()
    }
    ngrams_df = stack(vocabularies, "kind").select(
        "kind", "term_rank", "term", "n_docs", "n_uses", "idf"
    )
    return ngrams_df.withColumnsRenamed({"term_rank": "gram_rank", "term": "gram"})


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, percentage with a message and mean message lengths for each rating."""
    length_aggs = {
        f"mean_{name.removeprefix('n_')}": F.avg(
            F.when(has_text(MESSAGE_COLUMN), length)
        )
        for name, length in text_stats(MESSAGE_COLUMN).items()
    }
    count_aggs = {
        "n_reviews": F.count("*"),
        "with_text_pct": percent(F.count_if(has_text(MESSAGE_COLUMN)), F.count("*")),
    }
    return (
        load_distinct_reviews(spark, data_dir, "review_score")
        .groupBy("review_score")
        .agg(*named(count_aggs | length_aggs))
    )


def complaint_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a help-desk ticket (short ``subject``, full-text ``body``) for each negative review with a message."""
    reviews = load_distinct_reviews(spark, data_dir, "review_score")
    complaints = filter_rows(
        reviews, among={"review_score": NEGATIVE_RATINGS}, non_blank=[MESSAGE_COLUMN]
    )
    tickets = complaints.withColumn(
        "body", normalize_whitespace(MESSAGE_COLUMN)
    ).withColumn("opening", truncate_text("body", SUBJECT_CHARS))
    return tickets.select(
        *REVIEW_KEY,
        "review_score",
        fill_template(TICKET_SUBJECT).alias("subject"),
        "body",
    )
