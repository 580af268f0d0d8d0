"""Review sentiment classifiers trained on labels derived from ratings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.bins import map_values
from foldwright.functions.columns import named
from foldwright.functions.dates import month_start, strict_timestamp
from foldwright.functions.numeric import to_indicator
from foldwright.functions.text import has_text, remove_stopwords, tokens
from foldwright.learning.blending import blend
from foldwright.learning.estimators import (
    CLASSIFICATION,
    forest,
    linear_svm,
    logistic,
    naive_bayes,
    repartition_for_training,
)
from foldwright.learning.metrics import (
    DECISION_THRESHOLD,
    unpivot_by_model,
    confusion_metrics,
)
from foldwright.learning.splits import HOLDOUT, TRAIN, hash_holdout, in_split
from foldwright.learning.text import (
    FeatureUnion,
    TfidfFeatures,
    fit_text_models,
    label_trends,
    sentiment_columns,
    stopword_list,
)
from foldwright.operators.ordering import rank_report
from foldwright.plans.reviews.text import (
    MESSAGE_COLUMN,
    REVIEW_KEY,
    STOP_WORDS,
    SUFFIXES,
    load_distinct_reviews,
)
from foldwright.runtime import checkpoint, run_concurrently
from foldwright.sources.outputs import OutputStore

# Binary label for each rating; a rating of 3 is neutral and excluded from training.
RATING_LABELS = {1: 0, 2: 0, 4: 1, 5: 1}
# Portuguese stop words that negate a sentence.
NEGATIONS = ("não", "nem", "sem")
TFIDF_FEATURES = TfidfFeatures(MESSAGE_COLUMN, stopwords=STOP_WORDS, suffixes=SUFFIXES)


def derive_sentiment_label() -> Column:
    """Return 1 for a positive review, 0 for a negative one, and null if it has no such rating or no text."""
    return F.when(has_text(MESSAGE_COLUMN), map_values("review_score", RATING_LABELS))


def review_month() -> Column:
    """Return the review's creation month, or null if its date cannot be parsed."""
    return month_start(strict_timestamp("review_creation_date")).alias("review_month")


def fit_sentiment(reviews: DataFrame) -> PipelineModel:
    """Fit a pipeline on the labelled reviews that predicts ``p_positive`` from the raw message."""
    labelled_df = reviews.select(
        MESSAGE_COLUMN, derive_sentiment_label().alias("label")
    ).dropna(subset="label")
    return fit_text_models(labelled_df, {"p_positive": logistic()}, TFIDF_FEATURES)


def sentiment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a sentiment classifier, score every review with the saved model and report monthly trends."""
    outputs = OutputStore(spark, out_dir)
    reviews = _add_holdout_split(
        load_distinct_reviews(spark, data_dir, "review_score", "review_creation_date")
    )
    model = PipelineModel.load(
        outputs.model("sentiment_model", fit_sentiment(reviews.where(in_split(TRAIN))))
    )
    scored_df = model.transform(reviews).withColumns(sentiment_columns("p_positive"))
    scored_df = scored_df.select(
        *REVIEW_KEY,
        "label",
        "split",
        "p_positive",
        "sentiment",
        "confidence",
        review_month(),
    )
    scored_df = outputs.table("scored_reviews", scored_df)
    run_concurrently(
        lambda: outputs.json(
            "holdout_scores",
            scored_df.where(in_split(HOLDOUT)).agg(
                *named(confusion_metrics("label", "p_positive"))
            ),
        ),
        lambda: outputs.csv(
            "monthly_sentiment", label_trends(scored_df, "review_month")
        ),
    )
    return scored_df.drop("review_month")


def model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare four word-level classifiers and a two-model ensemble that adds character n-grams on one holdout set."""
    labelled_df = _add_holdout_split(
        load_distinct_reviews(spark, data_dir, "review_score").where(
            derive_sentiment_label().isNotNull()
        )
    )
    featurizers = [
        replace(TFIDF_FEATURES, output="words"),
        TfidfFeatures(MESSAGE_COLUMN, "char", (2, 3, 4), output="characters"),
    ]
    word_learners = {
        "pred_bayes": naive_bayes(),
        "pred_logistic": logistic(),
        "pred_forest": forest(
            CLASSIFICATION, trees=20, depth=10, maxBins=4, featureSubsetStrategy="0.2"
        ),
        "pred_svm": linear_svm(),
    }
    ensemble_learners = {"vote_bayes": naive_bayes(), "vote_logistic": logistic()}
    learners = {
        name: learner.on(features="words") for name, learner in word_learners.items()
    } | ensemble_learners
    scored_df = fit_text_models(
        labelled_df.where(in_split(TRAIN)), learners, FeatureUnion(featurizers)
    ).transform(labelled_df)
    score_cols = {name: F.col(name) for name in word_learners} | {
        "pred_vote": blend(list(ensemble_learners))
    }
    prediction_cols = {
        name: to_indicator(score > DECISION_THRESHOLD)
        for name, score in score_cols.items()
    }
    predictions_df = checkpoint(
        scored_df.select(*REVIEW_KEY, "label", "split", *named(prediction_cols))
    )

    holdout_df = unpivot_by_model(
        predictions_df.where(in_split(HOLDOUT)), "label", list(prediction_cols)
    )
    metrics_df = holdout_df.groupBy("model_name").agg(
        *named(confusion_metrics("truth", "pred"))
    )
    ranked_df = rank_report(
        metrics_df, [F.desc("accuracy"), "model_name"], "model_rank"
    )
    OutputStore(spark, out_dir).json(
        "holdout_scores", ranked_df.withColumn("is_best", F.col("model_rank") == 1)
    )
    return predictions_df


def telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each word separates positive from negative reviews, whose most frequent words largely overlap.

    ``n_praising`` and ``n_complaining`` count the positive and negative reviews containing the word. ``log_odds`` is
    its log odds ratio, above zero for positive sentiment, smoothed by adding 0.5 to every count. ``z_score`` divides
    that by its standard error, so that rare words do not rank highly by chance. Portuguese stop words other than
    negations are excluded.
    """
    filtered_tokens = remove_stopwords(
        F.array_distinct(tokens(MESSAGE_COLUMN)),
        stopword_list("portuguese", keep=NEGATIONS),
    )
    labelled_df = load_distinct_reviews(spark, data_dir, "review_score").select(
        derive_sentiment_label().alias("label"), filtered_tokens.alias("words")
    )
    labelled_df = checkpoint(labelled_df.dropna(subset="label"))
    class_counts = {
        "n_praising": F.count_if(F.col("label") == 1),
        "n_complaining": F.count_if(F.col("label") == 0),
    }
    totals = labelled_df.agg(*named(class_counts)).first()
    word_counts = (
        labelled_df.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*named(class_counts))
    )

    contingency_table = [
        (F.col(name) + 0.5, totals[name] - F.col(name) + 0.5) for name in class_counts
    ]
    pos_log_odds, neg_log_odds = (
        F.log(n_with / n_without) for n_with, n_without in contingency_table
    )
    std_error = F.sqrt(
        sum(1 / n_with + 1 / n_without for n_with, n_without in contingency_table)
    )
    return word_counts.withColumns(
        {
            "log_odds": pos_log_odds - neg_log_odds,
            "z_score": (pos_log_odds - neg_log_odds) / std_error,
        }
    )


def _add_holdout_split(reviews: DataFrame) -> DataFrame:
    return hash_holdout(
        repartition_for_training(
            reviews.withColumn("label", derive_sentiment_label()), REVIEW_KEY
        ),
        REVIEW_KEY,
        "label",
    )
