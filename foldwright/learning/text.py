"""Text feature extraction. Fitted stages are row-wise, so the same saved model scores batch and streaming data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, evaluate_once, column, columns
from foldwright.functions.text import (
    char_ngrams,
    clean_text,
    remove_stopwords,
    normalize_whitespace,
    strip_suffixes,
    word_ngrams,
    words,
)
from foldwright.learning.estimators import Learner, fit_learners
from foldwright.learning.metrics import DECISION_THRESHOLD
from foldwright.learning.stages import FEATURES, JsonTransformer, chain_stages
from foldwright.operators.terms import fit_vocabulary
from foldwright.runtime import checkpoint, parallel_map, make_thread_safe


def stopword_list(
    language: str, extra: Iterable[str] = (), keep: Iterable[str] = ()
) -> list[str]:
    """Return Spark's stop words for a language, such as ``portuguese``, adding ``extra`` and excluding ``keep``."""
    return sorted(
        {*StopWordsRemover.loadDefaultStopWords(language), *extra} - set(keep)
    )


class TfidfModel(JsonTransformer):
    """Adds a TF-IDF vector column, using the ``settings`` of a :class:`TfidfFeatures` and each term's ``idf``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vectorise(
            dataset.withColumn(
                "_terms", TfidfFeatures(**self.state["settings"]).terms()
            )
        )

    def vectorise(self, tokenised_df: DataFrame) -> DataFrame:
        """Replace the ``_terms`` column with its TF-IDF vector."""
        state = self.state
        idf = state["idf"]
        pipeline = chain_stages(
            CountVectorizerModel.from_vocabulary(list(idf), "_terms", "_counts"),
            ElementwiseProduct(
                scalingVec=list(idf.values()), inputCol="_counts", outputCol="_weights"
            ),
            Normalizer(inputCol="_weights", outputCol=state["settings"]["output"]),
        )
        return pipeline.transform(tokenised_df).drop("_terms", "_counts", "_weights")


@dataclass(frozen=True)
class TfidfFeatures:
    """Fits L2-normalized TF-IDF features on a text column.

    ``sizes`` lists the n-gram lengths. The ``word`` analyzer builds word n-grams after cleaning, stop word removal
    and stemming. ``char`` builds character n-grams across word boundaries, and ``char_wb`` only within words.
    """

    text: str
    analyzer: str = "word"
    sizes: Sequence[int] = (1, 2)
    stopwords: Sequence[str] = ()
    suffixes: Sequence[str] = ()
    max_terms: int = 1000
    min_docs: int = 2
    max_share: float = 0.8
    output: str = FEATURES

    def terms(self) -> Column:
        if self.analyzer != "word":
            within_words = self.analyzer == "char_wb"
            return evaluate_once(
                normalize_whitespace(F.lower(column(self.text))),
                lambda text: char_ngrams(text, self.sizes, within_words),
            )
        tokens = remove_stopwords(words(clean_text(self.text)), self.stopwords)
        stems = (
            words(strip_suffixes(F.array_join(tokens, " "), self.suffixes))
            if self.suffixes
            else tokens
        )
        return word_ngrams(stems, self.sizes)

    def fit(self, train_df: DataFrame) -> TfidfModel:
        return self.fit_terms(train_df, self.terms())

    def fit_terms(self, train_df: DataFrame, terms: ColumnRef) -> TfidfModel:
        """Fit on the output of :meth:`terms`, which may be a precomputed column."""
        vocabulary = fit_vocabulary(
            train_df, terms, self.max_terms, self.min_docs, self.max_share
        )
        # MLlib rejects an empty vocabulary, so fall back to the empty string, which never occurs as a term.
        idf = dict(sorted(vocabulary.select("term", "idf").collect())) or {"": 1.0}
        return TfidfModel.of(settings=asdict(self), idf=idf)


@dataclass(frozen=True)
class FeatureUnion:
    """Fits several blocks of text features and concatenates their vectors. Each needs a distinct ``output`` name."""

    blocks: Sequence[TfidfFeatures]
    output: str = FEATURES

    def fit(self, train_df: DataFrame) -> PipelineModel:
        train_df = make_thread_safe(train_df)
        return chain_stages(
            *parallel_map(lambda block: block.fit(train_df), self.blocks),
            self.assembler(),
        )

    def assembler(self) -> VectorAssembler:
        return VectorAssembler(
            inputCols=[block.output for block in self.blocks], outputCol=self.output
        )


def fit_text_models(
    train_df: DataFrame,
    learners: Mapping[str, Learner],
    features: TfidfFeatures | FeatureUnion,
) -> PipelineModel:
    """Like ``fit_models`` with ``features`` as the preprocessor, but cleans and tokenises each text only once."""
    is_union = isinstance(features, FeatureUnion)
    blocks = {
        f"_terms_{index}": block
        for index, block in enumerate(features.blocks if is_union else [features])
    }
    tokenised_df = train_df.withColumns(
        {name: block.terms() for name, block in blocks.items()}
    )
    tokenised_df = checkpoint(
        tokenised_df.drop(*(block.text for block in blocks.values()))
    )
    encoders = parallel_map(
        lambda name: blocks[name].fit_terms(tokenised_df, name), blocks
    )

    features_df = tokenised_df
    for name, encoder in zip(blocks, encoders, strict=True):
        features_df = encoder.vectorise(features_df.withColumnRenamed(name, "_terms"))
    if is_union:
        encoders.append(features.assembler())
        features_df = encoders[-1].transform(features_df)
    feature_cols = [
        name for name in features_df.columns if name not in train_df.columns
    ]
    # Checkpoint when there are several learners, so that each does not recompute the vectors.
    return chain_stages(
        *encoders,
        fit_learners(
            checkpoint(features_df) if len(learners) > 1 else features_df,
            learners,
            feature_cols,
        ),
    )


def sentiment_columns(p_positive: ColumnRef) -> dict[str, Column]:
    """Return the predicted ``sentiment`` and its ``confidence``."""
    probability = column(p_positive)
    sentiment = F.when(probability > DECISION_THRESHOLD, "positive").otherwise(
        "negative"
    )
    return {
        "sentiment": sentiment,
        "confidence": F.greatest(probability, 1 - probability),
    }


def label_trends(
    predictions: DataFrame,
    period: ColumnRef,
    label_col: str = "sentiment",
    confidence_col: str = "confidence",
) -> DataFrame:
    """Compute ``n_rows`` and ``mean_confidence`` per period and predicted label."""
    grouped = predictions.groupBy(*columns([period, label_col]))
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.avg(column(confidence_col)).alias("mean_confidence"),
    )
