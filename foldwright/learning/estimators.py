"""A common interface to MLlib estimators that fits several concurrently and adds one prediction column for each."""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple, Protocol

from pyspark.ml import Estimator, PipelineModel, Transformer, classification, regression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns, named
from foldwright.functions.numeric import any_of, population_std
from foldwright.functions.seeded import DEFAULT_SEED
from foldwright.learning.boosting import (
    NUM_BINS,
    MAX_HISTOGRAMS,
    BoosterConfig,
    fit_boosters_jointly,
)
from foldwright.learning.stages import (
    FEATURES,
    TREE_FEATURES,
    ResidualCorrection,
    TableEncoderModel,
    PredictionFinalizer,
    chain_stages,
)
from foldwright.runtime import (
    MAX_CONCURRENT_JOBS,
    checkpoint,
    run_concurrently,
    make_thread_safe,
)

REGRESSION = "regression"
CLASSIFICATION = "classification"

_MIN_LEAF_ROWS = 5
# Training on n rows uses sqrt(n / _BASE_TASK_ROWS) partitions, or more if needed to stay within _MAX_TASK_ROWS each.
_BASE_TASK_ROWS = 5_000
_MAX_TASK_ROWS = 500_000
# Below this row count, task startup overhead dominates the cost of a linear model's pass over the data.
_LINEAR_TASK_ROWS = 1_000_000
# Each running fit caches its own copy of the training data, so at most two large fits run concurrently.
_LARGE_FIT_ROWS = 5_000_000
_small_fits = threading.BoundedSemaphore(MAX_CONCURRENT_JOBS)
_large_fits = threading.BoundedSemaphore(2)


class Preprocessor(Protocol):
    """Any object that fits a feature transformer on training data, including MLlib estimators."""

    def fit(self, train: DataFrame, /) -> Transformer: ...


class TrainingData(NamedTuple):
    """A learner's training rows, with the count, mean and standard deviation of their labels."""

    rows: DataFrame
    size: int
    mean: float
    std: float


@dataclass(frozen=True)
class Learner:
    """An estimator factory and the columns to train it on. Rows with a null label are excluded.

    ``booster`` holds the equivalent hyperparameters for boosted trees that can be fitted jointly with other boosters.
    """

    build: Callable[[TrainingData], Estimator]
    features: str = FEATURES
    label: str = "label"
    weight: str | None = None
    validation: str | None = None
    without_examples: float | None = None
    baseline: str | None = None
    bounds: tuple[float | None, float | None] = (None, None)
    booster: BoosterConfig | None = None

    def on(self, **settings: Any) -> Learner:
        """Return a copy with the given fields replaced. ``validation`` flags the rows for early stopping in boosting."""
        return replace(self, **settings)


def linear(alpha: float = 0.0, l1_ratio: float = 1.0) -> Learner:
    """Create a least squares, lasso or elastic net learner minimizing ``MSE / 2 + alpha * (mixed L1/L2 penalty)``."""
    return Learner(
        lambda examples: _build_regularized_regression(
            alpha * l1_ratio, alpha * (1 - l1_ratio), examples
        )
    )


def ridge(alpha: float = 1.0) -> Learner:
    """Create a ridge learner minimizing the sum of squared errors plus ``alpha`` times that of squared coefficients."""
    return Learner(
        lambda examples: _build_regularized_regression(
            0.0, alpha / examples.size, examples
        )
    )


def logistic(c: float = 1.0, l1_ratio: float = 0.0, **params: Any) -> Learner:
    """Create a logistic regression learner with inverse regularization strength ``c``. It predicts P(label = 1)."""
    settings = {
        "elasticNetParam": l1_ratio,
        "tol": 1e-4,
        "standardization": False,
        **params,
    }
    return _classifier_learner(
        lambda examples: classification.LogisticRegression(
            regParam=1 / (c * examples.size), **settings
        )
    )


def naive_bayes(smoothing: float = 1.0) -> Learner:
    """Create a multinomial naive Bayes learner. Features must be non-negative."""
    return _classifier_learner(lambda _: classification.NaiveBayes(smoothing=smoothing))


def linear_svm(c: float = 1.0, iterations: int = 30) -> Learner:
    """Create a linear SVM learner. Its score is not a probability, but exceeds 0.5 when the predicted class is 1."""
    settings = {"maxIter": iterations, "tol": 1e-4, "standardization": False}
    return _classifier_learner(
        lambda examples: classification.LinearSVC(
            regParam=1 / (c * examples.size), **settings
        )
    )


def perceptron(
    hidden: Sequence[int] = (32,), iterations: int = 100, seed: int = DEFAULT_SEED
) -> Learner:
    """Create a multilayer perceptron learner with sigmoid hidden layers."""

    def build(examples: TrainingData) -> Estimator:
        layers = [examples.rows.first()["features"].size, *hidden, 2]
        return classification.MultilayerPerceptronClassifier(
            layers=layers, maxIter=iterations, seed=seed
        )

    return _classifier_learner(build)


def decision_tree(task: str, depth: int = 8, **params: Any) -> Learner:
    """Create a decision tree learner."""
    return _tree_learner(
        task,
        regression.DecisionTreeRegressor,
        classification.DecisionTreeClassifier,
        maxDepth=depth,
        **params,
    )


def forest(task: str, trees: int = 30, depth: int = 7, **params: Any) -> Learner:
    """Create a random forest learner. Extra ``params`` are passed to MLlib."""
    estimator_classes = (
        regression.RandomForestRegressor,
        classification.RandomForestClassifier,
    )
    return _tree_learner(
        task, *estimator_classes, numTrees=trees, maxDepth=depth, **params
    )


def boosted(
    task: str, trees: int = 20, depth: int = 4, step: float = 0.15, **params: Any
) -> Learner:
    """Create a gradient-boosted trees learner.

    Each level of each tree costs a pass over the data, so the defaults use few trees and a high learning rate.
    Boosters fitted together on the same rows share those passes, unless they have weights, a validation column or any
    ``params`` other than ``minInstancesPerNode``.
    """
    estimator_classes = regression.GBTRegressor, classification.GBTClassifier
    learner = _tree_learner(
        task, *estimator_classes, maxIter=trees, maxDepth=depth, stepSize=step, **params
    )
    min_leaf_rows = params.pop("minInstancesPerNode", _MIN_LEAF_ROWS)
    if params or min(trees, depth, min_leaf_rows) < 1 or not 0 < step <= 1:
        return learner
    return learner.on(
        booster=BoosterConfig(task == CLASSIFICATION, trees, depth, step, min_leaf_rows)
    )


def residual(
    learner: Learner,
    label: str,
    baseline: str,
    bounds: tuple[float, float] | None = None,
) -> Learner:
    """Configure a learner to fit ``label - baseline`` and predict baseline plus residual, clipped to ``bounds``."""
    return learner.on(label=label, baseline=baseline, bounds=bounds or (None, None))


def with_label_column(
    learners: Mapping[str, Learner], label: str, **settings: Any
) -> dict[str, Learner]:
    """Return copies of the learners that all use the given label column."""
    return {
        name: learner.on(label=label, **settings) for name, learner in learners.items()
    }


def per_target_learners(
    learner: Learner, targets: Sequence[str], prefix: str = "pred_"
) -> dict[str, Learner]:
    """Create one learner per target, each trained on the rows where that target is not null."""
    return {prefix + target: learner.on(label=target) for target in targets}


def repartition_for_training(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Repartition evenly by ID, sort within partitions and checkpoint for iterative training.

    MLlib samples per partition, so the partitioning is derived from the data alone, independent of the cluster. The
    rows are counted first; materialize ``df`` beforehand if that count is expensive.
    """
    num_rows = df.count()
    num_partitions = max(
        math.ceil(math.sqrt(num_rows / _BASE_TASK_ROWS)),
        math.ceil(num_rows / _MAX_TASK_ROWS),
        1,
    )
    return checkpoint(
        df.repartition(num_partitions, *columns(id_cols)).sortWithinPartitions(
            *columns(id_cols)
        )
    )


def coalesce_for_linear_fits(df: DataFrame) -> DataFrame:
    """Coalesce a narrow, materialized DataFrame for a search whose concurrent linear fits saturate the cluster.

    Do not use this for learners that sample rows, as their samples depend on the partitioning.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(
            math.ceil(df.count() / _LINEAR_TASK_ROWS),
            math.ceil(2 * num_cores / MAX_CONCURRENT_JOBS),
        )
    )


def fit_models(
    train: DataFrame,
    learners: Mapping[str, Learner],
    preprocessor: Preprocessor | None = None,
) -> PipelineModel:
    """Fit ``preprocessor``, then all learners concurrently. The returned model adds a column named after each learner.

    A learner with a constant label predicts that constant. One with no training rows predicts ``without_examples``.
    """
    train = make_thread_safe(train)
    return (
        fit_with_preprocessor(train, learners, preprocessor.fit(train))
        if preprocessor
        else fit_learners(train, learners, inputs=[])
    )


def fit_with_preprocessor(
    train: DataFrame, learners: Mapping[str, Learner], fitted_preprocessor: Transformer
) -> PipelineModel:
    """Fit learners like :func:`fit_models`, using an already fitted preprocessor.

    The rows are encoded once for all learners and checkpointed. This also keeps the encoding logic out of the
    serialized tasks of MLlib's many small jobs.
    """
    required_cols = sorted(
        {
            name
            for learner in learners.values()
            for name in _column_roles(learner).values()
        }
    )
    stages = (
        stage.only(required_cols) if isinstance(stage, TableEncoderModel) else stage
        for stage in chain_stages(fitted_preprocessor).stages
    )
    encoder = chain_stages(*stages)
    encoded_df = encoder.transform(train)
    inputs = [name for name in encoded_df.columns if name not in train.columns]
    labelled_df = encoded_df.where(
        any_of(column(learner.label).isNotNull() for learner in learners.values())
    )
    return chain_stages(
        encoder,
        fit_learners(
            checkpoint(labelled_df.select(*columns(required_cols))), learners, inputs
        ),
    )


def get_fitted_model(pipeline_model: PipelineModel, name: str) -> Transformer | None:
    """Return the MLlib model for a prediction column of :func:`fit_models`, or None for constants and joint boosters."""
    output_params = ("predictionCol", "probabilityCol", "rawPredictionCol")
    matching_stages = (
        stage
        for stage in pipeline_model.stages
        for param in output_params
        if stage.hasParam(param) and stage.getOrDefault(param) == name
    )
    return next(matching_stages, None)


def fit_learners(
    train: DataFrame, learners: Mapping[str, Learner], inputs: Sequence[str]
) -> PipelineModel:
    """Fit learners on preprocessed rows. ``inputs`` are intermediate columns that the model drops after scoring."""
    targets = {
        (learner.label, learner.baseline): _target(learner)
        for learner in learners.values()
    }
    target_aggs = (
        F.struct(F.count(y), F.avg(y), population_std(y)) for y in targets.values()
    )
    num_labelled, *target_stats = train.agg(
        F.count_if(any_of(y.isNotNull() for y in targets.values())), *target_aggs
    ).first()
    stats_by_target = dict(zip(targets, target_stats, strict=True))
    examples = {
        name: TrainingData(
            _select_training_rows(train, learner),
            *stats_by_target[learner.label, learner.baseline],
        )
        for name, learner in learners.items()
    }
    constants = {
        name: data.mean if data.size else learners[name].without_examples
        for name, data in examples.items()
        if not data.std
    }
    trainable_names = [name for name in learners if name not in constants]
    fully_labelled_names = {
        name for name in trainable_names if examples[name].size == num_labelled
    }
    booster_groups = _group_boosters(
        train, {name: learners[name] for name in trainable_names}, fully_labelled_names
    )
    ungrouped_names = [
        name
        for name in trainable_names
        if not any(name in group for group in booster_groups)
    ]
    models = run_concurrently(
        *(
            partial(_fit, name, learners[name], examples[name])
            for name in ungrouped_names
        ),
        *(
            partial(_fit_booster_group, train, group, examples[min(group)].size)
            for group in booster_groups
        ),
    )

    probability_cols = [
        name
        for name, model in zip(ungrouped_names, models, strict=False)
        if model.hasParam("probabilityCol")
    ]
    classifier_cols = [
        name
        for name, model in zip(ungrouped_names, models, strict=False)
        if model.hasParam("rawPredictionCol")
    ]
    margin_cols = [name for name in classifier_cols if name not in probability_cols]
    corrections = [
        ResidualCorrection.of(
            output=name, residual=name, baseline=learner.baseline, bounds=learner.bounds
        )
        for name, learner in learners.items()
        if learner.baseline
    ]
    finalizer = PredictionFinalizer.of(
        probabilities=probability_cols,
        margins=margin_cols,
        constants=constants,
        inputs=inputs,
    )
    return chain_stages(*models, finalizer, *corrections)


def _column_roles(learner: Learner) -> dict[str, str]:
    roles = ("features", "label", "weight", "validation", "baseline")
    return {role: getattr(learner, role) for role in roles if getattr(learner, role)}


def _target(learner: Learner) -> Column:
    return (
        column(learner.label) - column(learner.baseline)
        if learner.baseline
        else column(learner.label)
    )


def _select_training_rows(train: DataFrame, learner: Learner) -> DataFrame:
    projection = {
        role: column(name) for role, name in _column_roles(learner).items()
    } | {"label": _target(learner)}
    return train.select(*named(projection)).where(F.col("label").isNotNull())


def _group_boosters(
    train: DataFrame,
    learners: Mapping[str, Learner],
    fully_labelled_names: Collection[str],
) -> list[dict[str, Learner]]:
    """Return groups of two or more boosters that train on the same rows and features.

    Learners in ``fully_labelled_names`` have a label on every row where any learner has one, so they share training
    rows regardless of their targets.
    """
    groups = defaultdict(dict)
    for name, learner in learners.items():
        if _can_fit_jointly(train, learner):
            groups[
                learner.features,
                (
                    None
                    if name in fully_labelled_names
                    else (learner.label, learner.baseline)
                ),
            ][name] = learner
    return [group for group in groups.values() if len(group) > 1]


def _can_fit_jointly(train: DataFrame, learner: Learner) -> bool:
    """Check whether a learner is a booster that supports joint fitting.

    It must have no weights, validation column or nominal features, and its deepest level must need at most
    ``MAX_HISTOGRAMS`` histograms.
    """
    if not learner.booster or learner.weight or learner.validation:
        return False
    ml_attrs = (
        train.select(column(learner.features)).schema[0].metadata.get("ml_attr", {})
    )
    return (
        ml_attrs.keys() == {"num_attrs"}
        and ml_attrs["num_attrs"] * 2 ** (learner.booster.depth - 1) <= MAX_HISTOGRAMS
    )


def _fit_booster_group(
    train: DataFrame, learners: Mapping[str, Learner], size: int
) -> Transformer:
    first_learner = next(iter(learners.values()))
    targets = {
        (learner.label, learner.baseline): _target(learner).cast("double")
        for learner in learners.values()
    }
    boosters = {
        name: learner.booster._replace(
            label_position=list(targets).index((learner.label, learner.baseline))
        )
        for name, learner in learners.items()
    }
    projection = {
        "features": column(first_learner.features),
        "labels": F.array(*targets.values()),
    }
    labelled_df = train.where(_target(first_learner).isNotNull()).select(
        *named(projection)
    )
    with _large_fits if size > _LARGE_FIT_ROWS else _small_fits:
        return fit_boosters_jointly(labelled_df, size, boosters, first_learner.features)


def _fit(name: str, learner: Learner, examples: TrainingData) -> Transformer:
    estimator = learner.build(examples)
    if learner.weight:
        estimator.setWeightCol("weight")
    if (
        learner.validation
        and examples.rows.select("validation").distinct().count() == 2
    ):
        estimator.setValidationIndicatorCol("validation")
    with _large_fits if examples.size > _LARGE_FIT_ROWS else _small_fits:
        model = estimator.fit(examples.rows).setFeaturesCol(learner.features)
    if model.hasParam("probabilityCol"):
        return (
            model.setProbabilityCol(name).setRawPredictionCol("").setPredictionCol("")
        )
    if model.hasParam("rawPredictionCol"):
        return model.setRawPredictionCol(name).setPredictionCol("")
    return model.setPredictionCol(name)


def _build_regularized_regression(
    l1: float, l2: float, examples: TrainingData
) -> Estimator:
    """Build a linear regression, compensating for MLlib dividing the L2 penalty by the label's standard deviation."""
    reg_param = l1 + l2 * examples.std
    return regression.LinearRegression(
        regParam=reg_param,
        elasticNetParam=l1 / reg_param if reg_param else 0.0,
        standardization=False,
    )


def _classifier_learner(build: Callable[[TrainingData], Estimator]) -> Learner:
    return Learner(build, without_examples=0.5)


def _tree_learner(
    task: str, regressor_cls: type, classifier_cls: type, **params: Any
) -> Learner:
    estimator_cls, make_learner = {
        REGRESSION: (regressor_cls, Learner),
        CLASSIFICATION: (classifier_cls, _classifier_learner),
    }[task]
    settings = {
        "maxBins": NUM_BINS,
        "minInstancesPerNode": _MIN_LEAF_ROWS,
        "seed": DEFAULT_SEED,
        **params,
    }
    return make_learner(lambda _: estimator_cls(**settings)).on(features=TREE_FEATURES)
