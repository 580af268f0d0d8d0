"""Joint gradient boosting of several models on the same rows, with one shared Spark aggregation per tree level.

When fitted separately, each model reads, bins and caches the rows again, and scans them once per level of each tree.
Here the rows are binned once, to one byte per feature. Tasks build residual histograms by model, node and bin, a
shuffle merges them, and only each node's best split is collected to the driver. The trees match those of MLlib's GBT
estimators, except where floating-point rounding breaks ties between equally good splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldwright.functions.columns import column
from foldwright.learning.stages import JsonTransformer
from foldwright.runtime import MAX_CONCURRENT_JOBS

NUM_BINS = 32
# A task keeps a model's histograms for an entire level in memory, one per node and feature.
MAX_HISTOGRAMS = 2**13

# Approximate sample size for computing bin edges; training uses all rows. The seed reproduces the sample that MLlib's
# trees draw under DEFAULT_SEED, so a model is the same whether it is fitted individually or jointly.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_BIN_EDGE_SEED = 444_206_279
# Leave room for the extra bins that a larger-than-expected sample produces.
_HISTOGRAM_SLOTS = NUM_BINS + 4
# Below this row count, task startup overhead dominates the cost of a pass.
_ROWS_PER_TASK = 300_000
_HISTOGRAMS_PER_REDUCER = 2**15
_TREES_PER_CHECKPOINT = 20

# The split feature and threshold of each node in a level. Values up to and including the threshold go left.
TreeLevel = tuple[np.ndarray, np.ndarray]
# A batch of rows: bin indices by feature, labels, and current predictions by model.
BinnedBlock = tuple[np.ndarray, np.ndarray, np.ndarray]
# A model index and a node index within the deepest level of that model's current tree.
NodeKey = tuple[int, int]
# The feature index, the last bin that goes left, and each child's residual count, sum and sum of squares.
Split = tuple[int, int, np.ndarray]


class BoosterConfig(NamedTuple):
    """Hyperparameters of one model: a classifier with log loss or a regressor with squared loss."""

    is_classifier: bool
    trees: int
    depth: int
    step: float
    min_leaf_rows: int
    label_position: int = 0


class BoostedTreesModel(JsonTransformer):
    """Adds one prediction column per model from the ``features`` vector. Created by :func:`fit_boosters_jointly`."""

    @property
    def importances(self) -> dict[str, list[float]]:
        """Feature importances per model: each feature's share of the total squared error reduction."""
        gains_by_model = {
            name: np.array(model["gains"])
            for name, model in self.state["models"].items()
        }
        return {
            name: (gains / (gains.sum() or 1)).tolist()
            for name, gains in gains_by_model.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state
        is_classifier = np.array(
            [model["is_classifier"] for model in state["models"].values()]
        )
        ensembles = [
            [
                ([tuple(map(np.array, level)) for level in levels], np.array(leaves))
                for levels, leaves in model["trees"]
            ]
            for model in state["models"].values()
        ]

        @F.arrow_udf("array<double>")
        def predict(vectors: pa.Array) -> pa.Array:
            values = _to_transposed_matrix(vectors)
            raw_scores = np.column_stack(
                [
                    sum(
                        leaves[_route_to_nodes(levels, values)]
                        for levels, leaves in trees
                    )
                    for trees in ensembles
                ]
            )
            with np.errstate(over="ignore"):
                predictions = np.where(
                    is_classifier, 1 - 1 / (1 + np.exp(2 * raw_scores)), raw_scores
                )
            return pa.ListArray.from_arrays(
                np.arange(0, predictions.size + 1, len(ensembles)), predictions.ravel()
            )

        output_cols = {
            name: F.col("_boosted")[index] for index, name in enumerate(state["models"])
        }
        scored_df = dataset.withColumn(
            "_boosted", predict(vector_to_array(column(state["features"])))
        )
        return scored_df.withColumns(output_cols).drop("_boosted")


@dataclass
class _Tree:
    """Training state of a model's tree at boosting iteration ``number``. Unsplit nodes route all rows left."""

    booster: BoosterConfig
    number: int
    width: int

    def __post_init__(self) -> None:
        self.levels: list[TreeLevel] = []
        self.sums = np.zeros((1, 3))
        self.gains = np.zeros(self.width)
        self.open_nodes = [0] if self.number < self.booster.trees else []

    def residuals(self, labels: np.ndarray, predictions: np.ndarray) -> np.ndarray:
        """Return the fitting targets: the labels for the first tree, the negative loss gradient for later trees."""
        if not self.booster.is_classifier:
            return 2 * (labels - predictions) if self.number else labels
        signed_labels = 2 * labels - 1
        return (
            4 * signed_labels / (1 + np.exp(2 * signed_labels * predictions))
            if self.number
            else signed_labels
        )

    def leaves(self) -> np.ndarray:
        """Return the leaf values, scaled by the learning rate for every tree but the first."""
        return (
            self.sums[:, 1]
            / np.maximum(self.sums[:, 0], 1)
            * (self.booster.step if self.number else 1.0)
        )

    def add_level(self, splits: Sequence[Split]) -> None:
        """Grow the tree by one level, applying one split to each open node."""
        features = np.zeros(len(self.sums), int)
        thresholds = np.full(len(self.sums), _HISTOGRAM_SLOTS - 1, np.uint8)
        child_stats = np.stack([self.sums, np.zeros_like(self.sums)], axis=1)
        for node, split in zip(self.open_nodes, splits, strict=True):
            features[node], thresholds[node], child_stats[node] = split
        parent_stats = child_stats.sum(axis=1)
        split_gains = parent_stats[:, 0] * _variance(parent_stats) - (
            child_stats[..., 0] * _variance(child_stats)
        ).sum(axis=1)
        np.add.at(self.gains, features, split_gains)
        self.levels.append((features, thresholds))
        self.sums = child_stats.reshape(-1, 3)
        is_open = np.repeat(thresholds < _HISTOGRAM_SLOTS - 1, 2) & (
            np.abs(_variance(self.sums)) >= np.finfo(float).eps
        )
        self.open_nodes = (
            np.flatnonzero(is_open).tolist()
            if len(self.levels) < self.booster.depth
            else []
        )


def fit_boosters_jointly(
    df: DataFrame,
    num_rows: int,
    boosters: Mapping[str, BoosterConfig],
    features_col: str,
) -> BoostedTreesModel:
    """Fit all boosters on ``df``, which has ``num_rows`` rows with a ``features`` vector and a ``labels`` array.

    The returned model reads its input from ``features_col``. Classifier labels must be 0 or 1.
    """
    edges = _compute_bin_edges(df.select("features"), num_rows)
    models = {
        name: {"is_classifier": booster.is_classifier, "trees": []}
        for name, booster in boosters.items()
    }
    blocks = _build_binned_blocks(df, edges, list(boosters.values()))
    num_partitions = blocks.getNumPartitions()
    num_cores = blocks.context.defaultParallelism
    blocks = blocks.coalesce(
        math.ceil(max(num_rows / _ROWS_PER_TASK, 2 * num_cores / MAX_CONCURRENT_JOBS))
    )
    cached_rdds = []
    try:
        for iteration in range(max(booster.trees for booster in boosters.values())):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if (
                iteration
                and iteration % _TREES_PER_CHECKPOINT == 0
                and blocks.context.getCheckpointDir()
            ):
                blocks.checkpoint()
            trees = [
                _Tree(booster, iteration, len(edges)) for booster in boosters.values()
            ]
            while any(tree.open_nodes for tree in trees):
                _grow_level(blocks, trees, len(edges), num_partitions)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            for model, tree in zip(models.values(), trees, strict=True):
                model["gains"] = (tree.gains + model.get("gains", 0)).tolist()
                if levels := [
                    (features.tolist(), edges[features, split_bins].tolist())
                    for features, split_bins in tree.levels
                ]:
                    model["trees"].append((levels, tree.leaves().tolist()))
            blocks = _update_predictions(blocks, trees)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return BoostedTreesModel.of(features=features_col, models=models)


def _compute_bin_edges(features_df: DataFrame, num_rows: int) -> np.ndarray:
    """Compute the upper bin edges of each feature from a sample of the rows."""
    fraction = min(_BIN_EDGE_SAMPLE_ROWS / num_rows, 1.0)
    if fraction < 1:
        # Sample on the JVM, because PySpark's sampling methods select different rows for the same seed.
        jdf = features_df._jdf
        sampled_jdf = jdf.sparkSession().createDataFrame(
            jdf.javaRDD().sample(False, fraction, _BIN_EDGE_SEED), jdf.schema()
        )
        features_df = DataFrame(sampled_jdf, features_df.sparkSession)
    samples_df = (
        features_df.select(F.posexplode(vector_to_array("features")))
        .groupBy("pos")
        .agg(F.collect_list("col"))
    )
    edges_by_feature = samples_df.rdd.mapValues(
        lambda sample: _quantile_edges(np.array(sample), fraction * num_rows)
    ).collectAsMap()
    return np.array([edges_by_feature[index] for index in range(len(edges_by_feature))])


def _quantile_edges(sample: np.ndarray, expected_rows: float) -> np.ndarray:
    """Return the midpoints that split a sample into roughly equal-frequency bins, padded with infinity.

    If the sample has fewer than ``expected_rows`` values, the missing ones are counted as zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := expected_rows - counts.sum()) > 0.5:
        zero_index = values.searchsorted(0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, num_zeros)
    edges = (values[:-1] + values[1:]) / 2
    if len(edges) >= NUM_BINS:
        cumulative_counts = counts.cumsum().tolist()
        edge_indices = []
        target_count = stride = expected_rows / NUM_BINS
        for index in range(len(edges)):
            if abs(cumulative_counts[index] - target_count) < abs(
                cumulative_counts[index + 1] - target_count
            ):
                edge_indices.append(index)
                target_count += stride
        edges = edges[edge_indices[: _HISTOGRAM_SLOTS - 1]]
    return np.pad(edges, (0, _HISTOGRAM_SLOTS - len(edges)), constant_values=np.inf)


def _build_binned_blocks(
    df: DataFrame, edges: np.ndarray, boosters: Sequence[BoosterConfig]
) -> RDD[tuple[int, BinnedBlock]]:
    """Bin the features and return blocks of rows keyed by source partition ID."""
    class_label_indices = [
        booster.label_position for booster in boosters if booster.is_classifier
    ]

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, labels = map(_to_transposed_matrix, batch.columns)
            if not (np.isfinite(values).all() and np.isfinite(labels).all()):
                raise ValueError("features and labels must be finite")
            if not np.isin(labels[class_label_indices], (0, 1)).all():
                raise ValueError("a classifier's labels must be 0 or 1")
            bins = np.array(
                [
                    feature_edges.searchsorted(feature)
                    for feature_edges, feature in zip(edges, values, strict=True)
                ],
                np.uint8,
            )
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def deserialize_blocks(
        partition_id: int, batches: Iterable[Row]
    ) -> Iterator[tuple[int, BinnedBlock]]:
        for batch in batches:
            bins = np.frombuffer(batch.bins, np.uint8).reshape(len(edges), -1)
            num_rows = bins.shape[1]
            yield partition_id, (
                bins,
                np.frombuffer(batch.labels).reshape(-1, num_rows),
                np.zeros((len(boosters), num_rows)),
            )

    arrays_df = df.select(
        vector_to_array("features").alias("features"),
        F.col("labels").cast("array<double>"),
    )
    return arrays_df.mapInArrow(
        bin_batches, "bins binary, labels binary"
    ).rdd.mapPartitionsWithIndex(deserialize_blocks)


def _update_predictions(
    blocks: RDD[tuple[int, BinnedBlock]], trees: Sequence[_Tree]
) -> RDD[tuple[int, BinnedBlock]]:
    """Add the output of each model's latest tree to its running predictions."""
    fitted_trees = [(tree.levels, tree.leaves()) for tree in trees]

    def update_block(block: BinnedBlock) -> BinnedBlock:
        bins, labels, predictions = block
        return (
            bins,
            labels,
            predictions
            + [
                leaves[_route_to_nodes(levels, bins)] for levels, leaves in fitted_trees
            ],
        )

    return blocks.mapValues(update_block)


def _grow_level(
    blocks: RDD[tuple[int, BinnedBlock]],
    trees: Sequence[_Tree],
    num_features: int,
    num_partitions: int,
) -> None:
    """Split the open nodes of all trees in one pass over the rows.

    Histograms are computed per source partition and merged in partition order, so floating-point rounding, and
    therefore the trees, do not depend on the number of tasks or their timing.
    """
    active_trees = {
        model_index: tree for model_index, tree in enumerate(trees) if tree.open_nodes
    }

    def compute_partial_histograms(
        keyed_blocks: Iterable[tuple[int, BinnedBlock]],
    ) -> Iterator[tuple[NodeKey, tuple[int, np.ndarray]]]:
        for partition_id, partition_blocks in groupby(keyed_blocks, itemgetter(0)):
            for node_key, histogram in _compute_histograms(
                map(itemgetter(1), partition_blocks), active_trees, num_features
            ):
                yield node_key, (partition_id, histogram)

    def select_split(
        group: tuple[NodeKey, Iterable[tuple[int, np.ndarray]]],
    ) -> tuple[NodeKey, Split]:
        (model_index, node), partial_histograms = group
        merged_histogram = sum(
            histogram for _, histogram in sorted(partial_histograms, key=itemgetter(0))
        )
        return (model_index, node), _find_best_split(
            merged_histogram, active_trees[model_index], node
        )

    num_nodes = sum(len(tree.open_nodes) for tree in trees)
    num_reducers = min(
        math.ceil(num_partitions * num_nodes * num_features / _HISTOGRAMS_PER_REDUCER),
        num_nodes,
    )
    splits = (
        blocks.mapPartitions(compute_partial_histograms)
        .groupByKey(num_reducers)
        .map(select_split)
        .collectAsMap()
    )
    for model_index, tree in active_trees.items():
        tree.add_level([splits[model_index, node] for node in tree.open_nodes])


def _compute_histograms(
    blocks: Iterable[BinnedBlock], trees: Mapping[int, _Tree], num_features: int
) -> Iterator[tuple[NodeKey, np.ndarray]]:
    """Yield each open node's histogram: the residual count, sum and sum of squares by feature and bin."""
    counts = {
        model_index: np.zeros((num_features, len(tree.sums) * _HISTOGRAM_SLOTS), int)
        for model_index, tree in trees.items()
    }
    # Pack residuals and their squares into the real and imaginary parts of a complex number to sum both in one pass.
    moments = {
        model_index: np.zeros(model_counts.shape, complex)
        for model_index, model_counts in counts.items()
    }
    for bins, labels, predictions in blocks:
        for model_index, tree in trees.items():
            residuals = tree.residuals(
                labels[tree.booster.label_position], predictions[model_index]
            )
            row_moments = residuals + 1j * residuals**2
            node_offsets = _route_to_nodes(tree.levels, bins) * _HISTOGRAM_SLOTS
            for feature_bins, feature_counts, feature_moments in zip(
                bins, counts[model_index], moments[model_index], strict=True
            ):
                slots = node_offsets + feature_bins
                feature_counts += np.bincount(slots, minlength=len(feature_counts))
                np.add.at(feature_moments, slots, row_moments)
    for model_index, tree in trees.items():
        stats = np.stack(
            [counts[model_index], moments[model_index].real, moments[model_index].imag],
            axis=-1,
        )
        for node in tree.open_nodes:
            yield (model_index, node), stats[
                :, node * _HISTOGRAM_SLOTS : (node + 1) * _HISTOGRAM_SLOTS
            ].copy()


def _find_best_split(histogram: np.ndarray, tree: _Tree, node: int) -> Split:
    """Return the first split with the largest variance reduction, or route all rows left if no split has a gain."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    parent = tree.sums[node] if tree.levels else left[0, 0] + right[0, 0]
    n_left, n_right = left[..., 0], right[..., 0]
    gains = (
        _variance(parent)
        - n_left / parent[0] * _variance(left)
        - n_right / parent[0] * _variance(right)
    )
    gains[np.minimum(n_left, n_right) < tree.booster.min_leaf_rows] = 0
    feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, split_bin] > 0:
        return (
            feature,
            split_bin,
            np.array([left[feature, split_bin], right[feature, split_bin]]),
        )
    return 0, _HISTOGRAM_SLOTS - 1, np.array([parent, np.zeros(3)])


def _variance(stats: np.ndarray) -> np.ndarray:
    count = np.maximum(stats[..., 0], 1)
    return (stats[..., 2] - stats[..., 1] ** 2 / count) / count


def _route_to_nodes(levels: Sequence[TreeLevel], values: np.ndarray) -> np.ndarray:
    """Return the index of the node that each row reaches. ``values`` has shape (features, rows)."""
    num_rows = values.shape[1]
    row_indices = np.arange(num_rows)
    nodes = np.zeros(num_rows, int)
    for features, thresholds in levels:
        nodes = 2 * nodes + (
            values.take((features * num_rows).take(nodes) + row_indices)
            > thresholds.take(nodes)
        )
    return nodes


def _to_transposed_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert equal-length arrays to a matrix with one column per array."""
    return np.ascontiguousarray(
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1).T
    )
