"""Small networks that classify patches of an image. MLlib trains them, and tasks apply them to whole images."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from foldwright.functions.seeded import DEFAULT_SEED
from foldwright.learning.estimators import repartition_for_training
from foldwright.runtime import checkpoint

# What a task makes of labelled images: a few patches of each, with their class.
PATCH_SCHEMA = "image_id string, patch_no int, patch array<float>, label int"


def fit_patch_network(
    patches: DataFrame, layers: Sequence[int], iterations: int = 40
) -> PipelineModel:
    """Train on rows of ``PATCH_SCHEMA``; ``layers`` runs from the patch size to the number of classes."""
    vectors = (
        checkpoint(patches)
        .withColumn("features", array_to_vector("patch"))
        .drop("patch")
    )
    examples = repartition_for_training(vectors, ["image_id", "patch_no"])
    if examples.isEmpty():
        raise ValueError("there is no readable, labelled image to learn from")
    network = MultilayerPerceptronClassifier(
        layers=list(layers), maxIter=iterations, blockSize=1024, seed=DEFAULT_SEED
    )
    return PipelineModel([network.fit(examples)])


def to_patch_batch(
    image_id: str, patches: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    """One image's patches as rows of ``PATCH_SCHEMA``."""
    offsets = np.arange(len(patches) + 1, dtype=np.int32)
    return pa.record_batch(
        {
            "image_id": pa.array([image_id] * len(patches), pa.string()),
            "patch_no": offsets[:-1],
            "patch": pa.ListArray.from_arrays(
                offsets * patches.shape[1], patches.astype(np.float32).ravel()
            ),
            "label": labels.astype(np.int32),
        }
    )


def patch_rng(image_id: str) -> np.random.Generator:
    """The random numbers that pick an image's training patches; the same in every attempt of a task."""
    return np.random.default_rng([DEFAULT_SEED, zlib.crc32(image_id.encode())])


@dataclass(frozen=True)
class PatchNetwork:
    """A trained network as plain matrices, so that an image's many patches never have to become rows."""

    layers: Sequence[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, path: str) -> PatchNetwork:
        """Read a saved result of :func:`fit_patch_network`."""
        (model,) = PipelineModel.load(path).stages
        remaining = model.weights.toArray().astype(np.float32)
        layers = []
        for inputs, outputs in pairwise(model.getLayers()):
            matrix, bias, remaining = np.split(
                remaining, [inputs * outputs, (inputs + 1) * outputs]
            )
            layers.append((matrix.reshape(inputs, outputs), bias))
        return cls(layers)

    def __call__(self, patches: np.ndarray) -> np.ndarray:
        """The score of each class for each patch, along the last axis; the highest is the prediction."""
        *hidden, (matrix, bias) = self.layers
        for inner_matrix, inner_bias in hidden:
            # The sigmoid, in place: fresh arrays of this size cost more than the arithmetic.
            patches = patches @ (inner_matrix / 2)
            patches += inner_bias / 2
            np.tanh(patches, out=patches)
            patches += 1
            patches *= 0.5
        return patches @ matrix + bias
