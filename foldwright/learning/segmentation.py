"""Segment surface images with a network that classifies small square tiles by brightness and texture."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.learning.vision import (
    PATCH_SCHEMA,
    PatchNetwork,
    fit_patch_network,
    to_patch_batch,
    patch_rng,
)
from foldwright.operators.joins import DimensionTable
from foldwright.operators.masks import ImageSize
from foldwright.sources.media import to_greyscale, iter_images, join_images

TILE_SIZE = 4
_NUM_TILE_FEATURES = 6
# Side lengths, in tiles, of the mean filters applied to features and to class probabilities, respectively.
_SURROUNDINGS, _SMOOTHING = 5, 3


def fit_tile_network(
    images: DataFrame,
    masks: DataFrame,
    canvas: ImageSize,
    classes: int,
    tiles_per_class: int = 100,
) -> PipelineModel:
    """Train the tile classifier on images whose ``image_id`` is in ``masks``.

    ``masks`` must have a 1-based ``class_id`` and parsed ``runs``. Images of any size are resized to the masks'
    ``canvas``. Each contributes a seeded sample of up to ``tiles_per_class`` tiles per class. Background tiles with
    unusual brightness are more likely to be sampled.
    """
    valid_mask = F.when(
        F.col("class_id").between(1, classes), F.struct("class_id", "runs")
    )
    labels_df = masks.groupBy("image_id").agg(
        F.sort_array(F.collect_list(valid_mask)).alias("truths")
    )
    height, width = canvas

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for image in iter_images(batches):
            pixel_classes = np.zeros(height * width, np.int8)
            for mask in image["truths"]:
                for run in mask["runs"] or []:
                    pixel_classes[run["first"] - 1 : run["last"]] = mask["class_id"]
            labels = _split_into_tiles(pixel_classes.reshape(width, height).T)[
                TILE_SIZE // 2, TILE_SIZE // 2
            ].ravel()
            features = _extract_tile_features(image, height, width).reshape(
                len(labels), -1
            )
            weights = np.where(labels == 0, features[:, 0] ** 2 + 0.02, 1)
            shuffled = np.argsort(
                patch_rng(image["image_id"]).exponential(size=len(labels)) / weights
            )
            by_class = (
                shuffled[labels[shuffled] == label] for label in range(classes + 1)
            )
            sample_indices = np.concatenate(
                [tiles[:tiles_per_class] for tiles in by_class]
            )
            yield to_patch_batch(
                image["image_id"], features[sample_indices], labels[sample_indices]
            )

    patches_df = join_images(
        images, DimensionTable(labels_df, ["image_id"])
    ).mapInArrow(generate_examples, PATCH_SCHEMA)
    return fit_patch_network(
        patches_df, [_NUM_TILE_FEATURES, 16, classes + 1], iterations=200
    )


def segment(images: DataFrame, network: PatchNetwork, canvas: ImageSize) -> DataFrame:
    """Return the ``runs`` (see ``parse_runs``) with class probability above 0.5, per ``image_id`` and ``class_id``."""
    height, width = canvas

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for image in iter_images(batches):
            logits = network(_extract_tile_features(image, height, width))
            exp_logits = np.exp(logits - logits.max(axis=2, keepdims=True))
            probs = _tile_neighborhood(
                exp_logits / exp_logits.sum(axis=2, keepdims=True), _SMOOTHING
            )
            column_major = (
                (probs > 0.5)
                .argmax(axis=2)
                .astype(np.int8)
                .T.repeat(TILE_SIZE, axis=1)
                .repeat(TILE_SIZE, axis=0)
            )
            pixel_classes = column_major[:width, :height].ravel()
            run_bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(pixel_classes[1:] != pixel_classes[:-1]) + 1,
                    [len(pixel_classes)],
                ]
            )
            order = np.argsort(pixel_classes[run_bounds[:-1]], kind="stable")
            runs = pa.StructArray.from_arrays(
                [run_bounds[:-1][order] + 1, run_bounds[1:][order]], ["first", "last"]
            )
            class_ids = np.arange(1, logits.shape[2] + 1, dtype=np.int32)
            offsets = np.searchsorted(pixel_classes[run_bounds[:-1]][order], class_ids)
            yield pa.record_batch(
                {
                    "image_id": [image["image_id"]] * (len(class_ids) - 1),
                    "class_id": class_ids[:-1],
                    "runs": pa.ListArray.from_arrays(
                        offsets - offsets[0], runs[offsets[0] :]
                    ),
                }
            )

    return images.mapInArrow(
        predict,
        "image_id string, class_id int, runs array<struct<first: bigint, last: bigint>>",
    )


def _split_into_tiles(pixels: np.ndarray) -> np.ndarray:
    """Split an image into tiles, with axes (row in tile, column in tile, tile row, tile column)."""
    padded = np.pad(
        pixels, [(0, -size % TILE_SIZE) for size in pixels.shape], mode="edge"
    )
    return np.ascontiguousarray(
        padded.reshape(len(padded) // TILE_SIZE, TILE_SIZE, -1, TILE_SIZE).transpose(
            1, 3, 0, 2
        )
    )


def _extract_tile_features(image: dict, height: int, width: int) -> np.ndarray:
    """Return median-centred brightness and vertical and horizontal roughness for each tile and its neighborhood."""
    pixels = to_greyscale(image)
    gradients = [
        np.diff(pixels, axis=axis, append=pixels.take([-1], axis)) for axis in (0, 1)
    ]
    # Take square roots so that a single sharp edge, such as a stain boundary, is not mistaken for texture.
    feature_maps = [
        pixels,
        *(np.sqrt(np.abs(grad, out=grad), out=grad) for grad in gradients),
    ]
    for axis, size in enumerate((height, width)):
        if pixels.shape[axis] != size:
            feature_maps = [
                fmap.take(np.arange(size) * pixels.shape[axis] // size, axis)
                for fmap in feature_maps
            ]
    brightness, grad_y, grad_x = (
        _split_into_tiles(fmap).mean(axis=(0, 1)) for fmap in feature_maps
    )
    features = 8 * np.stack(
        [
            brightness - np.median(brightness),
            grad_y - np.median(grad_y),
            grad_x - np.median(grad_x),
        ],
        axis=2,
    )
    return np.concatenate(
        [features, _tile_neighborhood(features, _SURROUNDINGS)], axis=2
    )


def _tile_neighborhood(tile_values: np.ndarray, side: int) -> np.ndarray:
    padded = np.pad(tile_values, [(side // 2,) * 2] * 2 + [(0, 0)], mode="edge")
    for axis in (0, 1):
        padded = sliding_window_view(padded, side, axis=axis).mean(axis=3)
    return padded
