"""Digitize signals from printed charts, using a per-pixel classifier to separate the trace from grid and noise."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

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
from foldwright.sources.media import to_greyscale, iter_images, join_images

# Patches are one pixel wide so that a trace is not detected beyond its last column.
_PATCH_ROWS = 7
_MIN_INK_INTENSITY = 0.05
_GRID_SHARE = 0.4
# Number of vertical slices used to estimate page skew, and number of candidate skews evaluated per batch.
_SLANT_SLICES, _SLANTS_AT_ONCE = 64, 64
# Outlier filter: maximum distance from the rolling median as a fraction of band height, and the median's window size.
_SPECK_DISTANCE, _SPECK_WINDOW = 0.04, 7


@dataclass(frozen=True)
class ChartLayout:
    """Layout of a chart of any size that fills its image, with one pixel column per sample.

    ``bands`` lists the channels of each equal-height band, top to bottom. A band's channels are laid out side by side
    in equal-width panels, with values from ``limit`` at the top to ``-limit`` at the bottom. If a channel has several
    panels, the last one is used. Pages are deskewed by at most ``max_slant`` rows per column.
    """

    bands: Sequence[Sequence[str]]
    limit: float
    max_slant: float = 0.03

    @property
    def channels(self) -> list[str]:
        return list(dict.fromkeys(channel for band in self.bands for channel in band))

    def row_of(self, values: np.ndarray, height: int) -> np.ndarray:
        return (1 - values / self.limit) * height / 2

    def value_at(self, rows: np.ndarray, height: int) -> np.ndarray:
        return (1 - 2 * rows / height) * self.limit

    def strips(
        self, image: dict, any_slant: bool = True
    ) -> tuple[dict[str, np.ndarray], float]:
        """Return each channel's panel as ink intensity relative to the background, and the estimated page skew.

        If ``any_slant`` is false, only skews within ``max_slant`` are searched. The panels are the same either way.
        """
        pixels = to_greyscale(image)
        ink = np.subtract(np.median(pixels[::3, ::3]), pixels, out=pixels)
        ink, slant = _deskew_image(
            np.maximum(ink, 0, out=ink), self.max_slant, any_slant
        )
        panels = {}
        for channels, band in zip(
            self.bands, np.array_split(ink, len(self.bands)), strict=True
        ):
            cropped = band[:, : band.shape[1] - band.shape[1] % len(channels)]
            panels.update(zip(channels, np.hsplit(cropped, len(channels)), strict=True))
        return panels, slant


def fit_trace_network(
    images: DataFrame,
    traces: DataFrame,
    layout: ChartLayout,
    columns_per_trace: int = 16,
) -> PipelineModel:
    """Train the trace classifier on images whose ``image_id`` has ground-truth ``samples`` for a ``channel``.

    Each trace contributes a seeded sample of up to ``columns_per_trace`` positive patches and twice as many negatives.
    """
    labels_df = traces.where(F.col("channel").isin(layout.channels))
    labels_df = labels_df.groupBy("image_id").agg(
        F.collect_list(F.struct("channel", "samples")).alias("truths")
    )

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for image in iter_images(batches):
            strips, _ = layout.strips(image, any_slant=False)
            for trace in image["truths"]:
                trace_id = f"{image['image_id']}/{trace['channel']}"
                strip = strips[trace["channel"]]
                rows = layout.row_of(np.array(trace["samples"], float), len(strip))
                yield to_patch_batch(
                    trace_id,
                    *_sample_labelled_patches(
                        strip, rows, columns_per_trace, patch_rng(trace_id)
                    ),
                )

    patches_df = join_images(
        images, DimensionTable(labels_df, ["image_id"])
    ).mapInArrow(generate_examples, PATCH_SCHEMA)
    return fit_patch_network(patches_df, [_PATCH_ROWS, 8, 2])


def digitize_charts(
    images: DataFrame, network: PatchNetwork, layout: ChartLayout
) -> DataFrame:
    """Return a row per ``image_id`` and ``channel`` with the page ``slant`` and ``samples``, one per pixel column."""

    def digitize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for image in iter_images(batches):
            strips, slant = layout.strips(image)
            yield pa.record_batch(
                {
                    "image_id": [image["image_id"]] * len(strips),
                    "slant": [slant] * len(strips),
                    "channel": list(strips),
                    "samples": [
                        _digitize_strip(strip, network, layout)
                        for strip in strips.values()
                    ],
                }
            )

    return images.mapInArrow(
        digitize_batches,
        "image_id string, slant double, channel string, samples array<double>",
    )


def _deskew_image(
    ink: np.ndarray, max_slant: float, any_slant: bool
) -> tuple[np.ndarray, float]:
    """Shear the image about its centre column to maximise grid line sharpness. Return it with the estimated skew."""
    height, width = ink.shape
    slice_starts = np.unique(np.arange(_SLANT_SLICES) * width // _SLANT_SLICES)
    # Binarize so that the faint grid outweighs the darker traces.
    profiles = np.add.reduceat(
        ink > _MIN_INK_INTENSITY, slice_starts, axis=1, dtype=np.min_scalar_type(width)
    ).T

    shears = np.array(sorted(range(-height // 2, height // 2 + 1), key=abs))
    if not any_slant:
        shears = shears[np.abs(shears) <= max_slant * width]
    shifts = np.rint(
        np.outer(shears, (slice_starts + width / len(slice_starts) / 2) / width - 0.5)
    ).astype(int)
    sharpness = _projection_sharpness(profiles, shifts)
    correction = shears[sharpness[np.abs(shears) <= max_slant * width].argmax()]
    if correction:
        column_shifts = np.rint((np.arange(width) / width - 0.5) * correction).astype(
            int
        )
        ink = ink.copy()
        for left, right in pairwise(
            [0, *np.flatnonzero(np.diff(column_shifts)) + 1, width]
        ):
            ink[:, left:right] = np.roll(
                ink[:, left:right], -column_shifts[left], axis=0
            )
    return ink, shears[sharpness.argmax()] / width


def _projection_sharpness(profiles: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Score each row of ``shifts`` by the sum of squares of the projection profile after shifting each slice up."""
    height = profiles.shape[1]
    shifted_profiles = sliding_window_view(
        np.ascontiguousarray(np.tile(profiles, 2)), height, axis=1
    )
    scores = []
    for batch in np.split(
        shifts % height, range(_SLANTS_AT_ONCE, len(shifts), _SLANTS_AT_ONCE)
    ):
        counts = np.zeros((len(batch), height), profiles.dtype)
        for slice_profiles, slice_shifts in zip(shifted_profiles, batch.T, strict=True):
            counts += slice_profiles[slice_shifts]
        scores.append(np.einsum("ij,ij->i", counts, counts, dtype=np.int64))
    return np.concatenate(scores)


def _extract_patches(
    strip: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    padded = np.pad(strip, [(_PATCH_ROWS // 2, _PATCH_ROWS // 2), (0, 0)])
    return sliding_window_view(padded, _PATCH_ROWS, axis=0)[rows, columns]


def _sample_labelled_patches(
    strip: np.ndarray, true_rows: np.ndarray, n_columns: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample positive patches on the trace and negative patches away from it, weighting negatives by darkness."""
    true_rows = true_rows[: strip.shape[1]]
    valid_columns = np.flatnonzero((true_rows >= 0) & (true_rows <= len(strip) - 1))
    # Oversample steep columns, where the stroke spans many rows. They are rare but hold most of the signal's power.
    steepness = np.nan_to_num(np.abs(np.diff(true_rows, append=np.nan)), posinf=0)[
        valid_columns
    ]
    pos_columns = valid_columns[
        np.argsort(rng.exponential(size=len(valid_columns)) / (1 + steepness))[
            :n_columns
        ]
    ]
    neg_weights = strip.take(valid_columns, axis=1).astype(float)
    neg_weights += 0.01
    neg_weights *= neg_weights
    neg_weights[
        _pixels_within_radius(true_rows[valid_columns], 2 + steepness, len(strip))
    ] = 0
    neg_rows, neg_columns = _sample_pixels_by_weight(
        neg_weights, rng.uniform(0, 0.999, 2 * len(pos_columns))
    )
    rows = np.concatenate([np.rint(true_rows[pos_columns]).astype(int), neg_rows])
    patches = _extract_patches(
        strip, rows, np.concatenate([pos_columns, valid_columns[neg_columns]])
    )
    return patches, np.arange(len(rows)) < len(pos_columns)


def _pixels_within_radius(
    centres: np.ndarray, radii: np.ndarray, height: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the pixels within each column's radius of its centre row."""
    tops, bottoms = (
        np.clip(edge, 0, height).astype(int)
        for edge in (centres - radii - 1, centres + radii + 2)
    )
    sizes = bottoms - tops
    columns = np.repeat(np.arange(len(centres)), sizes)
    rows = np.arange(len(columns)) + (bottoms - np.cumsum(sizes))[columns]
    in_radius = np.abs(rows - centres[columns]) <= radii[columns]
    return rows[in_radius], columns[in_radius]


def _sample_pixels_by_weight(
    weights: np.ndarray, quantiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices at the given quantiles of the row-major cumulative weights (inverse CDF)."""
    row_cumsum = np.cumsum(weights.sum(axis=1))
    targets = quantiles * row_cumsum[-1:].sum()
    rows = np.searchsorted(row_cumsum, targets)
    pixel_cumsum = np.append(0, row_cumsum)[rows, None] + np.cumsum(
        weights[rows, :-1], axis=1
    )
    return rows, (pixel_cumsum < targets[:, None]).sum(axis=1)


def _digitize_strip(
    strip: np.ndarray, network: PatchNetwork, layout: ChartLayout
) -> np.ndarray:
    """Return the signal value per column, taken at the centroid of the stroke through the highest-scoring pixel.

    Columns without a trace are linearly interpolated, and a blank panel yields all zeros.
    """
    ink_indices = np.divmod(
        np.flatnonzero(strip > _MIN_INK_INTENSITY), max(strip.shape[1], 1)
    )
    scores = np.zeros(strip.shape, np.float32)
    if len(ink_indices[0]):
        scores[ink_indices] = network(_extract_patches(strip, *ink_indices)) @ [-1, 1]
    columns = np.flatnonzero(scores.max(axis=0, initial=0))
    if not len(columns):
        return np.zeros(strip.shape[1])
    ink = strip[:, columns]
    col_indices = np.arange(len(columns))
    candidate_rows = np.clip(
        scores.argmax(axis=0)[columns] + np.arange(-2, 3)[:, None], 0, len(strip) - 1
    )
    peaks = candidate_rows[ink[candidate_rows, col_indices].argmax(axis=0), col_indices]
    # Suppress faint grid ink next to the stroke, which would bias the centroid.
    weights = np.maximum(ink - _GRID_SHARE * ink[peaks, col_indices], 0)
    dark_indices = np.flatnonzero(weights.T > 0)
    dark_cols, dark_rows = np.divmod(dark_indices, len(strip))
    stroke_ids = dark_indices - np.arange(len(dark_indices))
    is_disconnected = (
        stroke_ids
        != stroke_ids[np.searchsorted(dark_indices, col_indices * len(strip) + peaks)][
            dark_cols
        ]
    )
    weights[dark_rows[is_disconnected], dark_cols[is_disconnected]] = 0
    centres = np.bincount(
        dark_cols, dark_rows * weights[dark_rows, dark_cols]
    ) / np.maximum(weights.sum(axis=0), 1e-6)
    medians = np.median(
        sliding_window_view(
            np.pad(centres, _SPECK_WINDOW // 2, "reflect"), _SPECK_WINDOW
        ),
        axis=1,
    )
    centres = np.where(
        np.abs(centres - medians) > _SPECK_DISTANCE * len(strip), medians, centres
    )
    return np.interp(
        np.arange(strip.shape[1]), columns, layout.value_at(centres, len(strip))
    )
