"""Compute pairwise-complete correlations of many features using masked Gram matrices.

The correlation matrix is split into square tiles, and each tile on or above the diagonal takes one scan. Each task
multiplies chunks of its rows and their validity masks to get partial moments for every pair in the tile. The partial
moments are then tree-aggregated per strip of the tile. Input rows are never shuffled, and no task holds more than a tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column
from foldwright.functions.numeric import integer_divide
from foldwright.operators.reshape import stack
from foldwright.runtime import create_literal_df

# The moments of one tile take 48 MB, as do those of the FAN_IN strips merged by one task.
TILE_FEATURES = 1024
STRIP_FEATURES = 32
FAN_IN = 32
CHUNK_VALUES = 2**21
# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-5
_STRIP_KEY = ("first_a", "first_b")
_PARTIAL_MOMENTS_SCHEMA = (
    "first_a int, first_b int, part long, n_columns int, moments binary"
)
_CORRELATION_SCHEMA = "feature_a int, feature_b int, n_pairs long, correlation double"


class Moments(NamedTuple):
    """Count, means and sums of centred products for each feature pair, over the rows where both are present."""

    n: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    aa: np.ndarray
    bb: np.ndarray
    ab: np.ndarray

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray) -> Moments:
        """Compute moments for each column of ``a`` with each column of ``b``, treating non-finite values as missing."""
        (origin_a, x, mask_a), (origin_b, y, mask_b) = _center_columns(
            a
        ), _center_columns(b)
        n = np.broadcast_to(mask_a.T @ mask_b, (a.shape[1], b.shape[1]))
        shift_a = x.T @ mask_b / np.maximum(n, 1)
        shift_b = mask_a.T @ y / np.maximum(n, 1)
        sum_sq_a = np.square(x).T @ mask_b
        sum_sq_b = mask_a.T @ np.square(y)
        centered_sums = (
            sum_sq_a - n * shift_a**2,
            sum_sq_b - n * shift_b**2,
            x.T @ y - n * shift_a * shift_b,
        )
        moments = np.array(
            [n, origin_a[:, None] + shift_a, origin_b + shift_b, *centered_sums]
        )

        # Fall back to the two-pass algorithm where a pair's values are constant or far from the feature's other values.
        is_unstable = (centered_sums[0] < _CANCELLATION_THRESHOLD * sum_sq_a) | (
            centered_sums[1] < _CANCELLATION_THRESHOLD * sum_sq_b
        )
        for feature in np.flatnonzero(is_unstable.any(axis=1)):
            row_mask = np.isfinite(a[:, feature])
            unstable_cols = np.flatnonzero(is_unstable[feature])
            moments[:, feature, unstable_cols] = _two_pass_moments(
                a[row_mask, feature], b[np.ix_(row_mask, unstable_cols)]
            )
        return cls(*np.where(n > 0, moments, 0.0))

    def merged(self, other: Moments) -> Moments:
        """Merge two sets of moments (Chan, Golub and LeVeque). A constant feature keeps exactly zero variance."""
        n = self.n + other.n
        other_fraction = other.n / np.maximum(n, 1)
        delta_a = other.mean_a - self.mean_a
        delta_b = other.mean_b - self.mean_b
        weight = self.n * other_fraction
        return Moments(
            n,
            self.mean_a + other_fraction * delta_a,
            self.mean_b + other_fraction * delta_b,
            self.aa + other.aa + weight * delta_a * delta_a,
            self.bb + other.bb + weight * delta_b * delta_b,
            self.ab + other.ab + weight * delta_a * delta_b,
        )

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation of each pair, or NaN where either feature is constant."""
        denominator = np.sqrt(self.aa) * np.sqrt(self.bb)
        return np.clip(
            self.ab
            / np.where(
                (denominator > 0) & np.isfinite(denominator), denominator, np.nan
            ),
            -1,
            1,
        )


def vector_correlations(
    df: DataFrame, vector: ColumnRef, width: int | None = None
) -> DataFrame:
    """Compute the ``correlation`` of every ordered pair of features over the ``n_pairs`` rows where both are finite.

    ``feature_a`` and ``feature_b`` are 0-based vector indices below ``width``, which defaults to the length of the
    longest vector. The correlation is null if either feature is constant over the pair's rows.
    """
    vectors = df.select(column(vector).cast("array<double>").alias("vector"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] if width is None else width
    if (width or 0) < 1:
        return create_literal_df(df.sparkSession, [], _CORRELATION_SCHEMA)
    # Add a null row to guarantee at least one task, so that pairs with no rows still appear in the output.
    vectors = vectors.union(
        create_literal_df(df.sparkSession, [(None,)], "vector array<double>")
    )

    feature_ranges = [
        range(start, min(start + TILE_FEATURES, width))
        for start in range(0, width, TILE_FEATURES)
    ]
    partials_df = stack(
        _compute_tile_moments(vectors, *tile)
        for tile in combinations_with_replacement(feature_ranges, 2)
    )
    n_partials = vectors.rdd.getNumPartitions()
    while n_partials > FAN_IN:
        merge_groups = partials_df.withColumn(
            "part", integer_divide("part", FAN_IN)
        ).groupBy(*_STRIP_KEY, "part")
        partials_df = merge_groups.applyInArrow(
            _merge_partials, _PARTIAL_MOMENTS_SCHEMA
        )
        n_partials = -(-n_partials // FAN_IN)
    return partials_df.groupBy(*_STRIP_KEY).applyInArrow(
        _finalize_correlations, _CORRELATION_SCHEMA
    )


def _compute_tile_moments(
    vectors: DataFrame, row_range: range, col_range: range
) -> DataFrame:
    """Compute each partition's partial moments for one tile, as rows of ``_PARTIAL_MOMENTS_SCHEMA``."""
    feature_ranges = list(dict.fromkeys([row_range, col_range]))
    chunk_rows = max(CHUNK_VALUES // len(row_range), 1)
    strip_features = STRIP_FEATURES

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = Moments(
            *np.zeros((len(Moments._fields), len(row_range), len(col_range)))
        )
        for batch in batches:
            for start in range(0, len(batch), chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                matrices = [
                    _to_matrix(list_array, len(indices))
                    for list_array, indices in zip(
                        chunk.columns, feature_ranges, strict=True
                    )
                ]
                total = total.merged(Moments.of(matrices[0], matrices[-1]))
        for offset in range(0, len(row_range), strip_features):
            strip = Moments(
                *(values[offset : offset + strip_features] for values in total)
            )
            yield _serialize_moments(
                row_range[offset], col_range[0], TaskContext.get().partitionId(), strip
            )

    return vectors.select(
        *(
            F.slice("vector", indices.start + 1, len(indices))
            for indices in feature_ranges
        )
    ).mapInArrow(aggregate_partition, _PARTIAL_MOMENTS_SCHEMA)


def _merge_partials(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    return pa.table(
        _serialize_moments(*(value.as_py() for value in key), _reduce_moments(parts))
    )


def _finalize_correlations(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    """Return a strip's correlations on and above the diagonal, plus the symmetric entries below it."""
    total = _reduce_moments(parts)
    a, b = (
        start.as_py() + offsets
        for start, offsets in zip(key, np.indices(total.n.shape, np.int32), strict=True)
    )
    correlations = total.correlations()
    correlations[(a == b) & ~np.isnan(correlations)] = 1.0

    def build_table(
        mask: np.ndarray, feature_a: np.ndarray, feature_b: np.ndarray
    ) -> pa.Table:
        counts = total.n[mask].astype(np.int64)
        values = pa.array(correlations[mask], from_pandas=True)
        pair_columns = {"feature_a": feature_a[mask], "feature_b": feature_b[mask]}
        return pa.table(pair_columns | {"n_pairs": counts, "correlation": values})

    return pa.concat_tables([build_table(a <= b, a, b), build_table(a < b, b, a)])


def _reduce_moments(parts: pa.Table) -> Moments:
    shape = len(Moments._fields), -1, parts["n_columns"][0].as_py()
    strips = (
        np.frombuffer(serialized.as_buffer()).reshape(shape)
        for serialized in parts.sort_by("part")["moments"]
    )
    return reduce(Moments.merged, (Moments(*strip) for strip in strips))


def _serialize_moments(
    first_a: int, first_b: int, part: int, strip: Moments
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "first_a": np.int32([first_a]),
            "first_b": np.int32([first_b]),
            "part": [part],
            "n_columns": np.int32([strip.n.shape[1]]),
            "moments": [np.array(strip).tobytes()],
        }
    )


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, using NaN for nulls and padding."""
    matrix = np.full((len(list_array), width), np.nan)
    in_bounds = (
        np.arange(width) < list_array.value_lengths().fill_null(0).to_numpy()[:, None]
    )
    matrix[in_bounds] = list_array.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _center_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre each column on its value closest to the mean; return the origins, zero-filled result and validity mask.

    If no values are missing, the mask is a single column of ones, which makes all but one of the matrix products cheap.
    """
    is_valid = np.isfinite(matrix)
    filled = np.where(is_valid, matrix, 0.0)
    mean = filled.sum(axis=0) / np.maximum(is_valid.sum(axis=0), 1)
    origin = filled[
        np.where(is_valid, np.abs(filled - mean), np.inf).argmin(axis=0),
        np.arange(len(mean)),
    ]
    mask = is_valid[:, :1] if is_valid.all() else is_valid
    return origin, np.where(is_valid, filled - origin, 0.0), mask.astype(float)


def _two_pass_moments(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Compute moments of the all-finite column ``a`` with each column of ``b``, centring on each pair's valid rows."""
    is_valid = np.isfinite(b)
    n = is_valid.sum(axis=0)
    first_valid = is_valid.argmax(axis=0)
    means, deviations = [], []
    for values, origin in (
        (a[:, None], a[first_valid]),
        (b, b[first_valid, np.arange(len(n))]),
    ):
        offsets = np.where(is_valid, values - origin, 0.0)
        shift = offsets.sum(axis=0) / n
        means.append(origin + shift)
        deviations.append(np.where(is_valid, offsets - shift, 0.0))
    x, y = deviations
    return [
        n,
        *means,
        *((left * right).sum(axis=0) for left, right in ((x, x), (y, y), (x, y))),
    ]
