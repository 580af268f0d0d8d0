"""Compare reconstructed signals with ground truth. Each trace is stored and processed as a single array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns
from foldwright.functions.features import linear_score

# Weight of each error metric in the overall distance.
DISTANCE_WEIGHTS = {"time_mse": 1.0, "spectrum_mse": 0.5, "slope_mse": 0.3}


def pair_traces(
    df: DataFrame,
    keys: Sequence[str],
    samples: str,
    is_truth: Column,
    is_pred: Column,
    min_samples: int = 1,
) -> DataFrame:
    """Pair each key's traces as ``truth`` and ``pred``, with the length of the shorter one as ``n_samples``."""
    truth, pred = (
        F.first(F.when(condition, column(samples)), ignorenulls=True)
        for condition in (is_truth, is_pred)
    )
    pairs = (
        df.groupBy(*columns(keys))
        .agg(truth.alias("truth"), pred.alias("pred"))
        .dropna(subset=["truth", "pred"])
    )
    return pairs.withColumn(
        "n_samples", F.least(F.size("truth"), F.size("pred"))
    ).where(F.col("n_samples") >= min_samples)


def find_best_lag(truth: np.ndarray, pred: np.ndarray, max_shift: int) -> int:
    """Return the lag of ``pred`` that maximises its cross-correlation with ``truth``.

    The lag is limited to ``max_shift`` and to half the trace length. Ties resolve to the lowest lag.
    """
    half_length = len(truth) // 2
    min_lag = -min(max_shift, half_length)
    max_lag = min(max_shift, len(truth) - 1 - half_length)
    return min_lag + int(
        np.correlate(np.pad(truth, (-min_lag, max_lag)), pred).argmax()
    )


def align_signals(pairs: DataFrame, max_shift: int = 100) -> DataFrame:
    """Correct the time shift and DC offset of each prediction from :func:`pair_traces`.

    Replaces both traces with ``shift_samples``, ``level_offset``, the ``aligned`` prediction,
    ``signal_power`` and the residual ``noise_power``.
    """

    @F.arrow_udf(
        "shift_samples int, level_offset double, signal_power double, noise_power double, aligned array<double>"
    )
    def align(truths: pa.Array, preds: pa.Array) -> pa.Array:
        rows = []
        for truth, pred in _iter_truncated_traces(truths, preds):
            shift = find_best_lag(truth, pred, max_shift)
            shifted = np.pad(pred, abs(shift))[abs(shift) - shift :][: len(pred)]
            level_offset = (shifted - truth).mean()
            aligned = shifted - level_offset
            rows.append(
                {
                    "shift_samples": np.int32(shift),
                    "level_offset": level_offset,
                    "signal_power": np.square(truth).sum(),
                    "noise_power": np.square(aligned - truth).sum(),
                    "aligned": aligned,
                }
            )
        return pa.array(rows)

    return _replace_traces(pairs, align("truth", "pred"))


def snr(aligned: DataFrame, record_keys: Sequence[str]) -> DataFrame:
    """Compute ``snr_db`` per record from powers summed over its channels; null if either total is 0."""
    ratio = F.try_divide(F.sum("signal_power"), F.sum("noise_power"))
    return aligned.groupBy(*columns(record_keys)).agg(
        (10 * F.log10(ratio)).alias("snr_db")
    )


def signal_distance(
    pairs: DataFrame, weights: dict[str, float] = DISTANCE_WEIGHTS
) -> DataFrame:
    """Replace both traces with the MSE of their values, spectra and slopes, and the weighted sum ``distance``."""

    @F.arrow_udf("time_mse double, spectrum_mse double, slope_mse double")
    def compute_errors(truths: pa.Array, preds: pa.Array) -> pa.Array:
        return pa.array(
            [
                {
                    "time_mse": np.square(pred - truth).mean(),
                    "spectrum_mse": np.square(
                        np.abs(np.fft.rfft(pred)) - np.abs(np.fft.rfft(truth))
                    ).mean(),
                    "slope_mse": np.square(np.diff(pred - truth)).mean(),
                }
                for truth, pred in _iter_truncated_traces(truths, preds)
            ]
        )

    return _replace_traces(pairs, compute_errors("truth", "pred")).withColumn(
        "distance", linear_score(weights)
    )


def _replace_traces(pairs: DataFrame, metrics: Column) -> DataFrame:
    return (
        pairs.withColumn("_measures", metrics)
        .select("*", "_measures.*")
        .drop("_measures", "truth", "pred")
    )


def _iter_truncated_traces(
    truths: pa.Array, preds: pa.Array
) -> Iterator[list[np.ndarray]]:
    """Yield each row's traces as float64, truncated to the shorter one, with null or non-finite samples set to 0."""
    for pair in zip(truths, preds, strict=True):
        length = min(len(trace) for trace in pair)
        traces = (
            trace.values.to_numpy(zero_copy_only=False)[:length].astype(float)
            for trace in pair
        )
        yield [np.where(np.isfinite(trace), trace, 0.0) for trace in traces]
