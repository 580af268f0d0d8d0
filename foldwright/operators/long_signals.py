"""Alignment of signals that are too long for a single row or task, stored as one row per sample.

The time axis is split into blocks. Each holds a segment of the true signal, and the matching segment of the prediction
padded by the maximum shift on both sides. An FFT gives each block's partial cross-correlation at every lag
(overlap-save), and the partial results are summed. The padding also contains every sample needed to apply the shift,
so the samples are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns, named, index_range
from foldwright.functions.numeric import finite, integer_divide, square, is_non_constant
from foldwright.operators.joins import DimensionTable, lookup_join
from foldwright.runtime import checkpoint, repartition_by_key

# Block length including padding. Longer blocks are used if the padding requires it.
FFT_SAMPLES = 2**16
# Conservative bound on the rounding error of a dot product, relative to the magnitude of its terms.
_FFT_ROUNDING_ERROR = 1e-13
_PARTIAL_SCORES_SCHEMA = "lag array<int>, score array<double>, error array<double>"


@dataclass(frozen=True)
class SignalBlocks:
    """One row per key and block: ``start``, ``truth``, and ``pred`` padded with ``max_shift`` samples at each end."""

    blocks: DataFrame
    keys: Sequence[str]
    max_shift: int

    def best_lags(self) -> DataFrame:
        """Return, per key, the lag k that maximises the sum of ``truth[t] * pred[t - k]``, as ``shift_samples``.

        Ties go to the smallest lag. Lags within FFT rounding error of the best are rescored by direct summation.
        """
        candidates = checkpoint(
            self._contenders(
                self.blocks,
                F.arrow_udf(_fft_partial_scores, _PARTIAL_SCORES_SCHEMA)(
                    "truth", "pred"
                ),
            )
        )
        is_ambiguous = (F.size("lags") > 1) & (F.col("error") > 0)
        if not candidates.where(is_ambiguous).isEmpty():
            ambiguous_blocks = lookup_join(
                self.blocks,
                candidates.where(is_ambiguous),
                self.keys,
                how="inner",
                match_nulls=True,
            )
            direct_scores = F.arrow_udf(_direct_partial_scores, _PARTIAL_SCORES_SCHEMA)(
                "truth", "pred", "lags"
            )
            candidates = candidates.where(~is_ambiguous).unionByName(
                self._contenders(ambiguous_blocks, direct_scores)
            )
        return candidates.select(
            *columns(self.keys), F.array_min("lags").alias("shift_samples")
        )

    def align(self) -> tuple[DataFrame, DataFrame]:
        """Shift each prediction by its best lag, with zero padding, and subtract its mean offset from the true signal.

        Returns two DataFrames: one row per key with ``n_samples``, ``shift_samples`` and ``level_offset``, and one row
        per ``position`` with the ``truth`` and the ``aligned`` prediction.
        """
        lags = DimensionTable(self.best_lags(), self.keys)
        residual = F.col("shifted") - F.col("truth")
        offset = (
            F.when(is_non_constant(residual), F.avg(residual))
            .otherwise(F.min(residual))
            .alias("level_offset")
        )
        grouped = self._shifted(lags).groupBy(*columns(self.keys))
        alignments = grouped.agg(
            F.count("*").alias("n_samples"),
            F.min("shift_samples").alias("shift_samples"),
            offset,
        )
        alignments = DimensionTable(alignments, self.keys)
        aligned = (F.col("shifted") - F.col("level_offset")).alias("aligned")
        return alignments.table, self._shifted(alignments).select(
            *columns(self.keys), "position", "truth", aligned
        )

    def _shifted(self, lags: DimensionTable) -> DataFrame:
        blocks = lags.attach(self.blocks, match_nulls=True).withColumnRenamed(
            "truth", "_truths"
        )
        shifted = F.slice(
            "pred", self.max_shift - F.col("shift_samples") + 1, F.size("_truths")
        )
        samples = blocks.select("*", F.posexplode(shifted).alias("_place", "shifted"))
        return samples.withColumns(
            {
                "position": F.col("start") + F.col("_place"),
                "truth": F.get("_truths", "_place"),
            }
        )

    def _contenders(self, blocks: DataFrame, partial_scores: Column) -> DataFrame:
        """Return, per key, the ``lags`` whose total score could be the maximum, given the rounding ``error`` bound."""
        keys = columns(self.keys)
        block_scores = blocks.select(*keys, partial_scores.alias("_shares")).select(
            *keys, "_shares.*"
        )
        lag_scores = block_scores.select(
            *keys, F.inline(F.arrays_zip("lag", "score", "error"))
        )
        totals = lag_scores.groupBy(*keys, "lag").agg(
            F.sum("score").alias("score"), F.sum("error").alias("error")
        )
        lower_bound = F.max(F.col("score") - F.col("error")).over(
            Window.partitionBy(*keys)
        )
        candidates = totals.withColumn("_assured", lower_bound).where(
            F.col("score") + F.col("error") >= F.col("_assured")
        )
        return candidates.groupBy(*keys).agg(
            F.collect_list("lag").alias("lags"), F.max("error").alias("error")
        )


def build_signal_blocks(
    samples: DataFrame,
    keys: Sequence[str],
    is_truth: Column,
    is_pred: Column,
    max_shift: int,
    position: str = "position",
    value: str = "value",
) -> SignalBlocks:
    """Group each key's true and predicted samples into blocks, for lags of up to ``max_shift``.

    Positions are zero-based. Both signals are truncated to the shorter one, so a key with only one signal produces no
    blocks. Missing, null and non-finite samples count as 0, and duplicate samples count once.
    """
    block_size = max(FFT_SAMPLES, 1 << (4 * max_shift).bit_length()) - 2 * max_shift
    sample_index = F.col("_place")
    sample_cols = {
        "_is_truth": is_truth,
        "_place": column(position).cast("bigint"),
        "_value": finite(value, 0.0),
    }
    rows = samples.where(is_truth | is_pred).select(*columns(keys), *named(sample_cols))
    rows = rows.where(sample_index >= 0).fillna({"_is_truth": False})

    signal_lengths = [
        F.coalesce(F.max(F.when(in_signal, sample_index)) + 1, F.lit(0))
        for in_signal in (F.col("_is_truth"), ~F.col("_is_truth"))
    ]
    lengths = DimensionTable(
        rows.groupBy(*columns(keys)).agg(F.least(*signal_lengths).alias("_length")),
        keys,
    )
    margin = F.when(F.col("_is_truth"), 0).otherwise(max_shift)
    bounds = F.greatest(sample_index - margin, F.lit(0)), F.least(
        sample_index + margin, F.col("_length") - 1
    )
    block_samples = lengths.attach(rows, match_nulls=True).where(
        sample_index < F.col("_length")
    )
    block_samples = block_samples.withColumn(
        "_block",
        F.explode(F.sequence(*(integer_divide(bound, block_size) for bound in bounds))),
    )
    # One placeholder row per block ensures that every block exists, even within a long gap in the samples.
    placeholders = lengths.table.withColumn(
        "_block",
        F.explode(
            index_range(integer_divide(F.col("_length") + block_size - 1, block_size))
        ),
    )

    def assemble_block(group: pa.Table) -> pa.Table:
        start = group["_block"][0].as_py() * block_size
        length = min(block_size, group["_length"][0].as_py() - start)
        block = group.select(list(keys))[:1].append_column("start", pa.array([start]))
        for name, truth_flag, padding in (
            ("truth", True, 0),
            ("pred", False, max_shift),
        ):
            sparse = group.filter(pc.equal(group["_is_truth"], truth_flag))
            dense = np.zeros(length + 2 * padding)
            dense[sparse["_place"].to_numpy() - start + padding] = sparse[
                "_value"
            ].to_numpy()
            block = block.append_column(name, pa.array([dense]))
        return block

    array_cols = {name: F.lit(None).cast("array<double>") for name in ("truth", "pred")}
    schema = (
        rows.select(*columns(keys), sample_index.alias("start"))
        .withColumns(array_cols)
        .schema
    )
    block_keys = [*keys, "_block"]
    grouped = repartition_by_key(
        block_samples.unionByName(placeholders, allowMissingColumns=True), block_keys
    ).groupBy(*columns(block_keys))
    return SignalBlocks(
        checkpoint(grouped.applyInArrow(assemble_block, schema)), keys, max_shift
    )


def residual_powers(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``signal_power``, the residual ``noise_power`` and their ratio ``snr_db`` per key of aligned samples."""
    signal = F.sum(square("truth"))
    noise = F.sum(square(F.col("aligned") - F.col("truth")))
    snr_db = (10 * F.log10(F.try_divide(signal, noise))).alias("snr_db")
    return aligned.groupBy(*columns(keys)).agg(
        signal.alias("signal_power"), noise.alias("noise_power"), snr_db
    )


def _fft_partial_scores(truths: pa.Array, preds: pa.Array) -> pa.Array:
    rows = []
    for truth, pred, max_shift in _iter_blocks(truths, preds):
        n_fft = 1 << (len(pred) - 1).bit_length()
        lags = np.arange(max_shift, -max_shift - 1, -1, np.int32)
        scores = np.fft.irfft(
            np.fft.rfft(truth, n_fft).conj() * np.fft.rfft(pred, n_fft), n_fft
        )[: len(lags)]
        error = _FFT_ROUNDING_ERROR * np.linalg.norm(truth) * np.linalg.norm(pred)
        rows.append({"lag": lags, "score": scores, "error": np.full(len(lags), error)})
    return pa.array(rows)


def _direct_partial_scores(
    truths: pa.Array, preds: pa.Array, lag_lists: pa.Array
) -> pa.Array:
    def correlate(
        truth: np.ndarray, pred: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        return np.array([truth @ pred[start : start + len(truth)] for start in starts])

    rows = []
    for (truth, pred, max_shift), lag_list in zip(
        _iter_blocks(truths, preds), lag_lists, strict=True
    ):
        lags = lag_list.values.to_numpy()
        error = _FFT_ROUNDING_ERROR * correlate(
            np.abs(truth), np.abs(pred), max_shift - lags
        )
        rows.append(
            {
                "lag": lags,
                "score": correlate(truth, pred, max_shift - lags),
                "error": error,
            }
        )
    return pa.array(rows)


def _iter_blocks(
    truths: pa.Array, preds: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    for truth, pred in zip(truths, preds, strict=True):
        yield truth.values.to_numpy(), pred.values.to_numpy(), (
            len(pred) - len(truth)
        ) // 2
