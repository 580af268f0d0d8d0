import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from foldwright.operators.long_signals import build_signal_blocks
from foldwright.plans import ecg
from tests.brute_force import align_brute_force
from tests.support import assert_same_rows, collect_pandas

SAMPLE_SCHEMA = "channel string, is_truth boolean, position long, value double"


def make_signal_blocks(table, rows, max_shift):
    return build_signal_blocks(
        table(SAMPLE_SCHEMA, rows),
        ["channel"],
        F.col("is_truth"),
        ~F.col("is_truth"),
        max_shift,
    )


def to_sample_rows(channel, truth, pred):
    return [
        (channel, is_truth, *sample)
        for is_truth, values in ((True, truth), (False, pred))
        for sample in enumerate(values)
    ]


def test_alignment_matches_brute_force_for_large_lags(table, any_size):
    rng = np.random.default_rng(0)
    rows = []
    expected_fits = []
    expected_samples = []
    for channel, delay in (("late", 240), ("early", -250), (None, 0)):
        truth = rng.normal(size=4000)
        pred = np.roll(truth, delay)[:3900] + rng.normal(0.3, 0.5, 3900)
        truth[700:2100] = pred[700:2100] = truth[5] = pred[6] = 0
        channel_rows = [
            row
            for row in to_sample_rows(channel, truth.tolist(), pred.tolist())
            if row[3]
        ]
        rows += [
            *channel_rows,
            *channel_rows[::7],
            (channel, True, 5, math.nan),
            (channel, False, 6, None),
            (channel, True, -1, 9.0),
        ]
        lag, offset, aligned = align_brute_force(truth[:3900], pred, 250)
        assert lag == -delay
        expected_fits.append((channel, 3900, lag, offset))
        expected_samples += zip(
            [channel] * 3900,
            range(3900),
            truth[:3900].tolist(),
            aligned.tolist(),
            strict=True,
        )
    actual = make_signal_blocks(table, [*rows, ("one side", True, 0, 1.0)], 250).align()
    assert_same_rows(actual[0], expected_fits)
    assert_same_rows(actual[1], expected_samples)


def test_best_lags_handle_ties_and_fft_rounding_error_from_spikes(table, as_if_huge):
    signals = {
        "silent": ([0.0] * 50, [1.0] * 50),
        "two peaks": (
            [0.0] * 30 + [0.1] + [0.0] * 6 + [0.1] + [0.0] * 30,
            [0.0] * 33 + [0.3] + [0.0] * 34,
        ),
        "opposed": ([1.0, 2.0], [-3.0, -1.0]),
        "spikes": ([1e20] + [0.0] * 39, [1.0, 2.0, 5.0, 3.0] + [0.0] * 35 + [1e20]),
        "one sample": ([2.0], [3.0]),
    }
    blocks = make_signal_blocks(
        table,
        [
            row
            for channel, signal_pair in signals.items()
            for row in to_sample_rows(channel, *signal_pair)
        ],
        10,
    )
    assert_same_rows(
        blocks.best_lags(), zip(signals, [-10, -3, -10, -2, 0], strict=True)
    )
    assert make_signal_blocks(table, [], 10).align()[1].count() == 0


def test_multi_block_recording_is_aligned_and_written(spark, tmp_path):
    truth = np.random.default_rng(1).normal(size=200_000)
    pred = np.append(np.zeros(4321), truth[:-4321]) + 0.25
    origins = np.repeat(["device", "digitized"], len(truth))
    positions = np.tile(np.arange(len(truth)), 2)
    recording = {
        "lead_name": ["II"] * len(positions),
        "origin": origins,
        "position": positions,
        "value": [*truth, *pred],
    }
    pq.write_table(pa.table(recording), tmp_path / "ecg_recordings.parquet")

    lag, offset, aligned = align_brute_force(truth, pred, 5000)
    signal_energy = float(truth @ truth)
    noise_energy = float(np.square(aligned - truth).sum())
    result_df = ecg.align_recordings(spark, str(tmp_path), str(tmp_path / "out"))
    assert lag == -4321
    assert_same_rows(
        result_df,
        [
            (
                "II",
                len(truth),
                lag,
                offset,
                signal_energy,
                noise_energy,
                10 * math.log10(signal_energy / noise_energy),
            )
        ],
    )
    output_df = spark.read.parquet(str(tmp_path / "out/aligned_recordings"))
    assert np.allclose(collect_pandas(output_df).sort_values("position").value, aligned)
    assert output_df.select(F.input_file_name()).distinct().count() > 1
