"""Score and export ECG signals digitized from printouts. Input rows are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.fields import composite_id
from foldwright.functions.numeric import finite
from foldwright.operators import signals
from foldwright.operators.joins import lookup_join
from foldwright.operators.long_signals import residual_powers, build_signal_blocks
from foldwright.operators.reshape import array_to_long
from foldwright.runtime import spread
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import deduplicate_scan, load, read_csv

LEAD_KEY = ("record_id", "lead_name")
# Maximum alignment shift in samples, equal to ten seconds.
MAX_SHIFT = 5000


def load_lead_pairs(spark: SparkSession, data_dir: str, min_samples: int) -> DataFrame:
    """Load each lead's device trace paired with its digitized trace."""
    leads = spread(load(spark, data_dir, "ecg_leads"), *LEAD_KEY)
    origin = F.col("origin")
    return signals.pair_traces(
        leads,
        LEAD_KEY,
        "samples",
        origin == "device",
        origin == "digitized",
        min_samples,
    )


def build_submission_rows(leads: DataFrame) -> DataFrame:
    """Explode leads into one row per sample, with a composite id such as ``17_aVR_0``."""
    samples = array_to_long(leads, LEAD_KEY, "samples")
    return samples.select(
        composite_id(*LEAD_KEY, "position").alias("sample_id"),
        finite("value").alias("sample_value"),
    )


def snr_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align each digitized lead to the ground truth in time and baseline, and compute the pooled SNR per record.

    Also writes the aligned signals and the mean score over records.
    """
    outputs = OutputStore(spark, out_dir)
    aligned = outputs.table(
        "aligned_signals", signals.align_signals(load_lead_pairs(spark, data_dir, 1))
    ).drop("aligned")
    record_scores = signals.snr(aligned, ["record_id"])
    outputs.json(
        "mean_score",
        record_scores.agg(F.coalesce(F.avg("snr_db"), F.lit(0.0)).alias("mean_snr_db")),
    )
    return lookup_join(
        aligned,
        record_scores.withColumnRenamed("snr_db", "record_snr_db"),
        ["record_id"],
    )


def align_recordings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Align each lead's digitized recording, of any length, to the device recording in time and baseline, and score it.

    Reads ``ecg_recordings``: ``lead_name``, ``origin``, ``position`` and ``value``. Writes the aligned samples with the
    same schema.
    """
    recordings = load(spark, data_dir, "ecg_recordings")
    key_cols = ["lead_name"]
    origin = F.col("origin")
    alignments, samples = build_signal_blocks(
        recordings, key_cols, origin == "device", origin == "digitized", max_shift
    ).align()
    aligned_recordings = samples.select(
        *key_cols,
        F.lit("aligned").alias("origin"),
        "position",
        F.col("aligned").alias("value"),
    )
    OutputStore(spark, out_dir).table("aligned_recordings", aligned_recordings)
    return alignments.join(residual_powers(samples, key_cols), key_cols)


def signal_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each digitized lead and the ground truth in amplitude, spectrum and slope."""
    return signals.signal_distance(load_lead_pairs(spark, data_dir, 2))


def submission_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the digitized signals as CSV with one row per sample, and return the rows read back from the files."""
    outputs = OutputStore(spark, out_dir)
    submission_rows = build_submission_rows(
        deduplicate_scan(
            load(spark, data_dir, "ecg_leads").where(F.col("origin") == "digitized"),
            LEAD_KEY,
        )
    )
    outputs.csv("submission", submission_rows)
    return read_csv(spark, outputs.path("submission"), submission_rows.schema)
