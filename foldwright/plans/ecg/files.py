"""Ingest ECG signal files and digitize scanned printouts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import all_not_null
from foldwright.learning.printouts import (
    ChartLayout,
    fit_trace_network,
    digitize_charts,
)
from foldwright.learning.splits import TEST, TRAIN, VALID, in_split
from foldwright.learning.vision import PatchNetwork
from foldwright.operators.reshape import stack
from foldwright.operators.signals import align_signals, pair_traces, snr
from foldwright.operators.summaries import group_summary
from foldwright.plans.ecg.scoring import LEAD_KEY, build_submission_rows
from foldwright.runtime import checkpoint, run_concurrently
from foldwright.sources.media import build_media_manifest, read_scans, read_signals
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

# The twelve standard leads, in storage order.
LEADS = ("I", "II", "III", "aVR", "aVL", "aVF", "V1", "V2", "V3", "V4", "V5", "V6")
# Three rows of four panels above a rhythm strip, each spanning +3 to -3 mV.
STANDARD_PRINTOUT = ChartLayout(
    [
        ("I", "aVR", "V1", "V4"),
        ("II", "aVL", "V2", "V5"),
        ("III", "aVF", "V3", "V6"),
        ("II",),
    ],
    limit=3.0,
)
# Hold out 15% of the records with ground-truth traces for validation.
VALID_CYCLE, VALID_REMAINDERS = 20, (3, 4, 5)


def ingest_signals(
    spark: SparkSession, media_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the signal files that have a matching printout into a long-format sample table, and summarise each lead.

    Files are read from ``images`` and ``signals`` and are named after their record. Files without a match are listed
    in ``unmatched_files``.
    """
    outputs = OutputStore(spark, out_dir)
    manifest = checkpoint(
        build_media_manifest(spark, f"{media_dir}/images", f"{media_dir}/signals")
    )
    is_matched = all_not_null(["image_path", "signal_path"])
    matched_paths = manifest.where(is_matched).select(
        F.col("signal_path").alias("path")
    )
    samples = read_signals(spark, f"{media_dir}/signals", LEADS, matched_paths)
    samples = samples.select(
        F.col("stem").cast("bigint"), "channel", "t", "value"
    ).toDF(*LEAD_KEY, "t", "value")
    saved_samples, _ = run_concurrently(
        lambda: outputs.table("samples", samples),
        lambda: outputs.csv("unmatched_files", manifest.where(~is_matched)),
    )
    coverage_aggs = {
        "n_samples": ("count", "value"),
        "first_t": ("min", "t"),
        "last_t": ("max", "t"),
    }
    return group_summary(
        saved_samples,
        LEAD_KEY,
        coverage_aggs
        | {f"{stat}_value": (stat, "value") for stat in ("min", "max", "mean")},
    )


def digitize_printouts(
    spark: SparkSession,
    scan_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    columns_per_trace: int = 16,
    max_slant: float = STANDARD_PRINTOUT.max_slant,
) -> DataFrame:
    """Digitize the twelve leads in each record's latest readable scan, using a network trained on ground-truth traces.

    Records with device traces in ``data_dir`` are split into training and validation sets. Training uses
    ``columns_per_trace`` columns of each lead. Also writes the model, its validation score, the signals with one row
    per sample, the unreadable scans, and the scans whose skew exceeds ``max_slant`` and so was not fully corrected.
    """
    outputs = OutputStore(spark, out_dir)
    layout = replace(STANDARD_PRINTOUT, max_slant=max_slant)
    scans = read_scans(spark, scan_dir)
    device_leads = load(spark, data_dir, "ecg_leads").where(F.col("origin") == "device")
    labelled_records = device_leads.select(
        "record_id", F.lit(True).alias("is_measured")
    ).distinct()
    records = scans.chosen.withColumn(
        "record_id", F.col("image_id").cast("bigint")
    ).join(labelled_records, "record_id", "left")
    is_validation = F.pmod("record_id", F.lit(VALID_CYCLE)).isin(*VALID_REMAINDERS)
    split = (
        F.when(F.isnull("is_measured"), TEST)
        .when(is_validation, VALID)
        .otherwise(TRAIN)
    )
    records = checkpoint(records.withColumn("split", split))
    true_leads = checkpoint(
        device_leads.join(records, "record_id")
        .dropna(subset="samples")
        .dropDuplicates(list(LEAD_KEY))
    )

    train_leads = true_leads.where(in_split(TRAIN)).withColumnRenamed(
        "lead_name", "channel"
    )
    model = fit_trace_network(scans.images, train_leads, layout, columns_per_trace)
    digitized = digitize_charts(
        scans.images, PatchNetwork.load(outputs.model("trace_network", model)), layout
    )
    digitized = digitized.withColumnRenamed("channel", "lead_name").join(
        records, "image_id"
    )
    leads = outputs.table(
        "digitized_leads",
        digitized.select(*LEAD_KEY, "scan_id", "split", "samples", "slant"),
    )
    skewed_scans = (
        leads.where(F.abs("slant") > max_slant)
        .select("record_id", "scan_id", "slant")
        .distinct()
    )
    run_concurrently(
        lambda: outputs.csv("submission", build_submission_rows(leads)),
        lambda: outputs.json(
            "validation_score", _compute_validation_score(true_leads, leads)
        ),
        lambda: outputs.csv("unreadable_scans", scans.unreadable),
        lambda: outputs.csv("askew_scans", skewed_scans),
    )
    return leads.drop("slant")


def _compute_validation_score(
    true_leads: DataFrame, digitized_leads: DataFrame
) -> DataFrame:
    is_ground_truth = F.col("side") == "known"
    validation_leads = stack(
        {"known": true_leads, "read": digitized_leads}, "side"
    ).where(in_split(VALID))
    scores = snr(
        align_signals(
            pair_traces(
                validation_leads, LEAD_KEY, "samples", is_ground_truth, ~is_ground_truth
            )
        ),
        ["record_id"],
    )
    return scores.agg(
        F.count("snr_db").alias("n_records"), F.avg("snr_db").alias("mean_snr_db")
    )
