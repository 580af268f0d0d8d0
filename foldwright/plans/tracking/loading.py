"""Ingest weekly batches of tracking files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import all_not_null, finite
from foldwright.operators.reshape import stack
from foldwright.plans.tracking.features import TRACK_KEY
from foldwright.sources import schemas
from foldwright.sources.files import escape_glob
from foldwright.sources.folders import read_shards
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import write_table

PHASE_SCHEMAS = {
    "input": schemas.TRACKING_INPUT_SCHEMA,
    "output": schemas.TRACKING_OUTPUT_SCHEMA,
}
_TABLE_NAME = "tracking_frames.parquet"
_WEEK_PHASE_KEY = ("week_no", "phase")


def load_weeks(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load files named like ``input_w03.csv`` and ``output_w03.csv`` into the target table and return its summary.

    The table is partitioned by week and phase, and a load overwrites only the partitions present in its input.
    Reloading or correcting a week therefore leaves the other weeks unchanged.
    """
    outputs = OutputStore(spark, out_dir)
    dfs_by_phase = {
        phase: read_shards(spark, f"{escape_glob(csv_dir)}/{phase}_*w*", schema)
        for phase, schema in PHASE_SCHEMAS.items()
    }
    raw_df = (
        stack(dfs_by_phase, "phase")
        .withColumn("week_no", F.regexp_extract("shard", r"_w(-?\d+)", 1).cast("int"))
        .drop("shard")
    )
    frames_df = raw_df.groupBy(*raw_df.columns).agg(F.count("*").alias("n_copies"))
    write_table(
        frames_df.hint("rebalance", *_WEEK_PHASE_KEY),
        outputs.path(_TABLE_NAME),
        partition_by=_WEEK_PHASE_KEY,
        mode="overwrite",
    )
    return summarise_by_week(outputs.read(_TABLE_NAME, frames_df.schema))


def summarise_by_week(frames_df: DataFrame) -> DataFrame:
    """Count rows, frames, tracks, plays and games per week and phase.

    Each level is rolled up from the previous one, which is much cheaper than several distinct counts over all frames.
    """
    counts_df = frames_df.groupBy(*_WEEK_PHASE_KEY, *TRACK_KEY).agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_frames"),
        F.count_if(~all_not_null([finite("x"), finite("y")])).alias("n_no_position"),
    )
    sum_cols = ["n_rows", "n_frames"]
    for count_col, key_length in (("n_tracks", 2), ("n_plays", 1), ("n_games", 0)):
        counts_df = counts_df.groupBy(*_WEEK_PHASE_KEY, *TRACK_KEY[:key_length]).agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.count("*").alias(count_col),
            F.sum("n_no_position").alias("n_no_position"),
        )
        sum_cols.append(count_col)
    return counts_df
