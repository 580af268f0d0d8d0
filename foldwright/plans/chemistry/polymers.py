"""Ingestion of polymer measurements and prediction of missing property values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import named
from foldwright.functions.vectors import entries
from foldwright.learning.crossval import cross_validate
from foldwright.learning.estimators import (
    REGRESSION,
    boosted,
    per_target_learners,
    repartition_for_training,
)
from foldwright.learning.metrics import unpivot_by_target, regression_metrics
from foldwright.learning.splits import group_fold
from foldwright.learning.stages import TableEncoder
from foldwright.operators.cleaning import dedupe, replace_non_finite
from foldwright.operators.profiling import corr_matrix, coverage_gain
from foldwright.operators.reshape import stack, to_wide
from foldwright.plans.chemistry.molecules import (
    NUM_DESCRIPTORS,
    POLYMER_PROPERTIES,
    family,
)
from foldwright.runtime import checkpoint, run_concurrently
from foldwright.sources import schemas
from foldwright.sources.folders import SOURCE_FILE_COLUMN, TableRule, load_dataset
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import write_table

TRAIN_FILE = "train.csv"
TEST_FILE = "test.csv"
# Matches the names of files that contain training measurements.
TRAINING_FILE_RULE = TableRule(
    r"(?s)(train|additional|extra|supplemental|augment).*\.csv\Z",
    schemas.POLYMER_RECORDS_SCHEMA,
    ["smiles"],
)
NUM_FOLDS = 5
# Some properties have few measurements, so the trees are shallow.
GBT_REGRESSOR = boosted(REGRESSION, trees=20, depth=2, step=0.2)
_TABLE_NAME = "training_table"


def merge_sources(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a directory tree of polymer files into the stored training table, deduplicated by SMILES.

    Records from the main training file take precedence, then the first file by name, then the lowest ID. The merge
    is insert-only, so rerunning it on the same files is idempotent. Also writes the gain in label coverage, the
    records without a SMILES string and the skipped files.
    """
    outputs = OutputStore(spark, out_dir)
    dataset = load_dataset(spark, csv_dir, {"polymers": TRAINING_FILE_RULE})
    records = dataset.tables["polymers"].select(
        "smiles", "record_id", SOURCE_FILE_COLUMN, *POLYMER_PROPERTIES
    )
    records = checkpoint(replace_non_finite(records, POLYMER_PROPERTIES))
    is_main_file = F.col(SOURCE_FILE_COLUMN) == TRAIN_FILE
    has_structure = F.coalesce(F.col("smiles") != "", F.lit(False))
    deduped_df = dedupe(
        records.where(has_structure),
        ["smiles"],
        [~is_main_file, SOURCE_FILE_COLUMN, "record_id"],
        "n_records",
    )

    new_records = deduped_df.join(
        outputs.read(_TABLE_NAME, deduped_df.schema), "smiles", "anti"
    )
    write_table(new_records, outputs.path(_TABLE_NAME), mode="append")
    merged = outputs.read(_TABLE_NAME, deduped_df.schema)
    run_concurrently(
        lambda: outputs.json(
            "label_gain",
            coverage_gain(merged.where(is_main_file), merged, POLYMER_PROPERTIES),
        ),
        lambda: outputs.csv("records_without_structure", records.where(~has_structure)),
        lambda: outputs.csv("skipped_files", dataset.skipped),
    )
    return merged


def property_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and the number of paired measurements for each pair of polymer properties."""
    return corr_matrix(family(spark, data_dir, "polymer"), POLYMER_PROPERTIES)


def property_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict five sparsely measured properties from descriptors, with one boosted model per property.

    Measured values get out-of-fold predictions, with folds grouped by SMILES. Missing values are predicted by
    models refit on all measurements.
    """
    outputs = OutputStore(spark, out_dir)
    descriptors = entries("descriptors", NUM_DESCRIPTORS, "descriptor")
    metadata_cols = ["record_id", SOURCE_FILE_COLUMN, "fold"]
    polymers = (
        replace_non_finite(family(spark, data_dir, "polymer"), POLYMER_PROPERTIES)
        .withColumn("fold", group_fold(["smiles"], NUM_FOLDS))
        .select(*metadata_cols, *POLYMER_PROPERTIES, *named(descriptors))
    )
    features_df = repartition_for_training(polymers, ["record_id"])
    learners = per_target_learners(GBT_REGRESSOR, POLYMER_PROPERTIES)
    models = cross_validate(
        features_df, learners, NUM_FOLDS, TableEncoder(list(descriptors)), refit=True
    )

    labeled_df = unpivot_by_target(
        models.out_of_fold(features_df), POLYMER_PROPERTIES, metadata_cols
    ).where(F.col("truth").isNotNull())
    unlabeled_df = unpivot_by_target(
        models.on_all.transform(features_df), POLYMER_PROPERTIES, metadata_cols
    ).where(F.col("truth").isNull())
    predictions = checkpoint(stack([labeled_df, unlabeled_df]))
    test_df = predictions.where(F.col(SOURCE_FILE_COLUMN) == TEST_FILE)
    run_concurrently(
        lambda: outputs.json(
            "property_errors", regression_metrics(predictions, ["target_name"])
        ),
        lambda: outputs.csv(
            "submission",
            to_wide(test_df, ["record_id"], "target_name", POLYMER_PROPERTIES, "pred"),
        ),
    )
    renames = {
        "target_name": "property_name",
        "truth": "measured",
        "pred": "prediction",
    }
    return predictions.select(
        "record_id", "target_name", "truth", "fold", "pred"
    ).withColumnsRenamed(renames)
