"""Molecular features built from descriptors, atoms and bonds precomputed by a chemistry toolkit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import finite, is_finite
from foldwright.functions.vectors import to_dense_array, entries, take
from foldwright.learning.blending import blend
from foldwright.learning.encoding import random_fourier_features
from foldwright.learning.estimators import (
    REGRESSION,
    boosted,
    fit_models,
    with_label_column,
    forest,
    ridge,
    repartition_for_training,
)
from foldwright.learning.metrics import regression_metrics
from foldwright.learning.selection import (
    collect_selected_indices,
    correlation_ranking,
    add_power_features,
    select_by_model,
    select_by_variance,
    variance_ranking,
)
from foldwright.learning.splits import HOLDOUT, SCORE, TRAIN, group_holdout, in_split
from foldwright.learning.stages import TableEncoder
from foldwright.operators import graphs
from foldwright.runtime import checkpoint, create_literal_df, run_concurrently, spread
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

NUM_DESCRIPTORS = 32
POLYMER_PROPERTIES = ("density", "tc", "tg", "rg", "ffv")
EXPANDED_FEATURES_PER_PROPERTY = 10


def family(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the molecule records of one family: ``polymer``, ``melting`` or ``solvent``."""
    return load(spark, data_dir, "molecule_records").where(F.col("family") == name)


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate atomic numbers over three hops of the bond graph, then max- and mean-pool per hop and molecule."""
    molecules = load(spark, data_dir, "molecule_records").where(F.size("atoms") > 0)
    pooled = graphs.graph_features(molecules, "atoms", "bonds").select(
        "record_id", *graphs.graph_feature_names()
    )
    return pooled.withColumnsRenamed({"n_nodes": "n_atoms", "n_edges": "n_bonds"})


def fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 300 random Fourier features per record, which let a linear model approximate a Gaussian kernel."""
    descriptors_df = spread(
        load(spark, data_dir, "molecule_records")
        .select("record_id", "descriptors")
        .dropna()
    )
    return descriptors_df.select(
        "record_id",
        random_fourier_features("descriptors", NUM_DESCRIPTORS).alias("features"),
    )


def varying_descriptors(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Keep the ``k`` highest-variance descriptors, as an unsupervised first step of feature selection."""
    descriptors_df = (
        load(spark, data_dir, "molecule_records")
        .select("record_id", "descriptors")
        .dropna()
    )
    return select_by_variance(descriptors_df, "descriptors", NUM_DESCRIPTORS, k)


def descriptor_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank descriptors by variance and by correlation with each polymer property.

    Also writes the polymers with squares and roots of each property's ten most correlated descriptors.
    """
    polymers = (
        family(spark, data_dir, "polymer")
        .dropna(subset="descriptors")
        .select("record_id", "descriptors", *POLYMER_PROPERTIES)
    )
    correlations = correlation_ranking(
        polymers, "descriptors", NUM_DESCRIPTORS, POLYMER_PROPERTIES
    )
    ranking = correlations.join(
        variance_ranking(polymers, "descriptors", NUM_DESCRIPTORS), "feature_no"
    ).select(
        F.col("target_name").alias("property_name"),
        "feature_no",
        "variance",
        "variance_rank",
        "n_labels",
        "correlation",
        "correlation_rank",
        (
            (F.col("correlation_rank") <= EXPANDED_FEATURES_PER_PROPERTY)
            & F.col("correlation").isNotNull()
        ).alias("is_expanded"),
    )
    ranking = checkpoint(ranking)
    expanded = add_power_features(
        polymers, "descriptors", collect_selected_indices(ranking, "is_expanded")
    )
    OutputStore(spark, out_dir).table("expanded_polymers", expanded)
    return ranking


def recursive_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the eight descriptors that best predict free volume, using recursive feature elimination.

    Each round refits a random forest and drops four descriptors.
    """
    polymers = family(spark, data_dir, "polymer").dropna(subset="descriptors")
    polymers = polymers.select(
        "record_id",
        to_dense_array("descriptors", NUM_DESCRIPTORS).alias("descriptors"),
        "ffv",
    )
    labeled_df = repartition_for_training(
        polymers.where(is_finite("ffv")), ["record_id"]
    )
    selection_results = select_by_model(
        labeled_df,
        "descriptors",
        NUM_DESCRIPTORS,
        forest(REGRESSION, depth=5).on(label="ffv"),
        k=8,
        step=4,
    )
    selected_indices = [
        result.feature_no for result in selection_results if result.dropped_in is None
    ]
    OutputStore(spark, out_dir).table(
        "reduced_polymers",
        polymers.withColumn("descriptors", take("descriptors", selected_indices)),
    )
    rows = [
        (index, dropped_in, dropped_in is None, importance)
        for index, dropped_in, importance in selection_results
    ]
    return create_literal_df(
        spark,
        rows,
        "feature_no int, dropped_in int, is_selected boolean, importance double",
    )


def melting_point_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict melting points from pooled graph features and descriptors, averaging a ridge and a boosted model.

    The holdout split is grouped by SMILES, so the error reflects unseen molecules.
    """
    outputs = OutputStore(spark, out_dir)
    descriptors = entries("descriptors", NUM_DESCRIPTORS, "descriptor")
    label = finite("tm")
    split = (
        F.when(label.isNull(), SCORE)
        .when(group_holdout(["smiles"], 0.1), HOLDOUT)
        .otherwise(TRAIN)
    )
    feature_cols = [*descriptors, *graphs.graph_feature_names()]
    molecules = graphs.graph_features(
        family(spark, data_dir, "melting"), "atoms", "bonds"
    ).withColumns(descriptors)
    features_df = repartition_for_training(
        molecules.select(
            "record_id", label.alias("measured"), split.alias("split"), *feature_cols
        ),
        ["record_id"],
    )
    learners = {
        "pred_ridge": ridge(),
        "pred_boosted": boosted(REGRESSION, trees=15, depth=3),
    }
    learners = with_label_column(learners, "measured", without_examples=0.0)
    scored_df = fit_models(
        features_df.where(in_split(TRAIN)), learners, TableEncoder(feature_cols)
    ).transform(features_df)
    predictions = checkpoint(
        scored_df.select(
            "record_id", "measured", "split", blend(list(learners)).alias("prediction")
        )
    )
    run_concurrently(
        lambda: outputs.json(
            "holdout_error",
            regression_metrics(
                predictions.where(in_split(HOLDOUT)), [], "measured", "prediction"
            ),
        ),
        lambda: outputs.csv(
            "submission",
            predictions.where(in_split(SCORE)).select("record_id", "prediction"),
        ),
    )
    return predictions
