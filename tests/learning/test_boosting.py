"""Compare gradient-boosted models fitted jointly in shared data passes with individual MLlib fits."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from foldwright.learning.estimators import (
    CLASSIFICATION,
    REGRESSION,
    boosted,
    fit_models,
    get_fitted_model,
    per_target_learners,
)
from foldwright.learning.selection import importances
from foldwright.learning.stages import TREE_FEATURES, chain_stages
from foldwright.runtime import checkpoint


def make_synthetic_data(spark, num_rows):
    """Generate continuous, discrete, sparse and constant features, with null labels on every tenth row."""
    a = F.randn(1)
    b = F.floor(5 * F.rand(2))
    c = F.greatest(F.randn(3) - 1, F.lit(0.0))
    df = spark.range(num_rows, numPartitions=3).withColumns(
        {"a": a, "b": b, "c": c, "noise": F.randn(4)}
    )
    vector = array_to_vector(F.array("a", "b", "c", F.lit(1.0)))
    df = df.select(
        "*", vector.alias(TREE_FEATURES, metadata={"ml_attr": {"num_attrs": 4}})
    )
    y = F.expr("if(id % 10 > 0, a * b - 3 * c + noise, null)")
    return checkpoint(df.withColumns({"y": y, "label": (y > 0).cast("int")}))


def collect_predictions(models, df, prediction_cols):
    return (
        models.transform(df)
        .orderBy("id")
        .select(*prediction_cols)
        .toPandas()
        .to_numpy()
    )


def assert_matches_individual_fits(df, learners):
    joint_models = fit_models(df, learners)
    individual_models = chain_stages(
        *(fit_models(df, {name: learner}) for name, learner in learners.items())
    )
    assert all(get_fitted_model(individual_models, name) for name in learners)
    assert np.allclose(
        collect_predictions(joint_models, df, learners),
        collect_predictions(individual_models, df, learners),
        rtol=0,
        atol=1e-9,
    )
    assert all(
        np.allclose(
            importances(joint_models, name, 4), importances(individual_models, name, 4)
        )
        for name in learners
    )
    return joint_models


def count_fit_jobs(spark, df, learners):
    """Count a fit's Spark jobs from the IDs of two marker jobs, since it submits jobs from multiple threads."""
    sc = spark.sparkContext

    def run_marker_job():
        sc.setLocalProperty("spark.jobGroup.id", "marker")
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(sc.statusTracker().getJobIdsForGroup("marker"))

    start_job_id = run_marker_job()
    fit_models(df, learners)
    return run_marker_job() - start_job_id - 1


def test_job_count_is_independent_of_param_grid_size(spark):
    df = make_synthetic_data(spark, 500)
    small_grid, large_grid = (
        {
            f"p_{i}": boosted(CLASSIFICATION, 2, 2, i / 10)
            for i in range(1, grid_size + 1)
        }
        for grid_size in (2, 6)
    )
    assert count_fit_jobs(spark, df, large_grid) == count_fit_jobs(
        spark, df, small_grid
    )


@pytest.mark.parametrize("size", [8, 600, 30_000])
def test_joint_fit_matches_individual_fits(spark, size):
    learners = {
        "shallow": boosted(CLASSIFICATION, trees=3, depth=2, step=0.5),
        "deep": boosted(
            CLASSIFICATION, trees=2, depth=4, step=0.05, minInstancesPerNode=20
        ),
        "squared": boosted(REGRESSION, trees=2, depth=3),
    }
    assert_matches_individual_fits(make_synthetic_data(spark, size), learners)


def test_job_count_is_independent_of_target_count(spark):
    df = make_synthetic_data(spark, 500)
    booster = boosted(REGRESSION, 2, 2)
    two_targets = per_target_learners(booster, ["a", "b"])
    four_targets = per_target_learners(booster, ["a", "b", "c", "noise"])
    assert count_fit_jobs(spark, df, four_targets) == count_fit_jobs(
        spark, df, two_targets
    )


def test_joint_fit_trains_each_target_on_its_labeled_rows(spark):
    booster = boosted(REGRESSION, 2, 2)
    learners = per_target_learners(booster, ["a", "b", "y"]) | {
        "corrected": booster.on(label="a", baseline="c")
    }
    assert_matches_individual_fits(make_synthetic_data(spark, 600), learners)


def test_joint_fit_respects_weights_and_subsampling(spark):
    booster = boosted(CLASSIFICATION, 2, 2)
    subsampled_booster = boosted(CLASSIFICATION, 2, 2, subsamplingRate=0.5)
    assert_matches_individual_fits(
        make_synthetic_data(spark, 500),
        {
            "plain": booster,
            "weighted": booster.on(weight="b"),
            "halved": subsampled_booster,
        },
    )


def test_long_joint_fit_can_be_saved_and_leaks_no_cached_rdds(spark, tmp_path):
    df = make_synthetic_data(spark, 500)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    learners = {
        f"p_{num_trees}": boosted(REGRESSION, num_trees, depth=1).on(label="y")
        for num_trees in (2, 22)
    }
    cached_before = set(get_cached_rdds())
    models = assert_matches_individual_fits(df, learners)
    assert set(get_cached_rdds()) <= cached_before
    models.save(str(tmp_path / "models"))
    loaded = PipelineModel.load(str(tmp_path / "models"))
    assert np.array_equal(
        collect_predictions(loaded, df, learners),
        collect_predictions(models, df, learners),
    )


def test_joint_classifiers_reject_non_binary_labels(spark):
    learners = {
        f"p_{depth}": boosted(CLASSIFICATION, 1, depth).on(label="b")
        for depth in (1, 2)
    }
    with pytest.raises(Exception, match="labels must be 0 or 1"):
        fit_models(make_synthetic_data(spark, 100), learners)
