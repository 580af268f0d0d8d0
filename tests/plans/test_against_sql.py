"""Check that every job with a reference SQL query produces the same result as that query."""

import pytest

from foldwright.plans import get_job_registry
from tests.support import assert_matches_sql, get_executed_plan, get_sql_path

JOBS = {
    name: job for name, job in get_job_registry().items() if get_sql_path(job).exists()
}
# Jobs that choose their execution plan based on the size of a group or lookup table.
SIZE_AWARE_JOBS = [
    *(name for name in JOBS if name.startswith("market.")),
    "chemistry.solvent_mix",
    "commerce.order_trends",
    "commerce.supply_graph",
    "corpus.curriculum_stages",
    "corpus.label_mentions",
    "embeddings.correlation_matrix",
    "houses.clean_features",
    "houses.design_matrix",
    "loans.box_stats",
    "loans.encode_scale",
    "loans.numeric_profile",
    "loans.segment_payback",
    "scoring.classifier_metrics",
    "scoring.classifier_roc_curve",
    "scoring.road_error_slices",
    "tracking.formation",
    "tracking.motion_baseline",
    "tracking.neighbor_features",
    "tracking.temporal_features",
]


def check(spark, job_name, data_dir):
    result = JOBS[job_name](spark, data_dir)
    assert_matches_sql(
        result, get_sql_path(JOBS[job_name]).read_text(encoding="utf-8"), data_dir
    )
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in get_executed_plan(result)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_messy_data(spark, messy_dir, name):
    check(spark, name, messy_dir)


@pytest.mark.parametrize("name", SIZE_AWARE_JOBS)
def test_job_matches_sql_with_large_table_plan(spark, messy_dir, as_if_huge, name):
    check(spark, name, messy_dir)
