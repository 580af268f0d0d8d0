import sys
from pathlib import Path

import pytest

from foldwright import runtime
from foldwright.__main__ import main
from foldwright.plans import get_job_registry
from tests.support import assert_same_rows


def test_checkpoints_are_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get(runtime.SHARED_FOLDER_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = runtime.checkpoint(spark.range(3))
    assert (
        checkpointed_df.count() == 3
        and set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    )
    assert Path(runtime.new_scratch_path(spark, "x")).parent == shared_dir


def test_shared_dir_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SHARED_FOLDER_SETTING", "spark.some.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(runtime.get_shared_dir(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        runtime.get_shared_dir(spark)


def test_spread_repartitions_only_under_partitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    well_partitioned_df = spark.range(0, 100, numPartitions=50)
    assert runtime.spread(well_partitioned_df) is well_partitioned_df
    assert (
        runtime.spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_parallel_actions_preserve_order_and_propagate_errors(spark):
    assert runtime.parallel_map(lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(lambda: 1, lambda: 1 / 0)


def test_cli_runs_job(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(sys.modules[main.__module__], "session", lambda: spark)
    main(["commerce.monthly_revenue", tiny_dir, "--output", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == spark.read.parquet(str(tmp_path / "monthly_revenue")).count()
        > 0
    )


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_job_registry())


@pytest.mark.parametrize(
    "wrong", [[(1, 1.001)], [(1, None)], [(1.0, 1.0)], [], [(1, 1.0), (1, 1.0)]]
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [(1, 1.0)])


def test_stateful_session_sizes_shuffle_partitions_to_cluster_unless_configured(spark):
    conf_key = "spark.sql.shuffle.partitions"
    default_session = spark.newSession()
    default_session.conf.unset(conf_key)
    assert runtime.create_stateful_session(default_session).conf.get(conf_key) == str(
        runtime.MIN_STATE_PARTITIONS
    )
    assert default_session.conf.get(conf_key) == "200"
    assert (
        runtime.create_stateful_session(spark).conf.get(conf_key)
        == spark.conf.get(conf_key)
        == "4"
    )
