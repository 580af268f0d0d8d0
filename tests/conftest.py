from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from foldwright.operators import (
    correlation,
    graphs,
    joins,
    long_signals,
    mentions,
    nearest,
    quantiles,
    sequences,
    spatial,
    subwords,
)
from foldwright.runtime import create_literal_df, session
from foldwright.streaming import allocation
from tests.messy import write_messy_tables
from tests.support import get_tables_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with one task retry and a daylight saving time zone. Neither should affect results."""
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    spark_session = session("local[*, 2]", config)
    spark_session.sparkContext.setLogLevel("ERROR")
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a small DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower all size thresholds so that small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 7)
    monkeypatch.setattr(sequences, "MAX_BLOCKS", 60)
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", 3)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 100)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(spatial, "CROWDED_SCENE", 12)
    monkeypatch.setattr(nearest, "REGION_ROWS", 40)
    monkeypatch.setattr(graphs, "NEIGHBORS_PER_LIST", 16)
    monkeypatch.setattr(correlation, "TILE_FEATURES", 24)
    monkeypatch.setattr(correlation, "STRIP_FEATURES", 8)
    monkeypatch.setattr(correlation, "CHUNK_VALUES", 1200)
    monkeypatch.setattr(correlation, "FAN_IN", 2)
    monkeypatch.setattr(long_signals, "FFT_SAMPLES", 64)
    monkeypatch.setattr(mentions, "MATCHER_CHARACTERS", 60)
    monkeypatch.setattr(allocation, "SORTED_BARS", 640)
    monkeypatch.setattr(allocation, "BLOCK_BARS", 100)
    monkeypatch.setattr(subwords, "PASSES_PER_CHECKPOINT", 2)
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in config.items():
        spark.conf.set(name, value)
    yield
    for name in config:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default thresholds and with :func:`as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def evaluate(table: Callable[..., DataFrame]) -> Callable[..., list]:
    """Return a helper that applies a column function to a list of values and collects the results in input order."""

    def evaluate_column(
        column_fn: Callable[[str], Column], data_type: str, values: list
    ) -> list:
        df = table(f"place int, value {data_type}", enumerate(values))
        return [
            result
            for _, result in sorted(df.select("place", column_fn("value")).collect())
        ]

    return evaluate_column
