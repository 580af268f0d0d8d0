"""Spark session setup, shared scratch storage and common execution helpers."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.functions.columns import columns

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MAX_ARROW_BATCH_BYTES = 8 * 2**20
MIN_STATE_PARTITIONS = 16

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Keep streaming state on executor disks, and checkpoint only the changes from each micro-batch.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_CONFIG,
}

_setup_lock = threading.RLock()


def session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("foldwright").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session on the same cluster with the given SQL settings, without modifying the caller's session."""
    current_conf = spark.conf.getAll
    if settings.items() <= current_conf.items():
        return spark
    new_session = spark.newSession()
    for key, value in {
        **current_conf,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Return a streaming session with ``ROCKSDB_STATE_CONFIG``, defaulting to two shuffle partitions per core.

    Every micro-batch opens and commits a state store in each partition, even an empty one. The partition count is fixed
    on a query's first run, so set ``spark.sql.shuffle.partitions`` up front if it will move to a larger cluster.
    """
    default_partitions = max(
        2 * spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
    )
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or str(
        default_partitions
    )
    return clone_session(
        spark, {**ROCKSDB_STATE_CONFIG, "spark.sql.shuffle.partitions": num_partitions}
    )


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the session's Arrow batches at ``MAX_ARROW_BATCH_BYTES``, unless a limit is already configured.

    Spark's default suits narrow rows. With wide rows, it holds several 64 MB copies per task in off-heap memory.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, MAX_ARROW_BATCH_BYTES)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="foldwright-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting unset. It then gets a temporary folder that lasts
    as long as the process.
    """
    with _setup_lock:
        configured_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, so that it is computed once and survives executor loss."""
    sc = df.sparkSession.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def make_thread_safe(df: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame that is safe to query from multiple threads.

    Spark evaluates expressions over a ``LocalRelation`` during planning, where threads can race on the lambda variables
    of array functions and produce wrong results. Such DataFrames are checkpointed; others are returned unchanged.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    has_local_relation = any(
        leaves.apply(index).nodeName() == "LocalRelation"
        for index in range(leaves.size())
    )
    return checkpoint(df) if has_local_relation else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions than the cluster has cores.

    Use before CPU-heavy work. Large scans already have enough partitions and are returned unchanged,
    so this never shuffles large data. With ``keys``, a subsequent operation on those keys reuses the exchange.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *columns(keys))


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key before work that is expensive relative to its input size.

    The partition count is explicit, because adaptive query execution would otherwise coalesce partitions by size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns(keys)
    )


def parallel_map(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        spark = SparkSession.active()
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent actions, such as a job's final writes, concurrently."""
    return parallel_map(lambda action: action(), actions)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows (settings, fitted parameters) without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
