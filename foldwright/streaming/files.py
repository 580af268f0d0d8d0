"""File sources and sinks for streaming from an input directory into a job's output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import write_table

DEFAULT_BATCH_BYTES = 256 * 2**20


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files from a directory, oldest first, in micro-batches of about ``batch_bytes`` (at least one file)."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.option("maxBytesPerTrigger", batch_bytes).load(input_dir)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late a duplicate arrives.

    State is never evicted, so keep it on disk with the RocksDB state store, as ``session`` does.
    """
    return stream.dropDuplicates(list(keys))


def append_to_table(
    stream: DataFrame, outputs: OutputStore, name: str
) -> DataStreamWriter:
    """Build a sink that appends each row to a Parquet table exactly once."""
    return (
        _create_checkpointed_writer(stream, outputs, name)
        .format("parquet")
        .option("path", outputs.path(name))
    )


def overwrite_table_each_batch(
    aggregated_df: DataFrame, outputs: OutputStore, name: str
) -> DataStreamWriter:
    """Build an idempotent sink that overwrites a small table with the complete aggregation result on each batch."""
    writer = _create_checkpointed_writer(aggregated_df, outputs, name).outputMode(
        "complete"
    )
    return writer.foreachBatch(lambda batch_df, _: outputs.table(name, batch_df))


def append_batches(
    stream: DataFrame,
    outputs: OutputStore,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a sink that applies ``transform`` to each micro-batch and appends the result to a table.

    ``transform`` may use any batch operator. Each micro-batch overwrites its own partition, so retries are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            transform(batch_df),
            outputs.path(f"{name}/batch_no={batch_id}"),
            mode="overwrite",
        )

    return _create_checkpointed_writer(stream, outputs, name).foreachBatch(write_batch)


def run_available_now(*sinks: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _create_checkpointed_writer(
    stream: DataFrame, outputs: OutputStore, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", outputs.path(f"progress/{name}")
    )
