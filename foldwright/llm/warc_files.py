"""Read records from WARC files."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.llm.batches import ROW_OVERHEAD_BYTES
from foldwright.llm.files import resolve_file_system
from foldwright.sources.files import list_files

BATCH_BYTES = 4 * 2**20
_LOCATION_COLUMNS = ["file", "number"]
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder``, returning one uncompressed ``record`` per row.

    ``location`` holds the source ``file`` and the record's ``number`` within it. Files are streamed, so they can be of
    any size. An invalid archive or a truncated record fails the job, because a missing response would make later
    revisits silently resolve to an older one.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            offset = 0
            for records in _iter_batches(_read_records(path)):
                location_arrays = [
                    pa.repeat(path, len(records)),
                    pa.array(range(offset, offset + len(records))),
                ]
                yield pa.record_batch(
                    {
                        "record": records,
                        "location": pa.StructArray.from_arrays(
                            location_arrays, _LOCATION_COLUMNS
                        ),
                    }
                )
                offset += len(records)

    paths_df = list_files(spark, folder, "*.{warc,warc.gz}").select("path")
    return paths_df.mapInArrow(
        read_partition, "record binary, location struct<file: string, number: long>"
    )


def attach_payloads(revisits: DataFrame) -> DataFrame:
    """Add the original response's ``payload`` to the output of ``resolve_revisits``; null for unresolved revisits.

    The records must come from :func:`read_warc`. To avoid shuffling payloads, revisits are partitioned by the file of
    their original, and each task streams a file only once. Originals with many revisits are split across tasks.
    """

    def read_payloads(locations: Iterable[dict | None]) -> Iterator[bytes | None]:
        for file, file_locations in groupby(
            locations, lambda location: location and location["file"]
        ):
            records = enumerate(_read_records(file))
            record_number = -1
            for location in file_locations:
                while location and record_number < location["number"]:
                    record_number, record = next(records)
                yield location and b"".join(record.split(b"\r\n\r\n", 2)[2:])

    @F.arrow_udf("binary")
    def read_payloads_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_batches(
            read_payloads(
                location for batch in batches for location in batch.to_pylist()
            )
        )

    source_location = F.when(F.col("status") == "resolved", F.col("original_location"))
    partitioned_df = (
        revisits.withColumn("payload", source_location["file"])
        .hint("rebalance", "payload")
        .sortWithinPartitions(source_location)
    )
    return partitioned_df.withColumn(
        "payload", read_payloads_udf.asNondeterministic()(source_location)
    )


def _iter_batches(values: Iterable[bytes | None]) -> Iterator[pa.Array]:
    buffer, buffered_bytes = [], 0
    for value in values:
        buffer.append(value)
        buffered_bytes += len(value or b"") + ROW_OVERHEAD_BYTES
        if buffered_bytes >= BATCH_BYTES:
            yield pa.array(buffer, pa.binary())
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.array(buffer, pa.binary())


def _read_records(path: str) -> Iterator[bytes]:
    file_system, fs_path = resolve_file_system(path)
    with file_system.open_input_stream(fs_path) as stream:
        yield from _split_records(io.BufferedReader(stream, BATCH_BYTES), path)


def _split_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while header := stream.readline():
        if header.isspace():
            continue
        while (
            header.startswith(b"WARC/")
            and not header.endswith(b"\r\n\r\n")
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not length_match or len(block := stream.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError(
                f"{path} has a broken record that starts with {header[:80]!r}"
            )
        yield header + block
