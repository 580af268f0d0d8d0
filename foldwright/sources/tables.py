"""Readers and writers for Parquet and CSV tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwright.functions.columns import ColumnRef, columns
from foldwright.runtime import spread
from foldwright.sources.files import input_file_path
from foldwright.sources.splitting import (
    FIELD_PARSING_OPTIONS,
    MAX_SPLITS,
    MIN_SPLIT_BYTES,
    infer_schema_from_splits,
    compute_split_size,
    read_csv_splits,
    splittable_file_size,
)

# RFC 4180 quoting, with field values written verbatim.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Use a null marker that never occurs in the data; otherwise Spark also reads quoted empty strings as null.
    "nullValue": uuid.uuid4().hex,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_scan(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a scan by ``keys``, assuming that rows with the same key are identical."""
    return spread(df, *keys).dropDuplicates(list(keys))


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | StructType | None = None,
    multi_line: bool = True,
    smallest_piece: int = MIN_SPLIT_BYTES,
    path_column: str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files with headers losslessly, failing the job if a header or field does not match the schema.

    Large files are read in parallel in splits of at least ``smallest_piece`` bytes, even if fields contain line breaks
    (see :mod:`splitting`). This costs two extra scans; disable ``multi_line`` to skip them if no field has a line
    break. Without ``schema``, types are inferred from all rows, also in parallel. ``path_column`` adds each row's source
    file path. ``options`` are passed to Spark's parser; any outside ``FIELD_PARSING_OPTIONS`` forces one task per file.
    """
    can_split, options = (
        multi_line and options.keys() <= FIELD_PARSING_OPTIONS,
        CSV_READ_OPTIONS | options,
    )
    metadata_cols = {path_column: input_file_path()} if path_column else {}

    def read_whole_files(
        read_schema: str | StructType | None, infer_schema: bool = True
    ) -> DataFrame:
        return spark.read.options(**options, multiLine=multi_line).csv(
            paths, read_schema, inferSchema=infer_schema and not read_schema
        )

    if not can_split:
        return read_whole_files(schema).withColumns(metadata_cols)
    file_sizes_df = (
        spark.read.format("binaryFile")
        .load(paths)
        .select("length", splittable_file_size().alias("splittable"))
    )
    n_files, total_bytes, max_splittable_bytes = file_sizes_df.agg(
        F.count("*"), F.sum("length"), F.max("splittable")
    ).first()
    split_bytes = compute_split_size(spark, total_bytes or 0, smallest_piece)
    if (max_splittable_bytes or 0) <= split_bytes:
        return read_whole_files(schema).withColumns(metadata_cols)
    if schema is None and n_files <= MAX_SPLITS:
        schema = infer_schema_from_splits(
            spark,
            paths,
            read_whole_files(None, infer_schema=False).columns,
            split_bytes,
            options,
        )
    whole_files_df = read_whole_files(schema)
    split_files_df = read_csv_splits(
        spark, paths, whole_files_df.schema, split_bytes, options, metadata_cols
    )
    return (
        whole_files_df.where(splittable_file_size() <= split_bytes)
        .withColumns(metadata_cols)
        .unionByName(split_files_df)
    )


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    order_by: Sequence[ColumnRef] = (),
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a directory of Parquet, CSV or JSON files. With ``order_by``, rows are sorted across files in name order.

    Partitioned tables use dynamic partition overwrite, which replaces only the partitions present in ``df``.
    """
    writer = (
        (df.orderBy(*columns(order_by)) if order_by else df)
        .write.format(file_format)
        .mode(mode)
    )
    if file_format == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.save(path)
