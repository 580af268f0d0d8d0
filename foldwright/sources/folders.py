"""Load datasets made up of multiple CSV files.

Each source is either a single file or a directory of ``part-`` files, as written by Spark and similar tools.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from foldwright.functions.fields import file_name
from foldwright.operators.projection import conform_to_schema
from foldwright.operators.reshape import stack
from foldwright.runtime import checkpoint, create_literal_df
from foldwright.sources.files import (
    decode_file_uri,
    exists,
    list_files,
    escape_glob,
    qualify_path,
    relativise_path,
)
from foldwright.sources.tables import read_csv

SOURCE_FILE_COLUMN = "source_file"

Header = tuple[str, ...]


@dataclass(frozen=True)
class TableRule:
    """Selects a table's files: the name must match ``pattern`` and the header must have all ``required`` columns."""

    pattern: str
    schema: str
    required: Sequence[str] = ()


@dataclass(frozen=True)
class Dataset:
    """Tables loaded from a directory, each with a ``source_file`` column, and a report of the skipped files."""

    tables: Mapping[str, DataFrame]
    skipped: DataFrame


def load_dataset(
    spark: SparkSession, root: str, rules: Mapping[str, TableRule]
) -> Dataset:
    """Assign each file under ``root`` to the first table whose rule matches its name, and read the tables.

    Columns are resolved by name from each file's own header, even across part files of one source: missing columns are
    null and undeclared columns are ignored. Files with the same header share a scan, so the number of jobs does not
    grow with the number of files.
    """
    root = qualify_path(spark, root)
    rel_path = relativise_path(F.col("path"), root)
    source_by_file = dict(
        sorted(
            list_files(spark, escape_glob(root))
            .select(rel_path, _strip_part_file_suffix(rel_path))
            .collect()
        )
    )
    table_by_source = {
        source: _match_table_rule(source, rules) for source in source_by_file.values()
    }
    skipped = [
        (source, "matches no table")
        for source, table in table_by_source.items()
        if table is None
    ]
    paths = {
        rel_path: escape_glob(f"{root}/{rel_path}")
        for rel_path, source in source_by_file.items()
        if table_by_source[source]
    }
    headers = _read_headers(spark, root, list(paths.values()))

    grouped_paths = {table: defaultdict(list) for table in rules}
    for rel_path, path in paths.items():
        source, header = source_by_file[rel_path], headers.get(rel_path, ())
        missing_cols = [
            name
            for name in rules[table_by_source[source]].required
            if name not in header
        ]
        if missing_cols or not header:
            skipped.append(
                (
                    source,
                    (
                        f"lacks column {missing_cols[0]}"
                        if missing_cols
                        else "has no header"
                    ),
                )
            )
        else:
            grouped_paths[table_by_source[source]][header].append(path)
    tables = {
        table: _read_by_header(spark, root, grouped_paths[table], rule.schema)
        for table, rule in rules.items()
    }
    return Dataset(
        tables,
        create_literal_df(
            spark, dict.fromkeys(skipped), f"{SOURCE_FILE_COLUMN} string, reason string"
        ),
    )


def read_shards(
    spark: SparkSession, pattern: str, schema: str, **options: object
) -> DataFrame:
    """Read all files that match a glob pattern in one scan, adding each row's file name as ``shard``."""
    if not exists(spark, pattern):
        return create_literal_df(spark, [], f"{schema}, shard string")
    df = read_csv(spark, pattern, schema, path_column="shard", **options)
    return df.withColumn("shard", file_name(_strip_part_file_suffix(F.col("shard"))))


def read_train_and_test(
    spark: SparkSession, data_dir: str, schema: str, label_col: str
) -> DataFrame:
    """Union ``train.csv`` and ``test.csv``, which lacks ``label_col``, and checkpoint so they are parsed only once."""
    train_schema = StructType.fromDDL(schema)
    test_schema = StructType(
        [field for field in train_schema if field.name != label_col]
    )
    dfs = [
        read_csv(spark, f"{data_dir}/train.csv", train_schema),
        read_csv(spark, f"{data_dir}/test.csv", test_schema),
    ]
    return checkpoint(stack(dfs))


def _strip_part_file_suffix(path: Column) -> Column:
    return F.regexp_replace(path, r"/part-\d[^/]*\z", "")


def _match_table_rule(relative_path: str, rules: Mapping[str, TableRule]) -> str | None:
    basename = relative_path.rpartition("/")[2]
    return next(
        (table for table, rule in rules.items() if re.search(rule.pattern, basename)),
        None,
    )


def _read_headers(
    spark: SparkSession, root: str, paths: list[str]
) -> dict[str, Header]:
    """Parse each file's first non-empty line as its header, keyed by the file's path relative to ``root``."""
    if not paths:
        return {}
    lines_df = spark.read.text(paths).where(
        (F.col("value") != "") & (F.col("_metadata.file_block_start") == 0)
    )
    lines_df = lines_df.select(
        "value", "_metadata.file_path", F.monotonically_increasing_id().alias("line")
    )
    first_lines_df = lines_df.groupBy("file_path").agg(
        F.min_by("value", "line").alias("first")
    )
    headers_df = first_lines_df.select(
        relativise_path(decode_file_uri(F.col("file_path")), root), "first"
    )
    return {
        rel_path: tuple(next(csv.reader([header_line])))
        for rel_path, header_line in headers_df.collect()
    }


def _read_by_header(
    spark: SparkSession,
    root: str,
    paths_by_header: Mapping[Header, list[str]],
    schema: str,
) -> DataFrame:
    target_schema = StructType.fromDDL(f"{schema}, {SOURCE_FILE_COLUMN} string")
    fields_by_name = {field.name: field for field in target_schema}
    source_file = _strip_part_file_suffix(relativise_path(F.col("_path"), root))
    dfs = []
    for header, paths in paths_by_header.items():
        file_schema = StructType(
            [
                fields_by_name.get(name, StructField(name, StringType()))
                for name in header
            ]
        )
        df = read_csv(spark, paths, file_schema, path_column="_path").withColumn(
            SOURCE_FILE_COLUMN, source_file
        )
        dfs.append(conform_to_schema(df, target_schema, default=None))
    return stack(dfs) if dfs else create_literal_df(spark, [], target_schema)
