"""Path and file listing utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    return resolve_hadoop_path(spark, path)[1].toString().rstrip("/")


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses is not None and len(statuses) > 0


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def decode_file_uri(uri: Column) -> Column:
    """Percent-decode a file URI, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def input_file_path() -> Column:
    """Return the full path of each row's source file."""
    return decode_file_uri(F.col("_metadata.file_path"))


def relativise_path(path: Column, root: str) -> Column:
    """Return ``path`` relative to ``root``, which must be qualified with :func:`qualify_path`."""
    return F.substr(path, F.lit(len(root) + 2))


def list_files(spark: SparkSession, root: str, name_glob: str = "*") -> DataFrame:
    """List non-empty files under ``root`` with ``path`` and ``content``; the content is read only if selected."""
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=name_glob)
        .load(root)
    )
