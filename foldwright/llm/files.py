"""Streaming I/O on individual files from within Spark tasks, using PyArrow file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute or Spark-qualified path to its file system and the path within it."""
    return FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so failed or retried tasks leave no partial output."""
    fs, path = resolve_file_system(f"{folder}/{name}")
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)
