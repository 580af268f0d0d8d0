"""Readers for directories of images and per-record signal files."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.fields import file_name, file_stem
from foldwright.functions.numeric import all_not_null, is_finite
from foldwright.operators.joins import DimensionTable, semi_join
from foldwright.operators.ordering import get_latest_records
from foldwright.operators.reshape import array_to_long, stack
from foldwright.runtime import checkpoint
from foldwright.sources.files import list_files, input_file_path

IMAGE_GLOB = "*.{png,jpg,jpeg,PNG,JPG,JPEG}"
SIGNAL_GLOB = "*.{csv,npy}"
_SCAN_FILENAME_PATTERN = r"^(-?\d+)_(.*)\.png$"
# PNG start and end markers, then the five IHDR bytes for non-interlaced 8-bit greyscale and their 1-based offset.
_PNG_START = b"\x89PNG\r\n\x1a\n\x00\x00\x00\rIHDR"
_PNG_END = b"IEND\xaeB`\x82"
_PLAIN_GREY = bytes([8, 0, 0, 0, 0])
_PLAIN_GREY_PLACE = 25
# When ``pixels`` is compressed, this column holds its uncompressed size in bytes.
_FULL_SIZE, _CODEC = "pixel_bytes", "zstd"


class ScanSelection(NamedTuple):
    """The selected scans with pixel data, their ``image_id`` and ``scan_id`` (``chosen``), and the rejected files."""

    images: DataFrame
    chosen: DataFrame
    unreadable: DataFrame


def build_media_manifest(
    spark: SparkSession, image_dir: str, signal_dir: str
) -> DataFrame:
    """Return one row per file ``stem`` with its ``image_path`` and ``signal_path``, null where a file is missing.

    Only lists the directories; no file is opened.
    """
    images_df = list_files(spark, image_dir, IMAGE_GLOB).select(
        F.col("path").alias("image_path")
    )
    signals_df = list_files(spark, signal_dir, SIGNAL_GLOB).select(
        F.col("path").alias("signal_path")
    )
    by_stem = stack([images_df, signals_df]).groupBy(
        file_stem(F.coalesce("image_path", "signal_path")).alias("stem")
    )
    return by_stem.agg(
        F.min("image_path").alias("image_path"),
        F.min("signal_path").alias("signal_path"),
    )


def read_traces(
    spark: SparkSession,
    signal_dir: str,
    channels: Sequence[str],
    paths_df: DataFrame | None = None,
) -> DataFrame:
    """Read one CSV or NPY file per record into rows of ``stem``, ``channel`` and ``samples``.

    Channel names come from CSV headers or structured array fields. A plain array must have ``channels`` along
    one of its two axes. If ``paths_df`` is given, only the files in its ``path`` column are decoded.
    """
    files_df = list_files(spark, signal_dir, SIGNAL_GLOB)
    files_df = files_df if paths_df is None else semi_join(files_df, paths_df, ["path"])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stem, content in zip(
                batch["stem"].to_pylist(), batch["content"], strict=True
            ):
                traces = _decode_signal(content.as_py(), channels)
                yield pa.record_batch(
                    {
                        "stem": pa.array([stem] * len(traces), pa.string()),
                        "channel": pa.array(list(traces), pa.string()),
                        "samples": pa.array(
                            list(traces.values()), pa.list_(pa.float64())
                        ),
                    }
                )

    contents_df = files_df.select(file_stem("path").alias("stem"), "content")
    return contents_df.mapInArrow(
        decode_batches, "stem string, channel string, samples array<double>"
    )


def read_signals(
    spark: SparkSession,
    signal_dir: str,
    channels: Sequence[str],
    paths_df: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`read_traces` in long format: ``stem``, ``channel``, index ``t`` and ``value`` per finite sample."""
    samples_df = array_to_long(
        read_traces(spark, signal_dir, channels, paths_df),
        ["stem", "channel"],
        "samples",
        "t",
    )
    return samples_df.where(is_finite("value"))


def read_images(spark: SparkSession, image_dir: str) -> DataFrame:
    """Decode the PNG and JPEG files under ``image_dir`` into ``image_id``, ``height``, ``width`` and ``pixels``.

    Files that cannot be decoded are kept, with ``is_readable`` set to false.
    """
    images_df = (
        spark.read.format("image")
        .options(recursiveFileLookup=True, pathGlobFilter=IMAGE_GLOB)
        .load(image_dir)
    )
    return images_df.select(
        file_name(input_file_path()).alias("image_id"),
        (F.col("image.height") > 0).alias("is_readable"),
        "image.height",
        "image.width",
        F.col("image.data").alias("pixels"),
    )


def read_scans(spark: SparkSession, scan_dir: str) -> ScanSelection:
    """Select the latest readable scan per ``image_id`` from files named ``<scan_id>_<URL-encoded image_id>.png``.

    A scan is readable if it is a complete, non-interlaced 8-bit greyscale PNG. Spark does not list zero-byte files.
    """
    file_col = F.col("file")
    contents_df = list_files(spark, scan_dir, "*.png").select(
        file_name(input_file_path()).alias("file"), "content"
    )
    metadata_df = contents_df.select(
        file_col,
        F.try_url_decode(F.regexp_extract(file_col, _SCAN_FILENAME_PATTERN, 2)).alias(
            "image_id"
        ),
        F.regexp_extract(file_col, _SCAN_FILENAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("scan_id"),
        _is_plain_grey_png(F.col("content")).alias("is_plain"),
    )
    decoded_df = read_images(spark, scan_dir).withColumnRenamed("image_id", "file")
    files_df = checkpoint(
        metadata_df.join(decoded_df.select(file_col, "is_readable"), "file")
    )
    is_valid = (
        F.col("is_plain") & F.col("is_readable") & all_not_null(["image_id", "scan_id"])
    )
    id_cols = ["file", "image_id", "scan_id"]
    latest_scans = DimensionTable(
        get_latest_records(
            files_df.where(is_valid).select(id_cols), ["image_id"], "scan_id"
        ),
        ["file"],
    )
    images_df = join_images(decoded_df, latest_scans).drop("file", "is_readable")
    return ScanSelection(
        images_df,
        latest_scans.table.drop("file"),
        files_df.where(~is_valid).select(id_cols),
    )


def join_images(images_df: DataFrame, dimension: DimensionTable) -> DataFrame:
    """Inner join images with a dimension table. Read the result with :func:`iter_images`.

    Decoded pixels can be many times larger than their files, so they are compressed if the join requires a shuffle.
    """
    if dimension.is_small:
        return dimension.attach(images_df, how="inner")
    if _FULL_SIZE not in images_df.columns:
        with_size_df = images_df.withColumn(_FULL_SIZE, F.octet_length("pixels"))
        images_df = with_size_df.mapInArrow(_compress_pixels, with_size_df.schema)
    return images_df.join(dimension.table.hint("merge"), dimension.keys)


def iter_images(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield :func:`read_images` rows within a task, converting and decompressing one at a time to limit memory use."""
    for batch in batches:
        for index in range(len(batch)):
            (image,) = batch.slice(index, 1).to_pylist()
            if _FULL_SIZE in image:
                image["pixels"] = pa.decompress(
                    image["pixels"], image.pop(_FULL_SIZE), _CODEC, asbytes=True
                )
            yield image


def to_greyscale(image: dict) -> np.ndarray:
    """Convert a :func:`read_images` row to a greyscale array with values from 0 (black) to 1 (white)."""
    pixels = np.frombuffer(image["pixels"], np.uint8).reshape(
        image["height"], image["width"], -1
    )[:, :, :3]
    greyscale = pixels[:, :, 0].astype(np.float32)
    for channel in range(1, pixels.shape[2]):
        greyscale += pixels[:, :, channel]
    greyscale /= 255 * pixels.shape[2]
    return greyscale


def _compress_pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        compressed = [
            pa.compress(pixels.as_py() or b"", _CODEC, asbytes=True)
            for pixels in batch["pixels"]
        ]
        yield batch.set_column(
            batch.schema.get_field_index("pixels"),
            "pixels",
            pa.array(compressed, batch["pixels"].type),
        )


def _is_plain_grey_png(content: Column) -> Column:
    is_grey = F.substring(content, _PLAIN_GREY_PLACE, len(_PLAIN_GREY)) == F.lit(
        _PLAIN_GREY
    )
    return (
        F.startswith(content, F.lit(_PNG_START))
        & is_grey
        & F.contains(content, F.lit(_PNG_END))
    )


def _decode_signal(content: bytes, channels: Sequence[str]) -> dict[str, np.ndarray]:
    if not content.startswith(np.lib.format.MAGIC_PREFIX):
        table = csv.read_csv(
            io.BytesIO(content),
            csv.ReadOptions(use_threads=False),
            csv.ParseOptions(ignore_empty_lines=False),
        )
        return {
            name: table[name].cast(pa.float64()).to_numpy()
            for name in table.column_names
        }
    array = np.load(io.BytesIO(content), allow_pickle=False)
    if array.dtype.names is not None:
        return {name: array[name].astype(float) for name in array.dtype.names}
    channels_first = array.T if array.shape[1] == len(channels) else array
    return dict(zip(channels, channels_first.astype(float), strict=True))
