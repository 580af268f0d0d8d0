"""Store token ids in raw binary shards, with a minimal perfect hash index from document key to location.

A store is a directory whose metadata file, ``store.json``, is written last and points to the subdirectory of the
completed export. A failed export can therefore be safely rerun. The subdirectory contains:

``tokens/<shard>.bin``
    Little-endian token ids, 16-bit if the vocabulary allows and 32-bit otherwise. In file name order, the shards
    contain all documents sorted by key, so a trainer can memory-map them directly.
``index/<part>.mph``
    One index partition: its key count, the perfect hash pilots, and one ``SLOT_DTYPE`` record per key.
``catalog/``
    A Parquet table of the keys, which are not stored in the index itself.

A key lookup reads one pilot, one slot and the token ids, regardless of store size. The slot's fingerprint is used
to detect missing keys. Tasks access the directory through PyArrow file systems.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from foldwright.functions.columns import column
from foldwright.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    run_offsets,
    iter_slices,
    text_bytes,
    to_binary_array,
)
from foldwright.llm.files import resolve_file_system, new_file
from foldwright.llm.frames import (
    task_count,
    to_valid_text,
    unique_column_name,
    expand_struct,
)
from foldwright.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    find_pilots,
    compute_slot,
    compute_slots,
)
from foldwright.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    ID_DTYPE,
    Encoder,
    cache_per_worker,
    load_plain_tokenizer,
    read_vocabulary,
)
from foldwright.operators.joins import lookup_join
from foldwright.operators.sequences import build_sequences
from foldwright.runtime import checkpoint
from foldwright.sources.files import exists, escape_glob, qualify_path

SHARD_BYTES = 32 * 2**20
KEYS_PER_PART = 1_000_000
OPEN_FILES = 128
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<u8"),
        ("offset", "<u8"),
        ("n_tokens", "<u4"),
        ("shard", "<u4"),
    ]
)
_HEADER_DTYPE = np.dtype("<u8")
_LOCATION_TYPE = pa.struct(
    dict.fromkeys(("shard", "offset", "start", "n_tokens"), pa.int64())
)
# Limits for coalescing reads within a shard, in token ids: the maximum gap between documents and the target read size.
_SKIPPED_IDS, _IDS_PER_READ = 2**15, 2**20


@dataclass(frozen=True)
class StoreMetadata:
    """The contents of ``store.json``."""

    export: str
    id_type: str
    index_parts: int
    n_documents: int
    n_tokens: int


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> StoreMetadata:
    """Encode all documents into a new store. Raises FileExistsError if ``folder`` contains a completed store.

    ``end_id`` is appended to each document, so null or empty text produces one id. A null key sorts first and can be
    looked up like any other. Rows with duplicate keys are all stored, distinguished by a zero-based ``copy`` number.
    """
    spark = docs.sparkSession
    root = qualify_path(spark, folder)
    export_name = f"export-{uuid.uuid4().hex[:12]}"
    if exists(spark, escape_glob(f"{root}/store.json")):
        raise FileExistsError(f"{root} already holds a token store")
    folder = f"{root}/{export_name}"
    definition = read_vocabulary(vocabulary)
    id_type = (
        "<u2"
        if max(end_id, *load_plain_tokenizer(definition).get_vocab().values()) < 2**16
        else "<u4"
    )

    texts_df = docs.select(column(key).alias("key"), column(text).alias("text"))
    locations_df = _write_shards(texts_df, folder, definition, end_id, id_type)
    _build_catalog(locations_df).hint("rebalance").write.parquet(f"{folder}/catalog")
    catalog_df = spark.read.parquet(escape_glob(f"{folder}/catalog"))
    n_documents, n_tokens = catalog_df.agg(F.count("*"), F.sum("n_tokens")).first()
    metadata = StoreMetadata(
        export_name,
        id_type,
        task_count(docs, n_documents, KEYS_PER_PART),
        n_documents,
        n_tokens or 0,
    )
    _write_index(catalog_df, folder, metadata.index_parts)
    with new_file(root, "store.json") as file:
        file.write(json.dumps(asdict(metadata)).encode())
    return metadata


def fetch_tokens(
    keys_df: DataFrame, folder: str, key: str = "doc_id", copy: str | None = None
) -> DataFrame:
    """Look up each row's key in a store without scanning the store.

    Rows are repartitioned by index partition and then by shard, so a task opens each file once and reads it in order.

    Adds ``start`` (the number of ids in all preceding documents), ``n_tokens`` and ``token_ids`` (little-endian
    uint32), all null for a missing key. The ``copy`` column selects among rows stored with the same key.
    """
    folder = qualify_path(keys_df.sparkSession, folder)
    metadata = TokenStore(folder).layout

    @F.arrow_udf(from_arrow_type(_LOCATION_TYPE))
    def lookup_locations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        store = TokenStore(folder)
        for hashes in batches:
            parts, *hash_arrays = (field.to_numpy() for field in hashes.flatten())
            for start, stop in pairwise(run_offsets(parts)):
                yield store.locate(
                    parts[start], *(values[start:stop] for values in hash_arrays)
                )

    @F.arrow_udf("binary")
    def read_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        store = TokenStore(folder)
        for locations in batches:
            shards, offsets, _, lengths = (
                field.fill_null(-1).to_numpy() for field in locations.flatten()
            )
            for start, stop in pairwise(run_offsets(shards)):
                if shards[start] < 0:
                    yield pa.nulls(stop - start, pa.binary())
                else:
                    yield from store.read(
                        shards[start], offsets[start:stop], lengths[start:stop]
                    )

    entry_col = unique_column_name(keys_df, "entry")
    file_col = unique_column_name(keys_df, "file")
    entry = F.col(entry_col)

    def partition_and_sort(
        df: DataFrame, entry_expr: Column, partition_field: str
    ) -> DataFrame:
        partitioned_df = (
            df.withColumn(entry_col, entry_expr)
            .withColumn(file_col, entry[partition_field])
            .hint("rebalance", file_col)
        )
        return partitioned_df.sortWithinPartitions(file_col, entry_col).drop(file_col)

    by_part_df = partition_and_sort(
        keys_df,
        _key_hashes(key, column(copy) if copy else F.lit(0), metadata.index_parts),
        "part",
    )
    by_shard_df = partition_and_sort(
        by_part_df, lookup_locations.asNondeterministic()(entry), "shard"
    )
    ids = read_token_ids.asNondeterministic()(entry)
    return by_shard_df.withColumns(
        {"start": entry["start"], "n_tokens": entry["n_tokens"], "token_ids": ids}
    ).drop(entry_col)


def read_token_store(
    spark: SparkSession, folder: str, key: str = "doc_id"
) -> DataFrame:
    """Read all documents via the index, returning ``key``, ``copy`` and the columns added by :func:`fetch_tokens`."""
    folder = qualify_path(spark, folder)
    catalog_df = spark.read.parquet(
        escape_glob(f"{folder}/{TokenStore(folder).layout.export}/catalog")
    )
    return fetch_tokens(
        catalog_df.select(F.col("key").alias(key), "copy"), folder, key, "copy"
    )


class TokenStore:
    """Reads a store by key from a single process, such as a Spark task or a training data loader."""

    def __init__(self, folder: str):
        self.files, self.root = resolve_file_system(folder)
        with self.files.open_input_stream(f"{self.root}/store.json") as file:
            self.layout = StoreMetadata(**json.loads(file.read()))
        self.root += f"/{self.layout.export}"
        self.id_type = np.dtype(self.layout.id_type)
        self._shard = lru_cache(OPEN_FILES)(self._open_shard)
        self._part = lru_cache(OPEN_FILES)(self._open_part)
        self._whole_part = lru_cache(1)(self._read_part)

    def get(
        self, key: str | int | None, copy: int = 0
    ) -> tuple[int, np.ndarray] | None:
        """Return a document's global token offset and its token ids, or None if the key is missing."""
        part, bucket_hash, fingerprint = _hash_key(key, copy, self.layout.index_parts)
        index_file, n_keys = self._part(part)
        if not n_keys:
            return None
        n_buckets = bucket_count(n_keys)
        pilot = _read_array(
            index_file,
            PILOT_DTYPE,
            bucket_hash % n_buckets,
            skip=_HEADER_DTYPE.itemsize,
        ).item()
        slots_start = _HEADER_DTYPE.itemsize + n_buckets * PILOT_DTYPE.itemsize
        slot = _read_array(
            index_file,
            SLOT_DTYPE,
            compute_slot(fingerprint, pilot, n_keys),
            skip=slots_start,
        )
        stored_fingerprint, start, offset, n_tokens, shard = slot.item()
        if stored_fingerprint != fingerprint:
            return None
        return start, _read_array(self._shard(shard), self.id_type, offset, n_tokens)

    def locate(
        self, part: int, bucket_hashes: np.ndarray, fingerprints: np.ndarray
    ) -> pa.StructArray:
        """Return a ``_LOCATION_TYPE`` struct per key, or null if it is missing. Loads the entire index partition."""
        pilots, slots = self._whole_part(part)
        if not len(slots):
            return pa.nulls(len(fingerprints), _LOCATION_TYPE)
        candidates = slots[
            compute_slots(fingerprints, pilots[bucket_hashes % len(pilots)], len(slots))
        ]
        is_missing = pa.array(
            candidates["fingerprint"] != fingerprints.astype(np.uint64)
        )
        fields = [candidates[name].astype(np.int64) for name in _LOCATION_TYPE.names]
        return pa.StructArray.from_arrays(
            fields, fields=list(_LOCATION_TYPE), mask=is_missing
        )

    def read(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[pa.Array]:
        """Yield the uint32 token ids of the documents at ascending ``offsets`` in a shard, coalescing nearby reads."""
        ends = offsets + lengths
        starts_new_read = (offsets[1:] - ends[:-1] > _SKIPPED_IDS) | (
            np.diff(np.cumsum(lengths) // _IDS_PER_READ) > 0
        )
        starts_new_read |= np.diff(offsets // _IDS_PER_READ) > 0
        for rows in np.split(
            np.arange(len(offsets)), np.flatnonzero(starts_new_read) + 1
        ):
            read_start = offsets[rows[0]]
            ids = _read_array(
                self._shard(shard),
                self.id_type,
                read_start,
                ends[rows[-1]] - read_start,
            )
            doc_tokens = [
                ids[start:stop]
                for start, stop in zip(
                    offsets[rows] - read_start, ends[rows] - read_start, strict=True
                )
            ]
            yield to_binary_array(
                np.concatenate(doc_tokens, dtype=ID_DTYPE),
                lengths_to_offsets(lengths[rows]),
            )

    def _read_part(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        index_file, n_keys = self._part(part)
        if not n_keys:
            return np.zeros(0, PILOT_DTYPE), np.zeros(0, SLOT_DTYPE)
        pilots = _read_array(
            index_file,
            PILOT_DTYPE,
            0,
            bucket_count(n_keys),
            skip=_HEADER_DTYPE.itemsize,
        )
        return pilots, _read_array(
            index_file,
            SLOT_DTYPE,
            0,
            n_keys,
            skip=_HEADER_DTYPE.itemsize + pilots.nbytes,
        )

    def _open_shard(self, shard: int) -> pa.NativeFile:
        return self.files.open_input_file(f"{self.root}/{_shard_name(shard)}")

    def _open_part(self, part: int) -> tuple[pa.NativeFile | None, int]:
        """Return an index partition's open file and key count. Empty partitions have no file."""
        path = f"{self.root}/{_part_name(part)}"
        if self.files.get_file_info(path).type == FileType.NotFound:
            return None, 0
        file = self.files.open_input_file(path)
        return file, _read_array(file, _HEADER_DTYPE, 0).item()


def _write_shards(
    texts_df: DataFrame, folder: str, definition: str, end_id: int, id_type: str
) -> DataFrame:
    """Range-partition and sort texts by key, stream each partition to a shard, and return each document's location."""
    limit_arrow_batch_size(texts_df)
    get_encoder = cache_per_worker(texts_df.sparkSession, Encoder, definition)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        n_written = 0
        with new_file(folder, _shard_name(shard)) as file:
            for batch in chain([first_batch], batches):
                for rows in iter_slices(batch["text"], ENCODE_BATCH_BYTES):
                    ids, offsets = get_encoder().encode(batch["text"][rows], end_id)
                    file.write(ids.astype(id_type).tobytes())
                    locations = [
                        np.full(len(offsets) - 1, shard, np.int32),
                        n_written + offsets[:-1],
                        np.diff(offsets),
                    ]
                    yield pa.record_batch(
                        [batch["key"][rows], *locations],
                        ["key", "shard", "offset", "n_tokens"],
                    )
                    n_written += len(ids)

    n_shards = task_count(
        texts_df, texts_df.agg(F.sum(text_bytes("text"))).first()[0], SHARD_BYTES
    )
    with_tiebreaker_df = texts_df.withColumn("tie", F.xxhash64("text"))
    sorted_df = with_tiebreaker_df.repartitionByRange(
        n_shards, "key", "tie"
    ).sortWithinPartitions("key", "tie")
    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, shard int, offset long, n_tokens long"
    return checkpoint(
        sorted_df.select("key", to_valid_text("text").alias("text")).mapInArrow(
            write_shard, schema
        )
    )


def _build_catalog(locations_df: DataFrame) -> DataFrame:
    """Add each document's global token offset ``start``, computed from per-shard totals, and its ``copy`` number."""
    shard_sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_starts_df = shard_sizes_df.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("first"),
    )
    with_start_df = (
        lookup_join(locations_df, shard_starts_df, ["shard"])
        .withColumn("start", F.col("first") + F.col("offset"))
        .drop("first")
    )
    return (
        build_sequences(with_start_df, ["key"], ["start"])
        .numbered("copy")
        .rows.withColumn("copy", F.col("copy") - 1)
    )


def _write_index(catalog_df: DataFrame, folder: str, n_parts: int) -> None:
    """Hash-partition the keys into index partitions of bounded size, and build each one's perfect hash in one task."""

    def write_partition(entries: pa.Table) -> pa.Table:
        buckets = entries["bucket_hash"].to_numpy() % bucket_count(entries.num_rows)
        pilots, slots = find_pilots(
            buckets, entries["fingerprint"].to_numpy().astype(np.uint64)
        )
        records = np.zeros(entries.num_rows, SLOT_DTYPE)
        for field in SLOT_DTYPE.names:
            records[field][slots] = entries[field].to_numpy()
        with new_file(folder, _part_name(entries["part"][0].as_py())) as file:
            for section in (
                np.array([entries.num_rows], _HEADER_DTYPE),
                pilots,
                records,
            ):
                file.write(section.tobytes())
        return entries.select(["part"]).slice(0, 1)

    entries_df = expand_struct(
        catalog_df, _key_hashes("key", F.col("copy"), n_parts)
    ).drop("key", "copy")
    entries_df.groupBy("part").applyInArrow(write_partition, "part int").write.format(
        "noop"
    ).mode("append").save()


def _key_hashes(key: str, copy: Column, n_parts: int) -> Column:
    hash_type = pa.struct(
        {"part": pa.int32(), "bucket_hash": pa.int64(), "fingerprint": pa.int64()}
    )

    @F.arrow_udf(from_arrow_type(hash_type))
    def hash_keys(keys: pa.Array, copies: pa.Array) -> pa.Array:
        entries = zip(keys.to_pylist(), copies.to_pylist(), strict=True)
        return pa.array(
            [
                _hash_key(key_value, copy_number, n_parts)
                for key_value, copy_number in entries
            ],
            hash_type,
        )

    return hash_keys(column(key).cast("string"), copy)


def _hash_key(key: str | int | None, copy: int, n_parts: int) -> tuple[int, int, int]:
    """Return a key's index partition, its bucket hash within that partition, and its 63-bit fingerprint."""
    digest = xxhash.xxh3_128_intdigest(
        (f"{copy}" if key is None else f"{copy}:{key}").encode()
    )
    return (digest >> 96) % n_parts, digest >> 64 & 0xFFFFFFFF, digest & (2**63 - 1)


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype,
    start_index: int,
    count: int = 1,
    skip: int = 0,
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(count * dtype.itemsize, skip + start_index * dtype.itemsize), dtype
    )


def _shard_name(shard: int) -> str:
    return f"tokens/{shard:08d}.bin"


def _part_name(part: int) -> str:
    return f"index/{part:08d}.mph"
