"""Parallel reader for large CSV files whose quoted fields contain line breaks.

A line starts either outside or inside a quoted field, and a regex gives its end state for each case. Only a quote at
the start of a field opens one, so a height such as 5'11" in an unquoted field is literal text, as in Spark's parser.

1. Scan each split for both start states, then chain the results to find the splits that start inside a quoted field.
2. Assemble records within each split as lines stream through. Only records that cross a split boundary are shuffled.
3. Parse the assembled records with Spark's CSV parser.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from foldwright.functions.columns import column, columns
from foldwright.runtime import create_literal_df, clone_session

MIN_SPLIT_BYTES = 4 * 2**20
# The split size grows to stay within this count, which bounds the size of the broadcast boundary table.
MAX_SPLITS = 500_000
# Options that only affect field parsing. Others, such as encoding or comments, change how lines are read.
FIELD_PARSING_OPTIONS = {
    "dateFormat",
    "nanValue",
    "nullValue",
    "sep",
    "timestampFormat",
    "timestampNTZFormat",
}
_COMPRESSED_EXTENSIONS = ("deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")
_BOUNDARY_SCHEMA = (
    "_piece int, _header long, _opened_at long, _closed_at long, _reopened_at long"
)
# Each array has two entries: index 0 assumes the split starts outside a quoted field, index 1 inside.
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "_file": pa.string(),
        "_start": pa.int64(),
        "_piece": pa.int32(),
        "first_filled": pa.int64(),
        "first_closing": pa.int64(),
        "ends_inside": pa.list_(pa.bool_()),
        "last_opening": pa.list_(pa.int64()),
    }
)
_MAX_LINE_POSITION = 2**63 - 1
# ``from_csv`` treats this character as a record terminator, so occurrences in the data are masked with a unique token.
_PARSER_LINE_END = "\uffff"
_MASK = uuid.uuid4().hex
# Escape sequences that Spark accepts in a separator.
_SEPARATOR_ESCAPES = {"b": "\b", "f": "\f", "r": "\r", "t": "\t"}


def compute_split_size(
    spark: SparkSession, total_bytes: int, min_split_bytes: int = MIN_SPLIT_BYTES
) -> int:
    """Return a split size that uses all cores, capped at Spark's maximum unless ``MAX_SPLITS`` requires more."""
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    bytes_per_core = -(-total_bytes // spark.sparkContext.defaultParallelism)
    return max(
        min(max(bytes_per_core, min_split_bytes), max_split_bytes),
        total_bytes // MAX_SPLITS,
    )


def splittable_file_size() -> Column:
    """Return the size of a row's source file, or 0 if its codec is not splittable. Filtering on this opens no files."""
    is_compressed = F.substring_index("_metadata.file_name", ".", -1).isin(
        *_COMPRESSED_EXTENSIONS
    )
    return F.when(is_compressed, 0).otherwise(F.col("_metadata.file_size"))


def read_csv_splits(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    split_bytes: int,
    options: Mapping[str, object],
    metadata_cols: Mapping[str, Column],
) -> DataFrame:
    """Read the UTF-8 files that are larger than one split, adding ``metadata_cols`` derived from file metadata.

    Raises ValueError if a file ends inside a quoted field. ``options`` are Spark CSV reader options.
    """
    lines_df = _scan_lines(spark, paths, split_bytes).where(
        splittable_file_size() > split_bytes
    )
    passthrough_cols = [*lines_df.columns[1:], *metadata_cols]
    data_schema = StructType(
        [field for field in schema if field.name not in passthrough_cols]
    )
    records_df = _assemble_records(
        lines_df.withColumns(dict(metadata_cols)), passthrough_cols, options
    )

    parser_options = _build_parser_options(options)
    text = _strip_trailing_cr()
    is_data_row = F.when(
        F.col("_is_header"),
        _raise_on_header_mismatch(text, data_schema, parser_options),
    ).otherwise(text != "")
    parsed_df = _parse_records(
        records_df.where(is_data_row).withColumn("_text", text),
        data_schema,
        passthrough_cols,
        options,
    )
    # Union with an empty DataFrame to bind the result to the caller's session.
    return create_literal_df(spark, [], parsed_df.schema).union(parsed_df)


def infer_schema_from_splits(
    spark: SparkSession,
    paths: str | list[str],
    column_names: list[str],
    split_bytes: int,
    options: Mapping[str, object],
) -> StructType:
    """Infer the types of ``column_names`` from all records, using one task per split or small file."""
    lines_df = _scan_lines(spark, paths, split_bytes)
    records_df = (
        _assemble_records(lines_df, [], options)
        .where(~F.col("_is_header"))
        .select(_strip_trailing_cr().alias("value"))
    )
    reader = lines_df.sparkSession.read.options(
        **_build_parser_options({**options, "header": False, "inferSchema": True})
    )
    # Call the JVM reader directly: PySpark's only accepts records as an RDD, which would send them through Python again.
    java_dataset = getattr(records_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_schema = DataFrame(
        reader._jreader.csv(java_dataset), lines_df.sparkSession
    ).schema
    data_types = {
        name: field.dataType
        for name, field in zip(column_names, inferred_schema, strict=False)
    }
    return StructType(
        [
            StructField(name, data_types.get(name, StringType()))
            for name in column_names
            if name not in lines_df.columns
        ]
    )


def _scan_lines(
    spark: SparkSession, paths: str | list[str], split_bytes: int
) -> DataFrame:
    # Every scan must produce identical splits, one per task, even if the number of executors changes between scans.
    split_config = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes,
        "maxPartitionNum": 2**31 - 1,
    }
    reader = clone_session(
        spark,
        {f"spark.sql.files.{name}": str(value) for name, value in split_config.items()},
    ).read
    return reader.text(paths, lineSep="\n").withColumnRenamed("value", "_text")


def _parse_records(
    records_df: DataFrame,
    data_schema: StructType,
    passthrough_cols: list[str],
    options: Mapping[str, object],
) -> DataFrame:
    """Parse each record's ``_text`` into the ``data_schema`` columns, followed by ``passthrough_cols``."""

    def replace_if_masked(name: str, old: str, new: str) -> Column:
        return F.when(
            F.col("_is_masked"), F.replace(column(name), F.lit(old), F.lit(new))
        ).otherwise(column(name))

    text = replace_if_masked("_text", _PARSER_LINE_END, _MASK)
    # With a multi-character separator, the parser duplicates a quote that ends both an unquoted field and the input.
    if len(_get_separator(options)) > 1:
        text = F.concat(text, F.lit(_PARSER_LINE_END))
    parsed_fields = F.inline(
        F.array(F.from_csv(text, data_schema.toDDL(), _build_parser_options(options)))
    )
    flagged_df = records_df.withColumn(
        "_is_masked", F.contains("_text", F.lit(_PARSER_LINE_END))
    )
    parsed_df = flagged_df.select(
        parsed_fields, *columns(passthrough_cols), "_is_masked"
    )
    string_cols = [
        field.name for field in data_schema if isinstance(field.dataType, StringType)
    ]
    return parsed_df.withColumns(
        {name: replace_if_masked(name, _MASK, _PARSER_LINE_END) for name in string_cols}
    ).drop("_is_masked")


def _build_parser_options(options: Mapping[str, object]) -> dict[str, str]:
    # Without multiLine, the parser converts every U+FFFF to a line feed.
    return {name: str(value) for name, value in {**options, "multiLine": True}.items()}


def _strip_trailing_cr() -> Column:
    return F.when(
        F.endswith("_text", F.lit("\r")), F.left("_text", F.length("_text") - 1)
    ).otherwise(F.col("_text"))


def _get_separator(options: Mapping[str, object]) -> str:
    return re.sub(
        r"\\(.)",
        lambda match: _SEPARATOR_ESCAPES.get(match[1], match[1]),
        str(options.get("sep", ",")),
    )


def _build_quote_state_columns(separator: str) -> dict[str, Column]:
    """Whether a line ends inside a quoted cell: ``_opens`` if it starts outside of one, ``_stays`` if inside."""
    sep_head, *sep_tail = (rf"\x{{{ord(character):x}}}" for character in separator)
    sep_pattern = "".join([sep_head, *sep_tail])
    # Possessive quantifiers never backtrack, so matching takes linear time and constant stack for any line length.
    quoted = r'(?:[^"]++|"")*+'
    unquoted = rf"(?:[^{sep_head}]++|(?!{sep_pattern}){sep_head})*+"
    opens_pattern = rf'(?:(?:"{quoted}"|(?!")){unquoted}{sep_pattern})*+"{quoted}\z'
    has_quote = F.contains("_text", F.lit('"'))
    return {
        "_opens": has_quote & F.col("_text").rlike(rf"\A{opens_pattern}"),
        "_stays": ~has_quote
        | F.col("_text").rlike(
            rf'\A{quoted}(?:\z|"{unquoted}{sep_pattern}{opens_pattern})'
        ),
    }


def _assemble_records(
    lines_df: DataFrame, passthrough_cols: list[str], options: Mapping[str, object]
) -> DataFrame:
    """Assemble lines into CSV records, returning ``_text``, ``_is_header`` and ``passthrough_cols`` for each."""
    line_id = F.col("_line")
    quote_state_cols = _build_quote_state_columns(_get_separator(options))
    position_cols = {
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
        "_piece": F.spark_partition_id(),
        "_line": F.monotonically_increasing_id(),
    }
    annotated_df = lines_df.withColumns(position_cols | quote_state_cols)
    # The low 33 bits are the line index within the partition. Send the file path to Python only with the first line.
    file_path = F.when(line_id % 2**33 == 0, F.col("_file")).alias("_file")
    flags_df = annotated_df.select(
        file_path,
        "_start",
        "_piece",
        line_id,
        *quote_state_cols,
        (~F.col("_text").isin("", "\r")).alias("_is_filled"),
    )
    summaries = sorted(
        flags_df.mapInArrow(
            _summarise_split, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
        ).collect()
    )
    boundaries = list(_resolve_record_boundaries(summaries))
    joined_df = annotated_df.join(
        F.broadcast(
            create_literal_df(annotated_df.sparkSession, boundaries, _BOUNDARY_SCHEMA)
        ),
        "_piece",
    )
    cross_split_id = F.when(line_id <= F.col("_closed_at"), F.col("_opened_at"))
    cross_split_id = cross_split_id.when(
        line_id >= F.col("_reopened_at"), F.col("_reopened_at")
    )
    joined_df = joined_df.withColumns(
        {
            "_crossing": cross_split_id,
            "_is_header": line_id.eqNullSafe(F.col("_header")),
        }
    )

    within_split_df = joined_df.where(F.isnull("_crossing")).select(
        "_text", "_is_header", *columns(passthrough_cols), *quote_state_cols
    )
    if all(summary.last_opening[False] is None for summary in summaries):
        return within_split_df.drop(*quote_state_cols)
    sorted_lines = F.sort_array(F.collect_list(F.struct("_start", "_line", "_text")))[
        "_text"
    ]
    cross_split_df = (
        joined_df.dropna(subset="_crossing")
        .groupBy("_crossing", *columns(passthrough_cols))
        .agg(
            F.array_join(sorted_lines, "\n").alias("_text"),
            F.bool_or("_is_header").alias("_is_header"),
        )
    )
    return (
        within_split_df.mapInArrow(_merge_multiline_records, within_split_df.schema)
        .drop(*quote_state_cols)
        .unionByName(cross_split_df.drop("_crossing"))
    )


def _summarise_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``_SPLIT_SUMMARY_SCHEMA`` row for the task's split, or nothing if no line starts in it."""
    summary = None
    for batch in filter(len, batches):
        if summary is None:
            summary = batch[:1].to_pylist()[0] | {
                "ends_inside": [False, True],
                "last_opening": [None, None],
            }
        line_ids = batch["_line"].to_numpy()
        masks = {
            "first_filled": _get_flag_array(batch, "_is_filled"),
            "first_closing": ~_get_flag_array(batch, "_stays"),
        }
        for name, mask in masks.items():
            if mask.any():
                summary.setdefault(name, line_ids[mask.argmax()])
        for start_state, was_in_quotes in enumerate(summary["ends_inside"]):
            in_quotes = _compute_quote_state(batch, was_in_quotes)
            summary["ends_inside"][start_state] = bool(in_quotes[-1])
            if len(opening_line_ids := line_ids[~in_quotes[:-1] & in_quotes[1:]]):
                summary["last_opening"][start_state] = opening_line_ids[-1]
    if summary:
        yield pa.RecordBatch.from_pylist([summary], _SPLIT_SUMMARY_SCHEMA)


def _compute_quote_state(batch: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether a quoted field is open before the first line and after each line.

    A line with the same end state for both start states resets the state. Any other line preserves or toggles it.
    """
    opens, stays = (
        np.append(starts_in_quotes, _get_flag_array(batch, name))
        for name in ("_opens", "_stays")
    )
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    toggle_counts = np.cumsum(opens & ~stays)
    return opens[last_reset] ^ ((toggle_counts - toggle_counts[last_reset]) % 2 == 1)


def _get_flag_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _resolve_record_boundaries(summaries: list[Row]) -> Iterator[tuple]:
    """Yield a ``_BOUNDARY_SCHEMA`` row per split, locating the records that cross its start and end boundaries."""
    for file_path, file_summaries in groupby(summaries, attrgetter("_file")):
        opened_at = header_line_id = None
        for summary in file_summaries:
            header_line_id = (
                summary.first_filled if header_line_id is None else header_line_id
            )
            starts_in_quotes = opened_at is not None
            closed_at = (
                _MAX_LINE_POSITION
                if summary.first_closing is None
                else summary.first_closing
            )
            ends_in_quotes = summary.ends_inside[starts_in_quotes]
            reopened_at = (
                summary.last_opening[starts_in_quotes] if ends_in_quotes else None
            )
            yield summary._piece, header_line_id, opened_at, (
                closed_at if starts_in_quotes else None
            ), reopened_at
            if reopened_at is not None or not ends_in_quotes:
                opened_at = reopened_at
        if opened_at is not None:
            raise ValueError(f"{file_path} ends inside a quoted cell")


def _merge_multiline_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each record into its first row and drop the continuation rows."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        record_ends = (
            np.flatnonzero(~_compute_quote_state(batch, bool(pending_batches))[1:]) + 1
        )
        if len(record_ends):
            lines = pa.concat_batches([*pending_batches, batch[: record_ends[-1]]])
            offsets = np.append(0, record_ends + len(lines) - record_ends[-1])
            record_texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["_text"]), "\n"
            )
            yield lines.take(offsets[:-1]).set_column(0, "_text", record_texts)
            pending_batches = []
            batch = batch[record_ends[-1] :]
        if len(batch):
            pending_batches.append(batch)


def _raise_on_header_mismatch(
    header: Column, schema: StructType, parser_options: Mapping[str, str]
) -> Column:
    """Return a column that is false if the header matches the schema's column names in order, and raises otherwise."""
    header_schema = StructType(
        [StructField(f"cell_{index}", StringType()) for index in range(len(schema))]
    )
    parsed_header = F.from_csv(F.lower(header), header_schema.toDDL(), parser_options)
    matches_schema = parsed_header == F.struct(
        *(F.lower(F.lit(name)) for name in schema.names)
    ).cast(header_schema)
    return F.when(matches_schema, False).otherwise(
        F.raise_error(F.concat(F.lit("CSV header does not conform: "), header))
    )
