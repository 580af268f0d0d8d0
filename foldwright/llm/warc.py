"""Resolve not-modified revisit records in a web archive.

A crawler that gets "304 Not Modified" stores a ``revisit`` record without a body. Its content is that of the latest
earlier full response for the same URL, provided that their validators match, and its headers are the stored headers
updated with those of the revisit (RFC 9111, sections 3.2 and 4.3.4). All logic uses column expressions, and payloads
are never shuffled: ``warc_files.attach_payloads`` reads them from the files afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, evaluate_once, column
from foldwright.operators.joins import lookup_join
from foldwright.runtime import checkpoint

NOT_MODIFIED_PROFILE = r"/warc/[\d.]+/revisit/server-not-modified$"
FULL_RESPONSE_STATUSES = (200, 203)
# Connection-specific header fields, which are never part of a stored response.
HOP_BY_HOP_FIELDS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# Header fields that describe the stored payload. A response without a body must not overwrite them.
PAYLOAD_FIELDS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)
_URL_PATTERN = r"^(?s)([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+?)\.?(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"
_UNRESERVED_ESCAPE_PATTERN = r"^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_BLANK_LINE = "\r\n\r\n"
_LATIN_1 = "ISO-8859-1"


def parse_records(raw_df: DataFrame, record: str = "record") -> DataFrame:
    """Parse a binary column of uncompressed WARC records, one per row, as returned by ``warc_files.read_warc``.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date`` (UTC), ``profile`` and ``payload_digest``. HTTP
    blocks also have ``http_status``, ``http_headers`` (lowercase ``name`` and ``value``, in order) and ``payload``.
    Missing or malformed values are null, and no rows are dropped. A ``location`` column is passed through.
    """
    # Latin-1 maps each byte to one character, so offsets in the decoded text equal byte offsets.
    header_blocks = F.split(
        F.substring_index(F.decode("data", _LATIN_1), _BLANK_LINE, 2), _BLANK_LINE
    )
    # Spark does not inline a generator's input into downstream filters, so each record is parsed only once.
    parsed_df = raw_df.select(
        _location_or_null(raw_df),
        F.explode(F.array(column(record).cast("binary"))).alias("data"),
    )
    parsed_df = parsed_df.select(
        "*", F.inline(F.transform(F.array(header_blocks), _parse_header_blocks))
    )

    payload_bytes = header("warc", "content-length").try_cast("int") - F.col(
        "head_bytes"
    )
    payload = F.substring(
        "data", F.col("block_start") + F.col("head_bytes") + 1, payload_bytes
    )
    uri = F.make_valid_utf8(
        F.encode(header("warc", "warc-target-uri"), _LATIN_1).cast("string")
    )
    date = F.regexp_extract(
        header("warc", "warc-date"), r"^(\d{4}-\d\d-\d\dT[\d:.]+)Z$", 1
    )
    return parsed_df.select(
        header("warc", "warc-record-id").alias("record_id"),
        F.lower(header("warc", "warc-type")).alias("warc_type"),
        F.btrim(uri, F.lit("<>")).alias("target_uri"),
        date.try_cast("timestamp_ntz").alias("warc_date"),
        F.btrim(header("warc", "warc-profile"), F.lit("<>")).alias("profile"),
        header("warc", "warc-payload-digest").alias("payload_digest"),
        "http_status",
        "http_headers",
        F.when(F.col("http_status").isNotNull(), payload).alias("payload"),
        "location",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`parse_records`, ignoring any extra columns.

    Returns ``record_id``, ``target_uri``, ``canonical_url``, ``warc_date`` and ``status``, which is the first of the
    following that applies:

    - ``invalid``: the URL or the date is missing or malformed;
    - ``no_earlier_response``: the URL has no strictly earlier full response;
    - ``digest_mismatch`` or ``validator_mismatch``: the latest one differs in payload digest, ETag or Last-Modified;
    - ``unverified``: the revisit has a validator, but none in common with the response;
    - ``resolved``.

    ``original_id``, ``original_date`` and ``original_location`` identify that latest response, with timestamp ties
    broken by the highest ID. Only resolved rows have ``payload_digest``, ``payload_bytes`` and merged ``http_headers``.
    Duplicate revisits each produce a row, while duplicate responses count once.
    """
    is_full = (F.col("warc_type") == "response") & F.col("http_status").isin(
        *FULL_RESPONSE_STATUSES
    )
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").rlike(
        NOT_MODIFIED_PROFILE
    )
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    captures = records.where(is_full | is_revisit).select(
        canonical_url("target_uri").alias("url"),
        is_full.alias("is_full"),
        *(
            "warc_date",
            "record_id",
            "target_uri",
            "http_headers",
            "payload_digest",
            payload_bytes,
            _location_or_null(records),
        ),
    )
    revisits = _join_latest_response(checkpoint(captures))

    original = F.col("original")
    classified_df = revisits.withColumn("status", _status(original))
    resolved_original = F.when(F.col("status") == "resolved", original)
    merged_headers = F.when(
        F.col("status") == "resolved",
        merge_headers(original["http_headers"], "http_headers"),
    )
    return classified_df.select(
        "record_id",
        "target_uri",
        F.col("url").alias("canonical_url"),
        "warc_date",
        "status",
        original["record_id"].alias("original_id"),
        original["warc_date"].alias("original_date"),
        resolved_original["payload_digest"].alias("payload_digest"),
        resolved_original["payload_bytes"].alias("payload_bytes"),
        merged_headers.alias("http_headers"),
        original["location"].alias("original_location"),
    )


def canonical_url(url: ColumnRef) -> Column:
    """Return the canonical form of a URL, or null if the input is not an absolute URL.

    Lowercases the scheme and host, and removes credentials, default ports, dot segments, tracking parameters and the
    fragment. Decodes percent-encoded unreserved characters, uppercases other escapes and sorts the query parameters.
    """

    def canonicalize(text: Column) -> Column:
        scheme, host, port, path, query = (
            F.regexp_extract(text, _URL_PATTERN, group) for group in range(1, 6)
        )
        origin = F.lower(F.concat(scheme, F.lit("://"), host, F.lit(":"), port))
        origin = F.regexp_replace(
            origin, r"^(http://.*):80$|^(https://.*):443$|:$", "$1$2"
        )
        parameters = F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
        )
        full_url = F.concat(
            origin,
            _remove_dot_segments(path),
            F.lit("?"),
            F.array_join(F.array_sort(parameters), "&"),
        )
        return F.when(
            text.rlike(_URL_PATTERN), F.regexp_replace(full_url, r"^([^?]*)\?$", "$1")
        )

    return evaluate_once(
        evaluate_once(F.trim(column(url)), _normalize_percent_encoding), canonicalize
    )


def header(fields: ColumnRef, name: str) -> Column:
    """Return the first value of the header field with the given lowercase name, or null if there is none."""
    return F.get(_get_header_values(fields, name), 0)


def merge_headers(stored_headers: ColumnRef, revisit_headers: ColumnRef) -> Column:
    """Update the stored headers, replacing each updatable field with all of the revisit's values for that name."""
    updates = F.filter(
        _drop_hop_by_hop_fields(revisit_headers),
        lambda field: ~field["name"].isin(*PAYLOAD_FIELDS),
    )

    def merge(new: Column) -> Column:
        return F.concat(
            F.filter(
                _drop_hop_by_hop_fields(stored_headers),
                lambda old: ~F.array_contains(new["name"], old["name"]),
            ),
            new,
        )

    return evaluate_once(updates, merge)


def _location_or_null(records: DataFrame) -> Column:
    return (
        F.col("location")
        if "location" in records.columns
        else F.lit(None).cast("string").alias("location")
    )


def _join_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier response, added as ``original`` (null if there is none).

    Captures are range-partitioned by URL and time, so a URL with a long history spans many tasks. Each partition then
    needs only one external row: the last response in the preceding partitions.
    """
    sort_keys = ["url", "warc_date", "is_full", "record_id"]
    partitioned_df = checkpoint(
        captures.repartitionByRange(*sort_keys).withColumn(
            "range", F.spark_partition_id()
        )
    )
    response_struct = F.struct(
        "url",
        "warc_date",
        "record_id",
        "payload_digest",
        "payload_bytes",
        "http_headers",
        "location",
    )
    response = F.when(
        F.col("is_full") & F.col("url").isNotNull() & F.col("warc_date").isNotNull(),
        response_struct,
    )

    last_per_partition = partitioned_df.groupBy("range").agg(
        F.max(response).alias("last")
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = last_per_partition.select(
        "range", F.max("last").over(preceding_window).alias("carried")
    )

    running_window = (
        Window.partitionBy("range", "url")
        .orderBy(*sort_keys[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    revisits = partitioned_df.withColumn(
        "own", F.max(response).over(running_window)
    ).where(~F.col("is_full"))
    original = F.coalesce(
        "own", F.when(F.col("carried.url") == F.col("url"), F.col("carried"))
    )
    return lookup_join(revisits, carryover_df, ["range"]).withColumn(
        "original", original
    )


def _status(original: Column) -> Column:
    """Classify a revisit by the first validator both sides have: ETag, Last-Modified, then a same-algorithm digest."""
    old_headers = original["http_headers"]
    new_headers = F.col("http_headers")
    old_etag = header(old_headers, "etag")
    new_etag = header(new_headers, "etag")
    # A strong revisit ETag matches only the same strong ETag; a weak one matches either form.
    etag_matches = (old_etag == new_etag) | (
        F.concat(F.lit("W/"), old_etag) == new_etag
    )
    last_modified_matches = header(old_headers, "last-modified") == header(
        new_headers, "last-modified"
    )
    digests = F.lower(original["payload_digest"]), F.lower("payload_digest")
    algorithms = [F.substring_index(digest, ":", 1) for digest in digests]
    is_comparable = (algorithms[0] == algorithms[1]) & (
        F.length(digests[0]) == F.length(digests[1])
    )
    digest_matches = F.when(is_comparable, digests[0] == digests[1])
    validator_matches = F.coalesce(etag_matches, last_modified_matches, digest_matches)
    return (
        F.when(F.col("url").isNull() | F.col("warc_date").isNull(), "invalid")
        .when(original.isNull(), "no_earlier_response")
        .when(~digest_matches, "digest_mismatch")
        .when(~validator_matches, "validator_mismatch")
        .when(
            validator_matches.isNull()
            & F.coalesce(new_etag, header(new_headers, "last-modified")).isNotNull(),
            "unverified",
        )
        .otherwise("resolved")
    )


def _parse_header_blocks(heads: Column) -> Column:
    warc_header = F.get(heads, 0)
    http_header = F.get(heads, 1)
    status = F.regexp_extract(http_header, r"^HTTP/[\d.]+ +(\d{3})", 1).try_cast("int")
    return F.struct(
        F.when(
            warc_header.startswith("WARC/"), _parse_header_fields(warc_header)
        ).alias("warc"),
        status.alias("http_status"),
        F.when(status.isNotNull(), _parse_header_fields(http_header)).alias(
            "http_headers"
        ),
        (F.length(warc_header) + len(_BLANK_LINE)).alias("block_start"),
        (F.length(http_header) + len(_BLANK_LINE)).alias("head_bytes"),
    )


def _parse_header_fields(header_block: Column) -> Column:
    """Parse the ``name: value`` lines after the first line of a header block, unfolding continuation lines."""
    lines = F.regexp_extract_all(
        F.regexp_replace(header_block, r"\r\n[ \t]+", " "),
        F.lit(r"\r\n([^\s:]+:[^\r\n]*)"),
        1,
    )

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return F.transform(lines, parse_field)


def _get_header_values(fields: ColumnRef, name: str) -> Column:
    return F.filter(column(fields), lambda field: field["name"] == name)["value"]


def _drop_hop_by_hop_fields(fields: ColumnRef) -> Column:
    """Remove hop-by-hop fields, including those listed in any ``Connection`` header. Null is treated as empty."""
    fields = F.coalesce(column(fields), F.array())
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values(fields, "connection"), ",")), r"\s*,\s*"
    )
    names_to_drop = F.concat(connection_options, F.lit(list(HOP_BY_HOP_FIELDS)))
    return evaluate_once(
        names_to_drop,
        lambda names: F.filter(
            fields, lambda field: ~F.array_contains(names, field["name"])
        ),
    )


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(chunk: Column) -> Column:
        escape = F.upper(F.substring(chunk, 1, 3))
        decoded = F.unhex(F.substring(chunk, 2, 2)).cast("string")
        normalized = F.when(
            escape.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded
        ).otherwise(escape)
        return F.when(
            escape.rlike("^%[0-9A-F]{2}"),
            F.concat(normalized, F.substr(chunk, F.lit(4))),
        ).otherwise(chunk)

    return F.when(
        url.contains("%"),
        F.array_join(F.transform(F.split(url, "(?=%)"), normalize_escape), ""),
    ).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
