"""Tests for WARC parsing and revisit resolution, using synthetic records."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from foldwright.llm import jobs
from foldwright.llm.warc import canonical_url, parse_records, resolve_revisits
from foldwright.llm.warc_files import read_warc
from tests.llm.corpus import collect_by_key
from tests.support import assert_same_rows, write_files

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
PAGE_URL = "http://example.com/"


def record(
    record_id: str,
    url: str,
    day: int | None,
    status: int,
    *http_headers: str,
    body: bytes = b"",
    **extra_warc_headers: str,
) -> bytes:
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *http_headers, "", ""]).encode(
            "latin-1"
        )
        + body
    )
    date = (
        "soon"
        if day is None
        else f"{datetime(2024, 1, 1) + timedelta(day):%Y-%m-%dT%H:%M:%SZ}"
    )
    type_headers = (
        {"Type": "revisit", "Profile": REVISIT_PROFILE_PREFIX + "server-not-modified"}
        if status == 304
        else {"Type": "response"}
    )
    warc_headers = {
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": date,
        **type_headers,
        **extra_warc_headers,
    }
    lines = [
        f"WARC-{field.replace('_', '-')}: {value}"
        for field, value in warc_headers.items()
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture
def archive(table):
    return lambda records: parse_records(
        table("record binary", [(raw,) for raw in records])
    )


def test_canonical_url_normalizes_urls(evaluate):
    expected_by_url = {
        "HTTP://User:x@Example.COM.:80": "http://example.com/",
        " https://example.com:443/a/./b/../C/?b=2&utm_source=x&a=1#top ": "https://example.com/a/C/?a=1&b=2",
        "https://example.com:80/%7euser/%2f%zz%?": "https://example.com:80/~user/%2F%zz%",
        "http://[::1]:8080/a/b/..": "http://[::1]:8080/a/",
        "http://example.com/../a//b?q=why?": "http://example.com/a//b?q=why?",
        "not a url": None,
        "": None,
        None: None,
    }
    assert evaluate(canonical_url, "string", list(expected_by_url)) == list(
        expected_by_url.values()
    )


def test_parse_records_preserves_payload_bytes_and_keeps_malformed_rows(archive):
    body = bytes(range(256)) * 8000 + b"\r\n\r\nend"
    valid_record = record(
        "a",
        "<http://example.com/é>",
        1,
        200,
        "X-Name:  café\r\n\tfolded ",
        "x-name:2",
        body=body,
    )
    rows = (
        archive([valid_record, b"\xff junk", b"", None])
        .orderBy(F.desc_nulls_last("record_id"))
        .collect()
    )
    assert rows[0][:4] == (
        "a",
        "response",
        "http://example.com/é",
        datetime(2024, 1, 2),
    )
    assert (
        rows[0].http_headers == [("x-name", "café folded"), ("x-name", "2")]
        and rows[0].payload == body
    )
    assert [set(row) for row in rows[1:]] == [{None}] * 3


def test_http_validators_determine_revisit_status(archive):
    cases = {
        "same tag": (
            ['ETag: "1"', "Last-Modified: Mon"],
            ['etag: "1"', "Last-Modified: Tue"],
            "resolved",
        ),
        "weak revisit": (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        "weak response": (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        "other tag": (
            ['ETag: "1"', "Last-Modified: Mon"],
            ['ETag: "2"', "Last-Modified: Mon"],
            "validator_mismatch",
        ),
        "same date": (
            ["Last-Modified: Mon"],
            ['ETag: "1"', "Last-Modified: Mon"],
            "resolved",
        ),
        "other date": (
            ["Last-Modified: Mon"],
            ["Last-Modified: Tue"],
            "validator_mismatch",
        ),
        "none in common": (["Last-Modified: Mon"], ['ETag: "1"'], "unverified"),
        "none named": (['ETag: "1"'], [], "resolved"),
    }
    records = [
        record(f"old {name}", PAGE_URL + name, 1, 200, *response_headers)
        for name, (response_headers, _, _) in cases.items()
    ]
    records += [
        record(name, PAGE_URL + name, 2, 304, *revisit_headers)
        for name, (_, revisit_headers, _) in cases.items()
    ]
    records += [
        record("full", PAGE_URL, 5, 200, Payload_Digest="sha1:AAAA"),
        record("undated full", PAGE_URL, None, 200),
        record("error", PAGE_URL, 3, 503),
        record("same instant", PAGE_URL, 5, 304),
        record("other digest", PAGE_URL, 6, 304, Payload_Digest="sha1:BBBB"),
        record(
            "other profile",
            PAGE_URL,
            6,
            304,
            Profile=REVISIT_PROFILE_PREFIX + "identical-payload-digest",
        ),
        record("no date", PAGE_URL, None, 304),
        record("no url", "nowhere", 6, 304),
        None,
    ]
    expected = {name: status for name, (_, _, status) in cases.items()} | {
        "same instant": "no_earlier_response"
    }
    expected |= {
        "other digest": "digest_mismatch",
        "no date": "invalid",
        "no url": "invalid",
    }
    actual = collect_by_key(
        resolve_revisits(archive(records).withColumn("status", F.lit("mine"))),
        "record_id",
    )
    assert {name: row["status"] for name, row in actual.items()} == expected
    assert all(
        (row["http_headers"] is not None) == (row["status"] == "resolved")
        for row in actual.values()
    )


def test_revisit_merges_only_allowed_headers_and_uses_original_payload(archive):
    response_headers = [
        "Content-Type: text/html",
        "Content-Length: 5",
        "Set-Cookie: a",
        "Server: old",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Set-Cookie: b",
        "Set-Cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 7",
    ]
    response = record("full", PAGE_URL, 1, 200, *response_headers, body=b"hello")
    revisit = record("again", "HTTP://EXAMPLE.com#x", 2, 304, *revisit_headers)
    records_df = archive([response, response, revisit, revisit])
    first, second = resolve_revisits(records_df).collect()
    assert first == second and (first.original_id, first.payload_bytes) == ("full", 5)
    expected_headers = [
        "content-type: text/html",
        "content-length: 5",
        "server: old",
        "set-cookie: b",
        "set-cookie: c",
        "age: 7",
    ]
    assert [": ".join(header) for header in first.http_headers] == expected_headers


def test_hop_by_hop_headers_from_every_connection_header_are_excluded(archive):
    revisit_headers = [
        "Connection: X-One",
        "X-One: 1",
        "Connection: close , X-Two",
        "X-Two: 2",
        "X-Three: 3",
    ]
    (row,) = resolve_revisits(
        archive(
            [
                record("full", PAGE_URL, 1, 200),
                record("again", PAGE_URL, 2, 304, *revisit_headers),
            ]
        )
    ).collect()
    assert row.http_headers == [("x-three", "3")]


def test_as_of_join_is_exact_when_skewed_url_spans_partitions(archive, as_if_huge):
    rng = random.Random(1)
    captures = [
        (
            f"{i:04d}",
            PAGE_URL + rng.choice("hhhhhhhhabz"),
            rng.randrange(300),
            rng.choices([200, 304], [1, 60])[0],
        )
        for i in range(2000)
    ]
    actual = collect_by_key(
        resolve_revisits(archive([record(*capture) for capture in captures])),
        "record_id",
    )
    responses = [
        (day, record_id, url)
        for record_id, url, day, status in captures
        if status == 200
    ]
    expected = {
        record_id: max(
            (
                response
                for response in responses
                if response[2] == url and response[0] < day
            ),
            default=[None] * 2,
        )[1]
        for record_id, url, day, status in captures
        if status == 304
    }
    assert {
        record_id: row["original_id"] for record_id, row in actual.items()
    } == expected


def test_empty_archive_has_no_revisits(archive):
    assert resolve_revisits(archive([])).collect() == []


def test_revisit_resolution_job_attaches_payload_only_to_resolved_revisits(
    spark, tmp_path
):
    assert jobs.revisit_resolution(spark, str(tmp_path)).collect() == []
    bodies = [b"\r\n\r\n\xff" * i for i in range(30)]
    responses = [
        record(f"full {i}", f"{PAGE_URL}{i}", 1, 200, 'ETag: "a"', body=body)
        for i, body in enumerate(bodies)
    ]
    revisits = [
        record(f"{i} on {day}", f"{PAGE_URL}{i}", day, 304)
        for i in range(0, 30, 2)
        for day in (2, 3, 3)
    ]
    revisits += [
        record("early", f"{PAGE_URL}4", 0, 304),
        record("stale", f"{PAGE_URL}4", 2, 304, 'ETag: "b"'),
    ]
    files = {
        f"{part}.warc.gz": gzip.compress(b"".join([*responses[part::3], responses[8]]))
        for part in range(3)
    }
    write_files(tmp_path, files | {"later.warc": b"".join(revisits)})
    expected = [
        (f"{i} on {day}", "resolved", bodies[i])
        for i in range(0, 30, 2)
        for day in (2, 3, 3)
    ]
    expected += [
        ("early", "no_earlier_response", None),
        ("stale", "validator_mismatch", None),
    ]
    assert_same_rows(
        jobs.revisit_resolution(spark, str(tmp_path)).select(
            "record_id", "status", "payload"
        ),
        expected,
    )


def test_revisits_are_resolved_across_plain_and_compressed_files(spark, tmp_path):
    body = b"WARC/1.1\r\nContent-Length: 1\r\n\r\n" * 200_000
    responses = [
        record("other", PAGE_URL + "x", 1, 200),
        record("full", PAGE_URL, 1, 200, body=body),
        record("last", PAGE_URL, 9, 200),
    ]
    revisit = record("again", PAGE_URL, 2, 304)
    write_files(
        tmp_path,
        {
            "a b/1.warc.gz": b"".join(map(gzip.compress, responses)),
            "2.warc": revisit,
            "notes.txt": "x",
        },
    )
    records_df = parse_records(read_warc(spark, str(tmp_path)))
    (row,) = jobs.revisit_resolution(spark, str(tmp_path)).collect()
    assert records_df.count() == 4 and (row.original_id, row.payload) == ("full", body)

    write_files(tmp_path, {"cut.warc": responses[1][:900]})
    with pytest.raises(PythonException, match="broken record"):
        read_warc(spark, str(tmp_path)).count()
