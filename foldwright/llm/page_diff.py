"""Extract the main text of web pages by diffing each page against its nearest neighbour in URL order.

Pages on the same host with similar paths tend to share a template. The text lines of a page are therefore aligned with
those of its nearest neighbour by longest common subsequence, and the shared lines are removed. HTML markup then
corrects the two kinds of error the diff makes: it removes marked boilerplate whose text varies between pages, such as
adverts, and it preserves content paragraphs that two articles have in common.

Each page is parsed once, and only its text is shuffled, once. The sorted URLs are range-partitioned into equal blocks
regardless of host size, and pages at a block boundary also replicate their line hashes to the adjacent block.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from foldwright.functions.columns import column, named
from foldwright.llm.batches import with_text_fields
from foldwright.llm.frames import task_count, to_valid_text, row_as_struct
from foldwright.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PROSE,
    extract_text_lines,
)
from foldwright.llm.subsequence import lcs_mask
from foldwright.runtime import spread

BLOCK_PAGES = 2048
# The maximum block count (blocks grow once it is reached) and the number of URL bytes in the sort key. Together they
# cap the broadcast list of block boundaries at 64 MB.
MAX_BLOCKS, URL_BYTES = 131_072, 239
# A neighbour that shares at least this fraction of a page's characters is treated as a duplicate.
DUPLICATE_PAGE_THRESHOLD = 0.9
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#\x00]+?)\.?(?::\d*)?(?:[/?]([^#]*)|#|\s*$)"
_LINE_DTYPE = np.dtype([("hash", "<u8"), ("n_chars", "<u4"), ("mark", "u1")])
_PARSED_SCHEMA = "lines array<string>, outline binary"
_DIFF_RESULT_SCHEMA = "kept array<int>, partner int, n_lines int, n_shared_lines int"


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    separator: str = "\n",
    trust_markup: bool = True,
) -> DataFrame:
    """Replace ``html`` with ``text``: the page's lines after boilerplate removal, joined by ``separator``.

    Also adds ``partner_id`` (the ``key`` of the page it was compared with), ``n_lines`` and ``n_shared_lines``.
    Of a page's two same-host neighbours in path order, the partner is the one with the longer common path prefix, or
    the earlier one on a tie. If that page is a duplicate, the neighbour with less shared text is used; if that is also
    a duplicate, shared paragraphs are kept. With ``trust_markup=False``, only the shared lines are removed.

    Returns one row per input row, including duplicate rows. Null or empty HTML yields empty text. A page that is the
    only one on its host or has no absolute URL gets no partner, and only its marked boilerplate is removed.
    """
    sort_key = _url_sort_key(url, key).alias("address")
    lower_bounds, upper_bounds = _block_ends(pages.select(sort_key))
    rows = pages.select(
        row_as_struct(pages.drop(html)),
        column(key).alias("id"),
        sort_key,
        column(html).alias("html"),
    )
    parsed = with_text_fields(
        spread(rows, "address"),
        "html",
        _PARSED_SCHEMA,
        lambda texts: _parse_pages(texts, trust_markup),
    )

    replicated = parsed.select(
        "*",
        F.posexplode(_assign_blocks(pages, lower_bounds, upper_bounds)).alias(
            "copy", "block"
        ),
    )
    is_primary = F.col("copy") == 0
    page_summary = F.struct("address", "outline", "id").alias("face")
    replicated = replicated.select(
        "block",
        page_summary,
        F.when(is_primary, F.struct("row", "lines")).alias("page"),
    )
    window = Window.partitionBy("block").orderBy("face.address", "face.outline")
    neighbors = F.array(F.lag("face").over(window), F.lead("face").over(window))
    paired = (
        replicated.repartitionById(max(len(lower_bounds), 1), "block")
        .withColumn("sides", neighbors)
        .dropna(subset="page")
    )
    diffed = paired.withColumn("verdict", _diff_with_neighbors(trust_markup))

    result_cols = {
        "text": F.array_join(
            F.transform("verdict.kept", lambda index: F.get("page.lines", index)),
            separator,
        ),
        "partner_id": F.get("sides", F.col("verdict.partner"))["id"],
        "n_lines": F.col("verdict.n_lines"),
        "n_shared_lines": F.col("verdict.n_shared_lines"),
    }
    passthrough_cols = {
        name: F.col("page.row")[name]
        for name in pages.drop(html).columns
        if name.lower() not in result_cols
    }
    return diffed.select(*named(passthrough_cols | result_cols))


def _url_sort_key(url: str, key: str) -> Column:
    """Build a binary sort key of host, path and query, salted with a hash of ``key`` so a hot URL can span blocks."""
    host, path = (
        F.regexp_extract(to_valid_text(url), _URL_PATTERN, group) for group in (1, 2)
    )
    url_prefix = F.substring(
        F.concat_ws("\0", F.lower(host), path).cast("binary"), 1, URL_BYTES
    )
    return F.concat(
        url_prefix, F.concat(F.lit("\0"), F.hex(F.xxhash64(column(key)))).cast("binary")
    )


def _block_ends(sort_keys: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Return the minimum and maximum sort key of each block. Reads only the URL and key columns."""
    n_blocks = min(task_count(sort_keys, sort_keys.count(), BLOCK_PAGES), MAX_BLOCKS)
    partitioned = sort_keys.repartitionByRange(n_blocks, "address").withColumn(
        "block", F.spark_partition_id()
    )
    bounds = sorted(
        partitioned.groupBy("block").agg(F.min("address"), F.max("address")).collect()
    )
    return [bytes(lower) for _, lower, _ in bounds], [
        bytes(upper) for _, _, upper in bounds
    ]


def _assign_blocks(
    pages: DataFrame, lower_bounds: list[bytes], upper_bounds: list[bytes]
) -> Column:
    """Return the primary block of each ``address``, followed by any adjacent blocks that need it as a neighbour."""
    broadcast_bounds = pages.sparkSession.sparkContext.broadcast(
        (lower_bounds, upper_bounds)
    )

    def iter_block_ids(sort_key: bytes) -> Iterator[int]:
        lower_bounds, upper_bounds = broadcast_bounds.value
        yield (primary := bisect_right(lower_bounds, sort_key) - 1)
        if sort_key == lower_bounds[primary] and primary > 0:
            yield primary - 1
        if sort_key == upper_bounds[primary] and primary + 1 < len(lower_bounds):
            yield primary + 1

    @F.arrow_udf("array<int>")
    def get_block_ids(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_block_ids(sort_key)) for sort_key in sort_keys.to_pylist()],
            pa.list_(pa.int32()),
        )

    return get_block_ids("address")


def _parse_pages(
    pages: pa.Array, trust_markup: bool
) -> tuple[list[list[str | None]], list[bytes]]:
    """Return each page's text lines and its outline, which packs one ``_LINE_DTYPE`` record per line.

    The text of marked boilerplate is replaced with null, since it does not need to be shuffled.
    """
    texts, outlines = [], []
    for page in pages.to_pylist():
        lines = [
            (line, flags if trust_markup else 0)
            for line, flags in zip(*extract_text_lines(page), strict=True)
        ]
        texts.append([None if flags & FURNITURE else line for line, flags in lines])
        outline = [
            (xxhash.xxh3_64_intdigest(line.encode()), len(line), flags)
            for line, flags in lines
        ]
        outlines.append(np.array(outline, _LINE_DTYPE).tobytes())
    return texts, outlines


def _diff_with_neighbors(trust_markup: bool) -> Column:
    """Diff each page (``face``) against its two neighbours (``sides``). Only sort keys and outlines go to Python."""
    schema = StructType.fromDDL(_DIFF_RESULT_SCHEMA)

    @F.arrow_udf(schema)
    def diff_pages(*arrays: pa.Array) -> pa.Array:
        rows = zip(*(array.to_pylist() for array in arrays), strict=True)
        return pa.array(
            [_difference(*row, trust_markup) for row in rows], to_arrow_type(schema)
        )

    return diff_pages("face.address", "face.outline", "sides.address", "sides.outline")


def _difference(
    sort_key: bytes,
    outline: bytes,
    neighbor_keys: Sequence[bytes | None],
    neighbor_outlines: Sequence[bytes | None],
    trust_markup: bool,
) -> tuple[list[int], int | None, int, int]:
    lines = np.frombuffer(outline, _LINE_DTYPE)
    is_candidate = lines["mark"] & FURNITURE == 0
    weights = lines["n_chars"] * is_candidate
    partner = None
    is_shared = np.zeros(len(lines), bool)
    is_duplicate = False
    for neighbor in _rank_neighbors_by_prefix(sort_key, neighbor_keys):
        aligned = lcs_mask(
            lines["hash"],
            np.frombuffer(neighbor_outlines[neighbor], _LINE_DTYPE)["hash"],
        )
        if partner is None or weights[aligned].sum() < weights[is_shared].sum():
            partner, is_shared = neighbor, aligned
        if not (
            is_duplicate := weights[is_shared].sum()
            >= DUPLICATE_PAGE_THRESHOLD * weights.sum()
        ):
            break
    is_protected = (lines["mark"] & PROSE > 0) & (
        is_duplicate | (lines["mark"] & (ARTICLE | MAIN) > 0)
    )
    is_kept = is_candidate & (is_protected | ~is_shared)
    if trust_markup and is_duplicate and not is_kept.any():
        is_kept = is_candidate
    return np.flatnonzero(is_kept).tolist(), partner, len(lines), int(is_shared.sum())


def _rank_neighbors_by_prefix(
    sort_key: bytes, neighbor_keys: Sequence[bytes | None]
) -> list[int]:
    """Return the indices of the neighbours on the same host, longest common path prefix first."""
    host, _, rest = sort_key.partition(b"\0")
    unsalted_key = host + b"\0" + rest.rpartition(b"\0")[0] + b"\0"
    same_host = [
        i
        for i, other in enumerate(neighbor_keys)
        if host and other and other.startswith(host + b"\0")
    ]
    return sorted(
        same_host, key=lambda i: -len(commonprefix([unsalted_key, neighbor_keys[i]]))
    )
