"""Tests for main text extraction by page diffing. All pages and sites are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.llm import jobs, page_diff
from foldwright.llm.html_lines import FURNITURE, extract_text_lines
from foldwright.llm.page_diff import extract_main_text
from foldwright.llm.subsequence import lcs_mask
from tests.llm.corpus import collect_by_key, make_random_text
from tests.support import assert_same_rows, get_executed_plan, read_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(site, paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    menu = "".join(
        f"<li><a href='/'>{site} {entry}</a>" for entry in ("home", "news", "shop")
    )
    return f"<ul>{menu}</ul><div class=c1>{body}</div><div>Send this on</div><div>by {site}</div>"


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = list(row)
        for j, right_item in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def test_lcs_mask_selects_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(600):
        alphabet = [2**64 - 1 - code for code in range(rng.choice([1, 2, 4, 30]))]
        left, right = (
            np.array(rng.choices(alphabet, k=rng.randint(0, 70)), np.uint64)
            for _ in range(2)
        )
        lcs, right_iter = left[lcs_mask(left, right)].tolist(), iter(right.tolist())
        assert all(item in right_iter for item in lcs)
        assert len(lcs) == reference_lcs_length(left.tolist(), right.tolist())


def test_lcs_mask_aligns_long_sequences_in_full():
    left = np.arange(40_000) % 50
    right = np.concatenate([[49], np.delete(left, np.arange(0, len(left), 7)), [3]])
    assert len(right) - 2 <= lcs_mask(left, right).sum() <= len(right)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "a <b>bo</b>ld&nbsp;&amp;&#233;\n\t&lt;p&gt;<br>next",
            ["a bold &é <p>", "next"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>x'</script><!-- <p>no --><p>yes",
            ["yes"],
        ),
        (
            "<header>h</header><nav>n</nav><p>yes<aside>a</aside><form>f</form><footer>f",
            ["yes"],
        ),
        (
            "<p class='ad'>buy<p>yes <span class=ad-slot>buy</span>indeed<p hidden>no",
            ["yes indeed"],
        ),
        (
            "<div class='shadow header-free'>yes</div><div id=cookie-bar>no</div><div role=banner>no</div>",
            ["yes"],
        ),
        (
            "<div>no</div><article><header><h1>Title</h1></header><p>yes<article>reply</article>",
            ["Title", "yes"],
        ),
        ("<div id=comments><article>reply</article></div><div>yes</div>", ["yes"]),
        (
            "<body class=sidebar><form><div>no</div><main><td>a<td>b</main></form>",
            ["a", "b"],
        ),
        (
            "</div></p><p title='a>b'><b>never closed<br><p>cut off <a hre",
            ["never closed", "cut off"],
        ),
        (f"<![x]>a<![ b>&#{'0' * 5000}98;<!-->&#{'9' * 5000};", ["ab\ufffd"]),
        ("<nav>menu</nav><article></article><div>elsewhere</div>", []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_lines_and_flags_boilerplate(markup, expected):
    assert [
        line
        for line, flags in zip(*extract_text_lines(markup), strict=True)
        if not flags & FURNITURE
    ] == expected


def test_parser_tolerates_malformed_html():
    rng = random.Random(1)
    fragments = "< > </ <! <![ <!-- --> ]]> CDATA[ <? & &# &#x ; p <script> <a href= \" ' d800 0 / <li> <p> é".split()
    for _ in range(20_000):
        lines, flags = extract_text_lines(
            "".join(rng.choices([*fragments, " "], k=rng.randint(1, 9)))
        )
        assert len(lines) == len(flags) and all(
            line.encode() and line == line.strip() for line in lines
        )


@pytest.mark.parametrize("block_pages", [3, 10_000])
def test_diffing_removes_boilerplate_without_semantic_markup(
    table, monkeypatch, block_pages
):
    monkeypatch.setattr(page_diff, "BLOCK_PAGES", block_pages)
    rng, rows, expected = random.Random(2), [], []
    for key in range(120):
        host = ["big", "big", "one", "two"][key % 4]
        section = ["news", "recipes", "wiki"][key % 3]
        paragraphs = [make_random_text(rng, 12) for _ in range(rng.randint(1, 5))]
        url = f"{rng.choice(['http', 'HTTPS'])}://{rng.choice([host, host.upper()])}.test/{section}/{key}"
        rows.append((key, url, make_non_semantic_page(f"{host} {section}", paragraphs)))
        expected.append((key, "\n".join(paragraphs), 5))
    for trust_markup in (True, False):
        result = extract_main_text(table(PAGE_SCHEMA, rows), trust_markup=trust_markup)
        assert_same_rows(result.select("page_id", "text", "n_shared_lines"), expected)


def test_partner_is_nearest_path_on_same_host(table, monkeypatch):
    monkeypatch.setattr(page_diff, "BLOCK_PAGES", 1)
    urls = [
        "a.test/x/1",
        "a.test:80/x/2#top",
        "me@a.test/y/10",
        "a.test/y/11?q",
        "a.test/z",
        "a.test.b/z",
        "b.test",
    ]
    rows = [
        (key, f"http://{url}", f"<div>same</div><div>page {key}</div>")
        for key, url in enumerate(urls)
    ]
    result = extract_main_text(table(PAGE_SCHEMA, rows)).select("page_id", "partner_id")
    assert_same_rows(result, enumerate([1, 0, 3, 2, 3, None, None]))


def test_shared_line_matching_is_order_sensitive(table):
    pages = ["a b c top b", "a b c other"]
    rows = [
        (key, f"http://a.test/{key}", "<br>".join(words.split()))
        for key, words in enumerate(pages)
    ]
    assert_same_rows(
        extract_main_text(table(PAGE_SCHEMA, rows), separator=" ").select("text"),
        [("top b",), ("other",)],
    )


def test_preserves_text_of_duplicate_pages_and_quoted_passages(table):
    rng = random.Random(3)
    story = [make_random_text(rng, 80), make_random_text(rng, 80)]
    other_story = [make_random_text(rng, 80)]
    quote_template = (
        "<article><p>Free to copy.</p><div>Send this on</div><p>{}</p></article>"
    )
    rows = [
        (0, "http://a.test/story", make_non_semantic_page("a", story)),
        (1, "http://a.test/story?print", make_non_semantic_page("a", story)),
        (2, "http://a.test/weather", make_non_semantic_page("a", other_story)),
        (3, "http://b.test/1", quote_template.format(story[0])),
        (4, "http://b.test/2", quote_template.format(story[1])),
        (5, "http://c.test/1", "bare text"),
        (6, "http://c.test/2", "bare text"),
    ]
    result = collect_by_key(extract_main_text(table(PAGE_SCHEMA, rows)), "page_id")
    expected = [
        story,
        story,
        other_story,
        ["Free to copy.", story[0]],
        ["Free to copy.", story[1]],
        *[["bare text"]] * 2,
    ]
    assert [result[key]["text"].split("\n") for key in range(7)] == expected
    assert result[1]["partner_id"] == 2


def test_handles_nulls_duplicates_long_pages_and_column_conflicts(table):
    many_lines = [f"line {i}" for i in range(60_000)]
    rows = [
        (0, "http://a.test/0", None),
        (1, "http://a.test/1", ""),
        (2, None, "<nav>menu</nav><div>kept</div>"),
        (3, "no url", "<nav>menu</nav><div>kept</div>"),
        (None, "http://b.test/", "<p>twice"),
        (None, "http://b.test/", "<p>twice"),
        (4, "http://c.test/long", make_non_semantic_page("c", many_lines)),
        (5, "http://c.test/short", make_non_semantic_page("c", ["brief"])),
    ]
    conflicting_columns = dict.fromkeys(
        ["Text", "row", "block", "address", "lines", "a.b"], F.lit(7)
    )
    result = extract_main_text(
        table(PAGE_SCHEMA, rows).withColumns(conflicting_columns)
    )
    texts = ["", "", "kept", "kept", "twice", "twice", "\n".join(many_lines), "brief"]
    expected = [
        (key, url, 7, 7, text) for (key, url, _), text in zip(rows, texts, strict=True)
    ]
    assert_same_rows(
        result.select("page_id", "url", "block", "`a.b`", "text"), expected
    )
    assert extract_main_text(table(PAGE_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("url", ["'http://hot.test/same'", "CAST(NULL AS STRING)"])
def test_hot_url_is_spread_across_partitions(spark, url):
    pages = spark.range(4000).selectExpr(
        "id AS page_id", f"{url} AS url", "concat('<p>page ', id) AS html"
    )
    result = extract_main_text(pages).where("text = concat('page ', page_id)")
    partition_sizes = [
        size for _, size in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1600


def test_job_extracts_exact_article_text(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = jobs.page_texts(spark, data_dir)
    assert get_executed_plan(result).count("text_fields(") == 1
    assert_same_rows(result.select("page_id", "url", "text", "n_chars"), expected)
