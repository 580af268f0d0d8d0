"""Tests for splitting a CSV file across tasks, using synthetic fields that make record boundaries hard to detect."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from foldwright.plans import corpus
from foldwright.runtime import clone_session
from foldwright.sources import folders
from foldwright.sources.tables import read_csv
from tests.support import assert_same_rows, get_executed_plan, read_rows, write_files

SCHEMA = "name string, id int, text string"
FRAGMENTS = [
    '"',
    '""',
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    ",",
    "\\",
    " ",
    "é😀",
    "\0",
    "\uffff",
    "#",
    "\ufeff",
]
RECORD_LIKE_FRAGMENTS = ["\nname,id,text\n", '\n"a",1,"b"\n', "\nx,2,y\n"]


def to_csv_text(header, rows, ending="\n"):
    def format_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else "" if value is None else str(value)
        )

    return "".join(
        line + ending
        for line in [header, *(",".join(map(format_field, row)) for row in rows)]
    )


@pytest.fixture
def read_split(spark, tmp_path):
    def read(files, max_partition_bytes, schema=SCHEMA, **options):
        write_files(tmp_path, files)
        limits = {
            "files.maxPartitionBytes": max_partition_bytes,
            "execution.arrow.maxRecordsPerBatch": 5,
        }
        session = clone_session(
            spark, {f"spark.sql.{name}": str(value) for name, value in limits.items()}
        )
        df = read_csv(session, str(tmp_path), schema, **options)
        assert df.sparkSession is session
        return df

    return read


@pytest.mark.parametrize(("piece_bytes", "ending"), [(211, "\n"), (1500, "\r\n")])
def test_rows_are_independent_of_split_boundaries(read_split, piece_bytes, ending):
    rng = random.Random(piece_bytes)

    def generate_text():
        return rng.choice(
            [
                None,
                *[
                    "".join(
                        rng.choices(
                            FRAGMENTS + RECORD_LIKE_FRAGMENTS, k=rng.randint(0, 7)
                        )
                    )
                ]
                * 9,
            ]
        )

    rows = [
        (generate_text(), rng.choice([None, key]), generate_text())
        for key in range(200)
    ]
    rows[90:90] = [
        ("many lines", 0, "line\n" * 700),
        ("one line", 0, "x" * 3500),
        rows[0],
        (None, None, None),
    ]
    result = read_split(
        {
            "t.csv": "\ufeff"
            + to_csv_text("name,id,text", rows, ending).removesuffix(ending)
        },
        piece_bytes,
    )
    assert_same_rows(result, rows)
    assert (
        result.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(rows) / 3
    )


@pytest.mark.parametrize(
    ("option", "separator"), [(",", ","), ("\\t", "\t"), ("|~", "|~")]
)
def test_quotes_in_unquoted_fields_are_literal_in_split_and_unsplit_reads(
    spark, read_split, tmp_path, option, separator
):
    rng = random.Random(option)
    unquoted = [
        "5'11\"",
        'a "b" c',
        'x""',
        'x"""',
        ' "indented',
        'a|"b',
        "no\uffffend",
        "plain",
    ]
    fragments = [
        '"',
        "\n",
        separator,
        "5'11\"\n",
        f'\nx{separator}2{separator}"y\n',
        "z",
    ]

    def generate_field():
        if rng.random() < 0.5:
            return (rng.choice(unquoted),) * 2
        text = "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        return text, '"' + text.replace('"', '""') + '"'

    records = [
        (generate_field(), (key, str(key)), generate_field()) for key in range(300)
    ]
    lines = [
        ("name", "id", "text"),
        *([serialized for _, serialized in record] for record in records),
    ]
    rows = [[value for value, _ in record] for record in records]
    result = read_split(
        {"t.csv": "".join(separator.join(line) + "\n" for line in lines)},
        523,
        sep=option,
    )
    assert_same_rows(result, rows)
    assert result.rdd.getNumPartitions() > 10
    assert_same_rows(read_csv(spark, str(tmp_path), SCHEMA, sep=option), rows)


def test_reads_long_line_with_many_escaped_quotes(read_split):
    rows = [("a", 1, '"x",' * 300_000 + "\nend"), ("b", 2, "c")]
    assert_same_rows(
        read_split({"t.csv": to_csv_text("name,id,text", rows)}, 500_000), rows
    )


def test_schema_is_inferred_from_all_splits_and_files(spark, read_split, tmp_path):
    header = "id,price,stock,day,text,nothing"
    rows = [
        (key, key, key, "2024-02-29", "1\n2,x,y,z,5,6\n", None) for key in range(80)
    ]
    files = {
        "shop=1/large.csv": to_csv_text(
            header, [*rows, (80, 0.5, 1, None, "7", None)], "\r\n"
        ),
        "shop=2/small.csv": to_csv_text(header, [(81, 1, 2**40, None, None, None)]),
    }
    result = read_split(files, 700, schema=None)
    assert [dtype for _, dtype in result.dtypes] == [
        "int",
        "double",
        "bigint",
        "date",
        "string",
        "string",
        "int",
    ]
    unsplit_df = read_csv(spark, str(tmp_path))
    assert result.dtypes == unsplit_df.dtypes
    assert_same_rows(result, unsplit_df.collect())


def test_reads_large_small_and_compressed_files_together(read_split, tmp_path):
    row_counts = {"a": 90, "b": 70, "c": 1, "d.gz": 900}
    rows_by_file = {
        name: [(name, key, "two\nlines") for key in range(n_rows)]
        for name, n_rows in row_counts.items()
    }
    files = {
        name: "\n" + to_csv_text('name,"id",text', rows) + "\n"
        for name, rows in rows_by_file.items()
    }
    files["d.gz"] = gzip.compress(files["d.gz"].encode())
    expected = [
        (*row, f"file:{tmp_path}/{name}")
        for name, rows in rows_by_file.items()
        for row in rows
    ]
    assert_same_rows(read_split(files, 300, path_column="file"), expected)


def test_file_without_multiline_fields_avoids_python_udf_and_shuffle(read_split):
    rows = [("a", key, 'said "b"') for key in range(100)]
    result = read_split({"t.csv": to_csv_text("name,id,text", rows)}, 400)
    assert "MapInArrow" not in get_executed_plan(
        result
    ) and "hashpartitioning" not in get_executed_plan(result)
    assert_same_rows(result, rows)


@pytest.mark.parametrize(
    ("options", "n_tasks"),
    [({"sep": ";"}, 4), ({"sep": ";", "encoding": "ISO-8859-1"}, 1)],
)
def test_file_is_split_only_with_compatible_reader_options(
    read_split, options, n_tasks
):
    content = ("name;id;text\n" + 'é;1;"a\nb"\n' * 100).encode(
        options.get("encoding", "utf-8")
    )
    result = read_split({"t.csv": content}, 300, **options)
    assert_same_rows(result, [("é", 1, "a\nb")] * 100)
    assert min(result.rdd.getNumPartitions(), 4) == n_tasks


@pytest.mark.parametrize(
    ("header", "last", "error"),
    [
        ("text,id,name", "", "header does not conform"),
        ("name,id,text", 'a,1,"cut off\n', "ends inside a quoted cell"),
        ("name,id,text", "a,one,b\n", "MALFORMED_RECORD"),
        ("name,id,text", "a,1,b,c\n", "MALFORMED_RECORD"),
    ],
)
def test_malformed_file_raises(read_split, header, last, error):
    with pytest.raises(Exception, match=error):
        read_split(
            {"t.csv": to_csv_text(header, [("a", 1, "b\nc")] * 50) + last}, 300
        ).collect()


def test_load_pages_preserves_full_page_text(spark, messy_dir, tmp_path):
    rows = [tuple(row.values()) for row in read_rows(messy_dir, "publication_pages")]
    write_files(
        tmp_path, {"pages [1].csv": to_csv_text("pdf_name,page_no,page_text", rows)}
    )
    result = corpus.load_pages(
        spark, str(tmp_path / "pages [1].csv"), str(tmp_path / "out")
    )
    expected = [
        (*row[:2], rows.count(row), None if row[2] is None else len(row[2]), row[2])
        for row in set(rows)
    ]
    assert_same_rows(result, expected)
    assert spark.read.json(str(tmp_path / "out/rows_loaded")).first().n_rows == len(
        rows
    )
    assert len(list((tmp_path / "out/publication_pages").glob("part-*"))) >= 4


def test_each_part_file_is_parsed_with_its_own_header(spark, tmp_path):
    parts = ["id,qty\n1,100\n", "qty,id\n200,2\n", "id,note\n3,x\n", "qty\n400\n"]
    write_files(
        tmp_path,
        {f"stock.csv/part-{index:05}.csv": part for index, part in enumerate(parts)},
    )
    dataset = folders.load_dataset(
        spark,
        str(tmp_path),
        {"stock": folders.TableRule("stock", "id int, qty int", ["id"])},
    )
    assert_same_rows(
        dataset.tables["stock"],
        [(1, 100, "stock.csv"), (2, 200, "stock.csv"), (3, None, "stock.csv")],
    )
    assert_same_rows(dataset.skipped, [("stock.csv", "lacks column id")])
