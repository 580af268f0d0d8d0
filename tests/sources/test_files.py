import io
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from foldwright.plans import chemistry, commerce, ecg, tracking
from foldwright.sources import folders, media
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import read_csv, write_table
from tests.support import assert_same_rows, collect_rows, write_files


def test_csv_round_trip_is_lossless(spark, table, tmp_path):
    # Synthetic edge cases that break naive quoting.
    texts = [
        None,
        "",
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "a\0b",
        "\\N",
        "null",
        "😀, ",
    ]
    numbers = [math.nan, math.inf, -math.inf, None, 0.1 + 0.2] * 3
    rows = [
        (text, index, number, datetime(2018, 11, 4, 0, 30, 0, 123456))
        for index, (text, number) in enumerate(zip(texts, numbers, strict=True))
    ]
    schema = "text string, id int, number double, moment timestamp_ntz"
    write_table(table(schema, rows), str(tmp_path / "t"), "csv")
    assert_same_rows(read_csv(spark, str(tmp_path / "t"), schema), rows)


def test_read_csv_infers_schema_and_fails_on_type_mismatch(spark, tmp_path):
    write_files(tmp_path, {"t.csv": "Issue-id,B%\r\n1,2.5\r\n2,x\r\n"})
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("Issue-id", "int"),
        ("B%", "string"),
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "`Issue-id` int, `B%` double").collect()


def test_read_csv_rejects_column_order_mismatch(spark, tmp_path):
    write_files(tmp_path, {"t.csv": "b,a\n1,2\n"})
    assert read_csv(spark, str(tmp_path), "b int, a int").select("a").collect() == [
        (2,)
    ]
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_write_table_sorts_output_and_fails_if_path_exists(spark, tmp_path):
    write_table(spark.range(99, -1, -1, 3), str(tmp_path / "t"), "csv", order_by=["id"])
    lines = [
        line
        for part in sorted((tmp_path / "t").glob("part-*"))
        for line in part.read_text().split()[1:]
    ]
    assert lines == list(map(str, range(100)))
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path / "t"))


def test_rerun_overwrites_table_and_preserves_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"notes.txt": "keep me"})
    for n_rows in (5, 2):
        assert (
            OutputStore(spark, str(tmp_path))
            .table("report", spark.range(n_rows))
            .count()
            == n_rows
        )
    assert (tmp_path / "notes.txt").exists()


def test_shop_files_are_routed_to_tables_by_name(spark, tmp_path):
    files = {
        "in/2023/ORDERS [a+b].csv": "o_orderkey,o_orderstatus\n1,F\n1,F\n",
        "in/orders.csv/part-00000.csv": 'o_orderstatus,unknown,o_orderkey\n"",x,2\n',
        "in/order_items.csv": "l_orderkey\n1\n",
        "in/old_orders.csv": "something_else\n1\n",
        "in/readme.txt": "hello",
    }
    write_files(tmp_path, files)
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(
            commerce.load_shop_folder(
                spark, str(tmp_path / "in"), str(tmp_path / "out")
            )
        )
    }
    assert profile["orders", "o_orderstatus"] == (3, 0, 0.0, 1) and profile[
        "orders", "o_custkey"
    ] == (3, 3, 100.0, 1)
    assert profile["lineitem", "l_orderkey"] == (1, 0, 0.0, 0) and profile[
        "customer", "c_name"
    ] == (0, 0, None, 0)
    skipped_df = read_csv(spark, str(tmp_path / "out/skipped_files"))
    assert_same_rows(
        skipped_df,
        [
            ("readme.txt", "matches no table"),
            ("old_orders.csv", "lacks column o_orderkey"),
        ],
    )


def test_polymer_merge_inserts_only_new_structures(spark, tmp_path):
    def run_merge():
        merged_df = chemistry.merge_sources(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return merged_df.select("smiles", "source_file", "tg", "n_records")

    files = {
        "train.csv": "record_id,smiles,tg\n5,CC,\n6,,1\n7,CN,1\n",
        "a/extra.csv": "record_id,smiles,tg\n1,CC,2\n3,CO,3\n2,CO,NaN\n",
        "extra/Train.csv": "record_id,smiles\n9,CS\n",
        "additional.csv": "record_id,tg\n8,1\n",
    }
    write_files(tmp_path / "in", files)
    expected = [
        ("CC", "train.csv", None, 2),
        ("CN", "train.csv", 1.0, 1),
        ("CO", "a/extra.csv", None, 2),
    ]
    assert_same_rows(run_merge(), expected)
    write_files(tmp_path / "in", {"augment.csv": "smiles,tg,record_id\nCF,4,10\n"})
    assert_same_rows(run_merge(), [*expected, ("CF", "augment.csv", 4.0, 1)])
    assert (
        spark.read.json(str(tmp_path / "out/label_gain"))
        .where("feature = 'tg'")
        .first()
        .gain_pct
        == 100
    )


def test_reloading_week_overwrites_only_that_week(spark, tmp_path):
    header = "game_id,play_id,player_id,frame_id,x,y\n"
    write_files(
        tmp_path,
        {
            "all/output_w01.csv": header + "1,1,1,1,2,3\n1,1,1,1,2,3\n",
            "all/output_2023_w02.csv": header + "2,1,1,1,,3\n",
        },
    )
    write_files(tmp_path, {"fix/output_w02.csv": header + "2,1,1,1,5,3\n2,2,1,1,5,3\n"})
    first_week = (1, "output", 2, 1, 1, 1, 1, 0)
    out_dir = str(tmp_path / "out")
    assert_same_rows(
        tracking.load_weeks(spark, str(tmp_path / "all"), out_dir),
        [first_week, (2, "output", 1, 1, 1, 1, 1, 1)],
    )
    for _ in range(2):
        assert_same_rows(
            tracking.load_weeks(spark, str(tmp_path / "fix"), out_dir),
            [first_week, (2, "output", 2, 2, 2, 2, 1, 0)],
        )


def test_read_shards_returns_empty_dataframe_when_no_paths_match(spark, tmp_path):
    assert folders.read_shards(spark, f"{tmp_path}/week_*", "id int").count() == 0


def npy(array):
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def test_read_signals_is_consistent_across_formats(spark, tmp_path):
    samples = np.array([[1.0, np.nan], [np.inf, 4.0], [3.0, np.nan]])
    files = {
        "a.csv": "I,II\n1,\ninf,4\n3,\n",
        "b.npy": npy(samples),
        "c.npy": npy(samples.T),
        "d.npy": npy(np.rec.fromarrays(samples.T, names=["I", "II"])),
    }
    write_files(tmp_path, files)
    expected = [
        (stem, *sample)
        for stem in "abcd"
        for sample in [("I", 0, 1.0), ("I", 2, 3.0), ("II", 1, 4.0)]
    ]
    assert_same_rows(media.read_signals(spark, str(tmp_path), ["I", "II"]), expected)


def test_only_signals_with_matching_image_are_ingested(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "images/1.jpg": "x",
            "images/3.png": "x",
            "signals/1.csv": "V1\n\n2\n4\n",
            "signals/2.csv": "V1\n1\n",
        },
    )
    assert_same_rows(
        ecg.ingest_signals(spark, str(tmp_path), str(tmp_path / "out")),
        [(1, "V1", 2, 1, 2, 2.0, 4.0, 3.0)],
    )
    assert {
        row.stem
        for row in read_csv(spark, str(tmp_path / "out/unmatched_files")).collect()
    } == {2, 3}


def test_large_csv_is_split_across_partitions_even_with_multiline_fields(
    spark, tmp_path
):
    csv_text = "id,text\n" + "".join(
        f'{number},"say ""{number}"", twice"\n' for number in range(20_000)
    )
    write_files(
        tmp_path, {"plain.csv": csv_text, "broken.csv": csv_text + '-1,"two\nlines"\n'}
    )
    rules = {
        name: folders.TableRule(name, "id int, text string")
        for name in ("plain", "broken")
    }
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        tables = folders.load_dataset(spark, str(tmp_path), rules).tables
        for name, n_rows in (("plain", 20_000), ("broken", 20_001)):
            for df in (
                tables[name],
                read_csv(spark, str(tmp_path / f"{name}.csv"), rules[name].schema),
            ):
                assert df.rdd.getNumPartitions() > 3
                assert df.dropna().distinct().count() == n_rows
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_spark_job_count_does_not_grow_with_file_count(spark, tmp_path):
    def count_spark_jobs(n_files):
        write_files(
            tmp_path / str(n_files),
            {f"order_{number}.csv": f"id\n{number}\n" for number in range(n_files)},
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{n_files} files")
        dataset = folders.load_dataset(
            spark,
            str(tmp_path / str(n_files)),
            {"all": folders.TableRule("", "id int")},
        )
        assert len(dataset.tables["all"].collect()) == n_files
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n_files} files")
        )

    assert 0 < count_spark_jobs(30) <= count_spark_jobs(2) + 1


def test_upsert_recovers_from_failed_overwrite_without_data_loss(
    spark, table, tmp_path
):
    outputs = OutputStore(spark, str(tmp_path))
    schema = "id int, value string"
    outputs.upsert("rows", table(schema, [(1, "first")]), ["id"])
    with pytest.raises(Exception, match="power cut"):
        outputs.table(
            "rows",
            spark.range(1).select(F.raise_error("power cut").cast("int").alias("id")),
        )
    merged_df = outputs.upsert("rows", table(schema, [(2, "second")]), ["id"])
    assert_same_rows(merged_df, [(1, "first", "kept"), (2, "second", "inserted")])
