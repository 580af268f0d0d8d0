"""Streaming queries must produce the same results regardless of micro-batch boundaries and restarts."""

import os
import time
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foldwright.operators.sequences import WindowFeatures
from foldwright.plans import market, reviews
from foldwright.plans.reviews.models import fit_sentiment
from foldwright.plans.reviews.text import load_distinct_reviews
from foldwright.sources import schemas
from foldwright.sources.outputs import OutputStore
from foldwright.streaming.allocation import (
    BarColumns,
    filter_accepted_bars,
    build_bar_decision_sink,
)
from foldwright.streaming.files import (
    append_to_table,
    run_available_now,
    read_file_stream,
    deduplicate_stream,
)
from foldwright.streaming.labels import count_labels_by_window
from foldwright.streaming.sorting import iter_chunks, external_sort, deserialise_frame
from tests.support import assert_same_rows, collect_pandas, read_pandas


def write_to_inbox(inbox, arrow_table):
    """Write an Arrow table to the stream's input directory as the most recently modified Parquet file."""
    inbox.mkdir(exist_ok=True)
    file_index = len(list(inbox.iterdir()))
    pq.write_table(arrow_table, inbox / f"{file_index}.parquet")
    os.utime(inbox / f"{file_index}.parquet", (time.time() + file_index,) * 2)


def read_in_arrival_order(data_dir, table_name, *sort_columns):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(
        [(column, "ascending") for column in sort_columns]
    )


def reference_position_size(forecast, vol):
    kelly = (0.25 * forecast / vol**2).where(vol != 0, 1)
    target = (np.where(forecast > 0, 0.16, 0.08) / vol).where(vol != 0, 1)
    threshold = np.where(forecast < 0, 0.5, 1) + 20 * forecast
    size = 0.3 * kelly.clip(0, 2) + 0.3 * target.clip(0, 2) + 0.4 * threshold.clip(0, 2)
    return size.where(forecast.notna() & vol.notna(), 1.0)


def test_live_allocations_match_pandas_reference(spark, messy_dir, tmp_path, any_size):
    arrivals = read_in_arrival_order(
        messy_dir, "market_bars", "received_at", "bar_time"
    )
    inbox = tmp_path / "inbox"
    for row_ranges in ([(0, 7), (7, 2000)], [(1990, None)], []):
        for start, stop in row_ranges:
            write_to_inbox(inbox, arrivals[start:stop])
        result = market.live_allocations(
            spark, str(inbox), str(tmp_path / "out"), batch_bytes=1
        )

    expected = []
    bars = (
        read_pandas(messy_dir, "market_bars")
        .query("close_price > 0")
        .sort_values(["received_at", "bar_time"])
    )
    for _, symbol_bars in bars.groupby("symbol"):
        symbol_bars = symbol_bars[
            ~(symbol_bars.bar_time <= symbol_bars.bar_time.cummax().shift())
        ]
        price = symbol_bars.close_price
        macd = (
            price.ewm(span=12, adjust=False).mean()
            - price.ewm(span=26, adjust=False).mean()
        )
        vol = (
            price.pct_change()
            .rolling(20)
            .apply(lambda returns: returns.std(ddof=1), raw=True)
        )
        expected.append(
            symbol_bars[["symbol", "bar_time"]].assign(
                macd=macd,
                dist_from_high=100 * (price / price.rolling(252).max() - 1),
                vol=vol,
                allocation=reference_position_size(symbol_bars.vendor_forecast, vol),
            )
        )
    actual = collect_pandas(result).sort_values(
        ["symbol", "bar_time"], ignore_index=True
    )
    pd.testing.assert_frame_equal(
        actual, pd.concat(expected, ignore_index=True), rtol=1e-9
    )
    assert (
        result.where(F.isnan("vol")).count() == 0
        and (actual.allocation[actual.vol.isna()] == 1).all()
    )


def test_filter_accepted_bars_distributes_hot_key_across_partitions(spark, as_if_huge):
    ticks = spark.range(2000).selectExpr(
        "'hot' AS key", "id AS time", "id AS arrival", "1.0D + id AS price"
    )
    ema_df = (
        filter_accepted_bars(ticks, BarColumns(*ticks.columns))
        .ema("price", {"average": 12})
        .rows
    )
    partition_sizes = [
        size
        for _, size in ema_df.where("average > 0")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000


def run_tick_stream(
    spark,
    base_dir,
    schema="key string, time long, arrival long, price double",
    fail=False,
):
    """Run a streaming query that outputs the previous price, EMA and partition ID for each accepted tick."""

    def select_output(df):
        partition_id = (
            F.raise_error("the sink breaks down").cast("int")
            if fail
            else F.spark_partition_id()
        )
        return df.select(
            "key", "time", "previous", "average", partition_id.alias("task")
        )

    ticks = read_file_stream(spark, str(base_dir / "inbox"), schema)
    outputs = OutputStore(spark, str(base_dir))
    lag_feature = WindowFeatures(
        lambda w: {"previous": F.lag("price").over(w)}, before=3
    )
    run_available_now(
        build_bar_decision_sink(
            ticks,
            outputs,
            "decided",
            BarColumns(*ticks.columns),
            [lag_feature],
            select_output,
            {"average": 3},
        )
    )
    return spark.read.parquet(outputs.path("decided")).drop("batch_no")


def read_state_store(spark, base_dir, state_var, **options):
    return (
        spark.read.format("statestore")
        .options(stateVarName=state_var, **options)
        .load(f"{base_dir}/progress/decided")
    )


def test_batch_updates_only_affected_state_keys_and_recovers_from_sink_failure(
    spark, table, tmp_path
):
    schema = "key string, time timestamp_ntz, arrival timestamp, price double"
    # The first two are outside the pandas nanosecond timestamp range, and the last falls in a DST gap.
    times = [
        datetime(1000, 1, 1),
        datetime(1500, 1, 1),
        datetime(2018, 11, 3),
        datetime(2018, 11, 4, 0, 30, 0, 7),
    ]
    history = [
        (key, time, datetime(2020, 1, 1), 8.0) for key in "abc" for time in times
    ]
    write_to_inbox(tmp_path / "inbox", table(schema, history).toArrow())
    run_tick_stream(spark, tmp_path, schema)
    new_ticks = [
        ("a", datetime(9999, 1, 1), datetime(2021, 1, 1), 4.0),
        ("b", times[2], datetime(2021, 1, 1), 1.0),
    ]
    write_to_inbox(tmp_path / "inbox", table(schema, new_ticks).toArrow())
    with pytest.raises(Exception, match="the sink breaks down"):
        run_tick_stream(spark, tmp_path, schema, fail=True)

    expected = [
        (key, time, 8.0 if time > times[0] else None, 8.0)
        for key, time, _, _ in history
    ]
    result = run_tick_stream(spark, tmp_path, schema).drop("task")
    assert_same_rows(result, [*expected, ("a", datetime(9999, 1, 1), 8.0, 6.0)])
    changes_df = read_state_store(
        spark, tmp_path, "last_bars", readChangeFeed=True, changeStartBatchId=1
    )
    assert_same_rows(changes_df.select("key.*"), [("a",)])
    state_rows = (
        read_state_store(spark, tmp_path, "last_bars").select("value.bars").collect()
    )
    assert [len(deserialise_frame(row.bars)) for row in state_rows] == [3, 3, 3]


def test_hot_key_is_sorted_externally_and_distributed_across_partitions(
    spark, as_if_huge, tmp_path
):
    rng = np.random.default_rng(0)
    arrival = rng.permutation(3000)
    ticks = pd.DataFrame(
        {
            "key": "hot",
            "time": 2 * arrival + rng.integers(5, size=3000),
            "arrival": arrival,
        }
    )
    ticks["price"] = rng.uniform(1, 2, 3000)
    write_to_inbox(tmp_path / "inbox", pa.Table.from_pandas(ticks))
    result = run_tick_stream(spark, tmp_path)

    ticks = ticks.sort_values("arrival")
    ticks = ticks[~(ticks.time <= ticks.time.cummax().shift())]
    ema = ticks.price.ewm(span=3, adjust=False).mean()
    assert_same_rows(
        result.drop("task"),
        zip(ticks.key, ticks.time, [None, *ticks.price[:-1]], ema, strict=True),
    )
    assert (
        result.groupBy("task").count().agg(F.max("count")).first()[0] < len(ticks) / 2
    )
    assert read_state_store(spark, tmp_path, "unsorted_pages").count() == 0


def test_external_sort_yields_bounded_chunks_and_clears_state():
    class FakeMapState(dict):
        updateValue, getValue = dict.__setitem__, dict.__getitem__

    pdf = pd.DataFrame(
        np.random.default_rng(1).integers(0, [50, 9], (20_000, 2)), columns=["a", "b"]
    )
    chunks = list(
        external_sort(iter_chunks(pdf, 300), ["a", "b"], 1000, state := FakeMapState())
    )
    assert pd.concat(chunks).values.tolist() == sorted(pdf.values.tolist())
    assert max(map(len, chunks)) < 1500 and not state


@pytest.mark.training
def test_live_forecasts_are_predictive_and_invariant_to_batching_and_restarts(
    spark, data_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    model_summary = market.train_live_forecaster(spark, data_dir, model_dir).first()
    arrivals = read_in_arrival_order(data_dir, "market_bars", "received_at", "bar_time")

    def run_forecasts(name, *batches):
        for batch in batches:
            write_to_inbox(tmp_path / name, batch)
            result = market.live_forecasts(
                spark, str(tmp_path / name), model_dir, str(tmp_path / f"{name} out")
            )
        return collect_pandas(result).sort_values(
            ["symbol", "bar_time"], ignore_index=True
        )

    split_index = len(arrivals) * 9 // 10
    single_batch = run_forecasts("whole", arrivals)
    pd.testing.assert_frame_equal(
        run_forecasts("parts", arrivals[:split_index], arrivals[split_index - 5 :]),
        single_batch,
        rtol=1e-12,
    )

    bars = (
        read_pandas(data_dir, "market_bars")
        .query("close_price > 0")
        .sort_values(["received_at", "bar_time"])
    )
    bars = bars[
        ~(
            bars.bar_time
            <= bars.groupby("symbol").bar_time.cummax().groupby(bars.symbol).shift()
        )
    ]
    assert (
        model_summary.history_end == bars.received_at.iloc[4 * len(bars) // 5]
        and "vendor_forecast" not in model_summary.features
    )
    bars = bars.assign(
        next_return=bars.groupby("symbol").close_price.shift(-1) / bars.close_price - 1
    )
    joined = single_batch.merge(
        bars[bars.received_at >= model_summary.history_end], how="outer", validate="1:1"
    )
    assert joined.received_at.notna().all() and np.isfinite(joined.forecast).all()
    assert np.allclose(
        joined.allocation, reference_position_size(joined.forecast, joined.vol)
    )
    assert joined.forecast.corr(joined.next_return) > 0
    assert ((joined.forecast - joined.next_return) ** 2).mean() < 1.1 * (
        joined.next_return**2
    ).mean()


def test_keyword_trends_count_late_reviews_and_drop_duplicates(spark, table, tmp_path):
    def process_reviews(*rows):
        # The reviews are synthetic test data.
        review_rows = [
            (review_id, "order", score, None, message, created_at, datetime(2024, 6, 1))
            for review_id, score, message, created_at in rows
        ]
        write_to_inbox(
            tmp_path / "inbox",
            table(schemas.ORDER_REVIEWS_SCHEMA, review_rows).toArrow(),
        )
        return reviews.live_keyword_trends(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )

    positive_review = ("a", 5, "ÓTIMO mas ruim", "2024-05-29 23:59:59")
    invalid_date_review = ("b", 1, None, "2024-02-30 00:00:00")
    assert_same_rows(
        process_reviews(positive_review, positive_review, invalid_date_review),
        [(date(2024, 5, 23), "positive", 1, 5.0)],
    )
    weekly_df = process_reviews(
        positive_review,
        invalid_date_review,
        ("c", 2, "insatisfeito", "2024-05-23 00:00:00"),
        ("d", None, None, "2001-01-04 00:00:00"),
    )
    assert_same_rows(
        weekly_df,
        [(date(2024, 5, 23), "positive", 2, 3.5), (date(2001, 1, 4), "none", 1, None)],
    )
    assert spark.read.parquet(str(tmp_path / "out/undated_reviews")).count() == 1


def test_deduplication_state_does_not_expire(spark, table, tmp_path):
    write_to_inbox(
        tmp_path / "inbox", table("id string", [("a",), ("b",), ("a",)]).toArrow()
    )
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), "id string")
    outputs = OutputStore(spark, str(tmp_path))
    run_available_now(
        append_to_table(deduplicate_stream(stream_df, ["id"]), outputs, "once")
    )
    operators_df = spark.read.format("state-metadata").load(
        outputs.path("progress/once")
    )
    assert {row.operatorName for row in operators_df.collect()} == {"dedupe"}
    state_df = spark.read.format("statestore").load(outputs.path("progress/once"))
    assert_same_rows(state_df.select("key.*"), [("a",), ("b",)])


def test_watermark_finalizes_expired_windows(spark, table, tmp_path):
    schema = "written timestamp_ntz, label string"
    rows = [
        (datetime(2024, 5, 23), "a"),
        (datetime(2024, 5, 29, 23, 59), "a"),
        (datetime(2024, 8, 1), "a"),
    ]
    write_to_inbox(tmp_path / "inbox", table(schema, rows).toArrow())
    stream_df = read_file_stream(spark, str(tmp_path / "inbox"), schema)
    trends_df = count_labels_by_window(
        stream_df, "written", "label", watermark="30 days"
    )
    outputs = OutputStore(spark, str(tmp_path / "out"))
    run_available_now(append_to_table(trends_df, outputs, "closed"))
    assert_same_rows(
        outputs.read("closed", trends_df.schema), [(date(2024, 5, 23), "a", 2)]
    )


@pytest.mark.training
def test_streaming_scores_match_batch_scores(spark, messy_dir, tmp_path):
    reviews_df = load_distinct_reviews(
        spark, messy_dir, "review_score", "review_creation_date"
    )
    model = fit_sentiment(reviews_df)
    model.save(str(tmp_path / "model"))
    arrivals = read_in_arrival_order(
        messy_dir, "order_reviews", "review_answer_timestamp"
    )
    for batch in (arrivals[:900], arrivals[800:]):
        write_to_inbox(tmp_path / "inbox", batch)
        result = collect_pandas(
            reviews.live_scores(
                spark,
                str(tmp_path / "inbox"),
                str(tmp_path / "model"),
                str(tmp_path / "out"),
            )
        )

    scored = collect_pandas(
        model.transform(reviews_df).select("review_creation_date", "p_positive")
    )
    month = pd.to_datetime(
        scored.review_creation_date, format="%Y-%m-%d %H:%M:%S", errors="coerce"
    ).dt.strftime("%Y-%m-01")
    expected = [
        (
            key,
            len(scores),
            int((scores > 0.5).sum()),
            float(np.maximum(scores, 1 - scores).mean()),
        )
        for key, scores in scored.p_positive.groupby(month.fillna("None"))
    ]
    actual = result.assign(review_month=result.review_month.map(str))[
        ["review_month", "n_reviews", "n_positive", "mean_confidence"]
    ]
    assert_same_rows(actual.itertuples(index=False), expected)
    assert result.n_agree.sum() > 0.8 * result.n_examples.sum()


def test_bars_before_start_warm_up_windows_but_are_not_emitted(spark, tmp_path):
    ticks = pd.DataFrame(
        {
            "key": "a",
            "time": range(12),
            "arrival": range(12),
            "price": np.arange(1.0, 13),
        }
    )
    lag_feature = WindowFeatures(
        lambda w: {"previous": F.lag("price", 4).over(w)}, before=4
    )
    outputs = OutputStore(spark, str(tmp_path))
    bar_columns = BarColumns(*ticks.columns)
    for batch in (ticks[:6], ticks[6:]):
        write_to_inbox(tmp_path / "inbox", pa.Table.from_pandas(batch))
        bars = read_file_stream(
            spark,
            str(tmp_path / "inbox"),
            "key string, time long, arrival long, price double",
        )
        run_available_now(
            build_bar_decision_sink(
                bars,
                outputs,
                "decided",
                bar_columns,
                [lag_feature],
                lambda df: df,
                {"mean": 3},
                F.lit(8),
            )
        )
    expected = ticks.assign(
        previous=ticks.price.shift(4), mean=ticks.price.ewm(span=3, adjust=False).mean()
    )[8:]
    columns = ["time", "previous", "mean"]
    assert_same_rows(
        spark.read.parquet(outputs.path("decided")).select(columns),
        expected[columns].itertuples(index=False),
    )
