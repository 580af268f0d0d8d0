"""Compute indicators and decisions on a stream of price bars.

Each series keeps its recent bars and moving averages in keyed state, so a micro-batch only touches the series it
contains. The stateful step does only the sequential work: filtering bars and updating the averages. It emits bars in
blocks, each prefixed with its lookback rows, so window features and model scoring for a hot key run in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from foldwright.functions.columns import column, columns
from foldwright.functions.numeric import all_not_null, positive
from foldwright.operators.sequences import (
    WindowFeatures,
    Sequences,
    exponential_moving_average,
    build_sequences,
)
from foldwright.runtime import repartition_by_key
from foldwright.sources.outputs import OutputStore
from foldwright.streaming.files import append_batches
from foldwright.streaming.sorting import (
    iter_chunks,
    external_sort,
    packed,
    deserialise_frame,
)

# Per-series limits: the number of bars sorted in memory, and the number of new bars in each downstream block.
SORTED_BARS, BLOCK_BARS = 262_144, 32_768


class BarColumns(NamedTuple):
    """Column names for a bar's series key, event time, arrival time and price."""

    key: str
    time: str
    arrival: str
    price: str


def filter_accepted_bars(raw_bars: DataFrame, names: BarColumns) -> Sequences:
    """Return, in event-time order, the bars with a valid price that are newer than all previously accepted bars.

    Duplicates, late bars and corrections to accepted bars are dropped, because their decision has already been made.
    """
    bar_keys = [names.key, names.time]
    value_cols = [
        names.arrival,
        *(name for name in raw_bars.columns if name not in (*bar_keys, names.arrival)),
    ]

    def keep_first_arrival(df: DataFrame) -> DataFrame:
        earliest_df = df.groupBy(*columns(bar_keys)).agg(
            F.min(F.struct(*columns(value_cols))).alias("_first")
        )
        return earliest_df.select(*columns(bar_keys), "_first.*")

    valid_df = raw_bars.where(positive(names.price).isNotNull())
    arrivals = build_sequences(
        valid_df, [names.key], [names.arrival, names.time], keep_first_arrival
    )
    with_max_time = arrivals.running("max", {"_newest": names.time})
    return with_max_time.where(column(names.time) == F.col("_newest")).without(
        "_newest"
    )


def build_bar_decision_sink(
    bars: DataFrame,
    outputs: OutputStore,
    name: str,
    names: BarColumns,
    features: Sequence[WindowFeatures],
    decision_fn: Callable[[DataFrame], DataFrame],
    ema_spans: Mapping[str, int] | None = None,
    since: Column | None = None,
) -> DataStreamWriter:
    """Build an exactly-once sink that applies ``decision_fn`` to accepted bars (see :func:`filter_accepted_bars`).

    ``decision_fn`` receives the bars with their ``features``, which must be backward-looking, and with exponential
    moving averages of the price; ``ema_spans`` maps their column names to spans. State per series is limited to the
    longest feature lookback. Time columns must be timestamps or integers, and bars with the same key, event time and
    arrival time must be identical. The stream's session requires ``runtime.ROCKSDB_STATE_CONFIG``. Bars that arrived
    before the constant ``since`` get no features or decision; they only warm up the windows and averages of later bars.
    """
    lookback = max([1, *(feature.before for feature in features)])
    time_types = {
        name: bars.schema[name].dataType for name in (names.arrival, names.time)
    }
    valid_df = bars.where(all_not_null([positive(names.price), *time_types]))
    valid_df = valid_df.withColumns(
        {name: _encode_time(name, kind) for name, kind in time_types.items()}
    )
    placeholder_cols = {
        **dict.fromkeys(ema_spans or {}, F.lit(0.0)),
        "_is_new": F.lit(True),
        "_block": F.lit(0),
    }
    start = None
    if since is not None:
        since_df = bars.sparkSession.range(1, numPartitions=1).select(
            since.cast(time_types[names.arrival]).alias("since")
        )
        (start,) = since_df.select(
            _encode_time("since", time_types[names.arrival])
        ).first()
    processor = _BarHistoryProcessor(
        valid_df.columns, names, lookback, ema_spans or {}, start
    )
    blocks_df = valid_df.groupBy(column(names.key)).transformWithStateInPandas(
        processor, valid_df.withColumns(placeholder_cols).schema, "append", "none"
    )

    def compute_decisions(batch_df: DataFrame) -> DataFrame:
        block_keys = (names.key, "_block")
        decoded_df = batch_df.withColumns(
            {name: _decode_time(name, kind) for name, kind in time_types.items()}
        )
        features_df = (
            Sequences(
                repartition_by_key(decoded_df, block_keys), block_keys, (names.time,)
            )
            .derive(*features)
            .rows
        )
        return decision_fn(features_df.where("_is_new").drop("_is_new", "_block"))

    return append_batches(blocks_df, outputs, name, compute_decisions)


class _BarHistoryProcessor(StatefulProcessor):
    """Emits a series' accepted bars in numbered blocks, each prefixed with lookback rows where ``_is_new`` is false."""

    def __init__(
        self,
        fields: Sequence[str],
        names: BarColumns,
        lookback: int,
        ema_spans: Mapping[str, int],
        start: int | None = None,
    ):
        self.fields = fields
        self.names = names
        self.history = lookback
        self.averages = ema_spans
        self.start = start
        self.sorted_bars = SORTED_BARS
        self.block_bars = BLOCK_BARS

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last_bars = handle.getValueState("last_bars", "bars binary")
        self.pages = handle.getMapState("unsorted_pages", "page long", "bars binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        state = self.last_bars.get()
        recent_bars = stored_bars = deserialise_frame(state[0]) if state else None
        # Restore the column names, since Spark renames any that are not valid Python identifiers.
        rows, n_blocks = (chunk.set_axis(self.fields, axis=1) for chunk in rows), 0
        for incoming_bars in external_sort(
            rows, [self.names.arrival, self.names.time], self.sorted_bars, self.pages
        ):
            bars = self._accepted(incoming_bars, recent_bars)
            if self.start is not None and (
                n_warmup := bars[self.names.arrival].searchsorted(self.start)
            ):
                recent_bars = pd.concat(
                    [recent_bars, bars[:n_warmup]], ignore_index=True
                )[-self.history :]
                bars = bars[n_warmup:]
            for new_bars in iter_chunks(bars, self.block_bars):
                block = pd.concat([recent_bars, new_bars], ignore_index=True)
                yield block.assign(
                    _is_new=block.index >= len(block) - len(new_bars), _block=n_blocks
                )
                recent_bars = block[-self.history :]
                n_blocks = n_blocks + 1
        if recent_bars is not stored_bars:
            self.last_bars.update((packed(recent_bars),))

    def _accepted(
        self, incoming_bars: pd.DataFrame, recent_bars: pd.DataFrame | None
    ) -> pd.DataFrame:
        event_times = incoming_bars[self.names.time].to_numpy()
        latest_time = (
            np.iinfo(np.int64).min
            if recent_bars is None
            else recent_bars[self.names.time].iloc[-1]
        )
        bars = incoming_bars[
            event_times
            > np.maximum.accumulate(np.append(latest_time, event_times))[:-1]
        ]
        if bars.empty:
            return bars
        prices = bars[self.names.price].to_numpy()
        for name, span in self.averages.items():
            previous_ema = None if recent_bars is None else recent_bars[name].iloc[-1]
            bars = bars.assign(
                **{
                    name: exponential_moving_average(
                        prices, 2 / (span + 1), previous_ema
                    )
                }
            )
        return bars


def _encode_time(name: str, kind: DataType) -> Column:
    """Encode a time column as bigint. Timestamps become epoch microseconds, as pandas only covers a few centuries."""
    if isinstance(kind, TimestampNTZType):
        return ((column(name) - _epoch()).cast("decimal(24, 6)") * 1_000_000).cast(
            "bigint"
        )
    return (
        F.unix_micros(column(name))
        if isinstance(kind, TimestampType)
        else column(name).cast("bigint")
    )


def _decode_time(name: str, kind: DataType) -> Column:
    if isinstance(kind, TimestampNTZType):
        return F.timestamp_add("MICROSECOND", column(name), _epoch())
    return (
        F.timestamp_micros(column(name))
        if isinstance(kind, TimestampType)
        else column(name).cast(kind)
    )


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
