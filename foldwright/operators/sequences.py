"""Skew-tolerant window operations: lags, rolling windows, running totals and exponential moving averages.

A plain window sends all rows of a key to one task, so :func:`build_sequences` first measures the largest group.
If it is small enough, plain windows are used. Otherwise the table is sorted, numbered and split into fixed-size
blocks, and each block receives the context it needs from other blocks: a few overlapping rows for windows, or
one carry-over value for running totals. Both strategies give the same results.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns, named
from foldwright.functions.numeric import integer_divide
from foldwright.operators.joins import DimensionTable, with_group_aggregates
from foldwright.operators.ordering import max_group_size, sort_and_number
from foldwright.runtime import checkpoint, repartition_by_key

BLOCK_ROWS = 32_768
# Caps the block count to bound the size of the carry-over table. Blocks grow beyond BLOCK_ROWS if needed.
MAX_BLOCKS = 262_144

_POSITION_COL = "_position"
_BLOCK_COL = "_block"

WindowStep = Callable[[WindowSpec], Mapping[str, Column]]

# Maps each kind to its aggregate function and a function that combines an earlier partial result with a later one.
_CUMULATIVE_AGGREGATES = {
    "sum": (F.sum, operator.add),
    "product": (F.product, operator.mul),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
    "last": (
        lambda value: F.last(value, ignorenulls=True),
        lambda earlier, later: later,
    ),
}


class WindowFeatures:
    """Window column definitions with their total lookback (``before``) and lookahead (``after``) in rows.

    Each step maps the ordered window to new columns and may reference columns from earlier steps. Columns whose
    names start with an underscore are temporary and are dropped from the result.
    """

    def __init__(self, *steps: WindowStep, before: int = 0, after: int = 0):
        self.steps = steps
        self.before = before
        self.after = after

    @classmethod
    def together(cls, *features: WindowFeatures) -> WindowFeatures:
        """Combine independent features, merging their steps stage by stage."""

        def merge_steps(steps: Sequence[WindowStep | None]) -> WindowStep:
            return lambda window: {
                name: value
                for step in steps
                if step
                for name, value in step(window).items()
            }

        stages = map(merge_steps, zip_longest(*(feature.steps for feature in features)))
        return cls(
            *stages,
            before=max(feature.before for feature in features),
            after=max(feature.after for feature in features),
        )

    def then(self, expressions: Mapping[str, Column]) -> WindowFeatures:
        """Append a step that computes row-level columns from these features."""
        return WindowFeatures(
            *self.steps, lambda _: expressions, before=self.before, after=self.after
        )


def build_sequences(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnRef],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Sequences:
    """Group ``df`` into one ordered sequence per key. ``order`` must have no ties within a key.

    ``prepare`` may drop or merge rows within a key, for example to deduplicate them. Passing it here instead of
    applying it first lets it reuse the shuffle, and lets group sizes be measured on the raw scan.
    """
    keys, order = tuple(keys), tuple(order)
    if keys and max_group_size(df, keys) <= BLOCK_ROWS:
        return Sequences(prepare(repartition_by_key(df, keys)), keys, order)
    numbered = sort_and_number(prepare(df), [*keys, *order], _POSITION_COL)
    block_rows = max(BLOCK_ROWS, math.ceil(numbered.count() / MAX_BLOCKS))
    return Sequences(
        numbered.withColumn(_BLOCK_COL, integer_divide(_POSITION_COL, block_rows)),
        keys,
        order,
        block_rows,
    )


def group_transform(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add group-level aggregates to every row, using a window if all groups are small and a join otherwise."""
    if keys and max_group_size(df, keys) <= BLOCK_ROWS:
        return (
            Sequences(prepare(repartition_by_key(df, keys)), tuple(keys), ())
            .totals(aggregates)
            .rows
        )
    return with_group_aggregates(prepare(df), keys, aggregates)


@dataclass(frozen=True)
class Sequences:
    """Ordered groups of rows. Transformations return a new instance; :attr:`rows` returns the DataFrame."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[ColumnRef, ...]
    block_rows: int | None = None

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_POSITION_COL, _BLOCK_COL)

    def with_columns(self, expressions: Mapping[str, Column]) -> Sequences:
        """Add or replace row-level columns."""
        return replace(self, frame=self.frame.withColumns(dict(expressions)))

    def without(self, *names: str) -> Sequences:
        """Drop columns."""
        return replace(self, frame=self.frame.drop(*names))

    def where(self, condition: Column) -> Sequences:
        """Filter rows. Blocks are rebuilt because they require consecutive positions."""
        filtered = replace(self, frame=self.frame.where(condition))
        return (
            build_sequences(checkpoint(filtered.rows), self.keys, self.order)
            if self.block_rows
            else filtered
        )

    def derive(self, *features: WindowFeatures) -> Sequences:
        """Add window columns using a single shuffle and sort."""
        frame, window = self.frame, self._window
        if self.block_rows:
            before = max(feature.before for feature in features)
            after = max(feature.after for feature in features)
            first_block = integer_divide(
                F.greatest(F.col(_POSITION_COL) - after, F.lit(0)), self.block_rows
            )
            last_block = integer_divide(F.col(_POSITION_COL) + before, self.block_rows)
            frame = repartition_by_key(
                frame.withColumn(
                    _BLOCK_COL, F.explode(F.sequence(first_block, last_block))
                ),
                self._group,
            )
        feature_steps = [
            [step(window) for step in feature.steps] for feature in features
        ]
        for stage in zip_longest(*feature_steps, fillvalue={}):
            frame = frame.withColumns(
                {name: value for exprs in stage for name, value in exprs.items()}
            )
        if self.block_rows:
            frame = frame.where(
                F.col(_BLOCK_COL) == integer_divide(_POSITION_COL, self.block_rows)
            )
        new_cols = [
            name
            for steps in feature_steps
            for exprs in steps
            for name in exprs
            if not name.startswith("_")
        ]
        return replace(
            self,
            frame=frame.select(
                *columns(dict.fromkeys([*self.frame.columns, *new_cols]))
            ),
        )

    def running(self, kind: str, values: Mapping[str, ColumnRef]) -> Sequences:
        """Add a cumulative ``sum``, ``product``, ``max``, ``min`` or ``last``, ignoring nulls."""
        aggregate, combine = _CUMULATIVE_AGGREGATES[kind]
        values = {name: column(value) for name, value in values.items()}
        local_exprs = {
            name: aggregate(value).over(_cumulative_window(self._window))
            for name, value in values.items()
        }
        if not self.block_rows:
            return self.with_columns(local_exprs)

        def aggregate_block(value: Column) -> Column:
            return (
                F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION_COL)))
                if kind == "last"
                else aggregate(value)
            )

        carry_cols = {name: f"_carried_{index}" for index, name in enumerate(values)}
        carry_window = _cumulative_window(
            Window.partitionBy("_owner").orderBy("_next_block")
        )
        block_ends = self._block_ends(
            {carry_cols[name]: aggregate_block(value) for name, value in values.items()}
        )
        carries = block_ends.withColumns(
            {
                name: aggregate(F.col(name)).over(carry_window)
                for name in carry_cols.values()
            }
        )
        combined_exprs = {
            name: F.coalesce(
                combine(F.col(carry_col), column(name)), column(name), F.col(carry_col)
            )
            for name, carry_col in carry_cols.items()
        }
        frame = self._with_carries(self.frame.withColumns(local_exprs), carries)
        return replace(
            self, frame=frame.withColumns(combined_exprs).drop(*carry_cols.values())
        )

    def numbered(self, name: str, size: str | None = None) -> Sequences:
        """Add a one-based row number within each sequence and, optionally, the sequence length as ``size``."""
        size_agg = {size: F.count("*")} if size else {}
        if not self.block_rows:
            return self.totals(size_agg).with_columns(
                {name: F.row_number().over(self._window).cast("bigint")}
            )
        row_number = F.col(_POSITION_COL) - column(name) + 1
        return self.totals({**size_agg, name: F.min(_POSITION_COL)}).with_columns(
            {name: row_number}
        )

    def totals(self, aggregates: Mapping[str, Column]) -> Sequences:
        """Add sequence-level aggregates to every row."""
        if self.block_rows:
            return replace(
                self, frame=with_group_aggregates(self.frame, self.keys, aggregates)
            )
        window = Window.partitionBy(*columns(self.keys))
        return self.with_columns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def ema(self, value: str, spans: Mapping[str, float]) -> Sequences:
        """Add exponential moving averages of a non-null column over the full history of each sequence.

        Each average is seeded with the first value and uses the smoothing factor ``2 / (span + 1)``.
        """
        weights = {name: 2 / (span + 1) for name, span in spans.items()}
        if self.block_rows:
            frame = self._with_carries(self.frame, self._ema_carries(value, weights))
        else:
            frame = self.frame.withColumns(
                {name: F.lit(None).cast("double") for name in weights}
            )

        def compute_ema(group: pa.Table) -> pa.Table:
            group = group.sort_by("_step").drop_columns("_step")
            for name, weight in weights.items():
                averages = exponential_moving_average(
                    group[value].to_numpy(), weight, group[name][0].as_py()
                )
                group = group.set_column(
                    group.column_names.index(name), name, pa.array(averages)
                )
            return group

        indexed = frame.withColumn("_step", F.row_number().over(self._window))
        return replace(
            self,
            frame=indexed.groupBy(*columns(self._group)).applyInArrow(
                compute_ema, frame.schema
            ),
        )

    def settled(self) -> Sequences:
        """Checkpoint the data if it is split into blocks, where later steps would otherwise recompute it."""
        return replace(self, frame=checkpoint(self.frame)) if self.block_rows else self

    @property
    def _group(self) -> tuple[str, ...]:
        return (*self.keys, _BLOCK_COL) if self.block_rows else self.keys

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*columns(self._group)).orderBy(
            *columns([_POSITION_COL] if self.block_rows else self.order)
        )

    @property
    def _owner(self) -> Column:
        return F.struct(F.lit(0).alias("_any"), *columns(self.keys))

    def _block_ends(self, aggregates: Mapping[str, Column]) -> DataFrame:
        """Aggregate the last sequence in each full block, the only one that can continue into the next block."""
        segments = self.frame.groupBy(*columns(self._group)).agg(
            F.max(_POSITION_COL).alias("_end"), *named(aggregates)
        )
        last_segments = segments.where((F.col("_end") + 1) % self.block_rows == 0)
        next_block = (F.col(_BLOCK_COL) + 1).alias("_next_block")
        return last_segments.select(
            self._owner.alias("_owner"), next_block, *columns(aggregates)
        )

    def _with_carries(self, frame: DataFrame, carries: DataFrame) -> DataFrame:
        """Join carry-over values from the previous block. Blocks have a fixed size, so the join is not skewed."""
        carry_lookup = DimensionTable(carries, ["_owner", "_next_block"])
        carries = (
            F.broadcast(carry_lookup.table)
            if carry_lookup.is_small
            else carry_lookup.table
        )
        join_condition = (F.col(_BLOCK_COL) == F.col("_next_block")) & (
            self._owner == F.col("_owner")
        )
        return frame.join(carries, join_condition, "left").drop("_owner", "_next_block")

    def _ema_carries(self, value: str, weights: Mapping[str, float]) -> DataFrame:
        """Compute the EMAs at the end of each block as its decayed sum plus the decayed EMA of the previous block."""
        rows_to_end = self.block_rows - 1 - F.col(_POSITION_COL) % self.block_rows
        decayed_sums = {
            name: F.sum(weight * F.pow(F.lit(1 - weight), rows_to_end) * column(value))
            for name, weight in weights.items()
        }
        block_ends = self._block_ends(
            {
                "_rows": F.count("*"),
                "_first": F.min_by(column(value), _POSITION_COL),
                **decayed_sums,
            }
        )

        def propagate_ema(blocks: pa.Table) -> pa.Table:
            blocks = blocks.sort_by("_next_block")
            for name, weight in weights.items():
                state, states = blocks["_first"][0].as_py(), []
                for row_count, decayed_sum in zip(
                    blocks["_rows"].to_pylist(), blocks[name].to_pylist(), strict=True
                ):
                    state = state * (1 - weight) ** row_count + decayed_sum
                    states.append(state)
                blocks = blocks.set_column(
                    blocks.column_names.index(name), name, pa.array(states)
                )
            return blocks

        return (
            block_ends.groupBy("_owner")
            .applyInArrow(propagate_ema, block_ends.schema)
            .drop("_rows", "_first")
        )


def exponential_moving_average(
    values: np.ndarray, weight: float, previous: float | None = None
) -> np.ndarray:
    """Compute an exponential moving average, seeded with ``previous`` if given and the first value otherwise."""
    seed = values[0] if previous is None else previous
    return (
        pd.Series(np.concatenate([[seed], values]))
        .ewm(alpha=weight, adjust=False)
        .mean()
        .to_numpy()[1:]
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
