"""Custom MLlib pipeline stages that are saved and loaded together with their models."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any, Literal, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foldwright.functions.columns import (
    columns_to_array,
    column,
    constant,
    named,
    quoted,
)
from foldwright.functions.features import linear_score
from foldwright.functions.numeric import clip, finite, is_finite
from foldwright.learning.encoding import SKEW_THRESHOLD
from foldwright.operators.quantiles import QUARTILES, quantiles
from foldwright.operators.reshape import array_to_long, to_long
from foldwright.runtime import run_concurrently, make_thread_safe

# Scaled numeric features and one-hot encoded categories, for linear models and neural networks.
FEATURES = "features"
# Scaled numeric features and ordinal-encoded categories, so trees need no extra bins for high-cardinality columns.
TREE_FEATURES = "tree_features"
# Identifies the training subset that a row belongs to when several are fitted at once.
SUBSET = "_subset"
# Target smoothing: each level's mean is shrunk towards the global mean with a prior worth this many rows.
PRIOR_ROWS = 10

# Clip numeric values to this magnitude, far beyond any real measurement, so that sums in a model cannot overflow.
_MAX_NUMERIC_VALUE = 1e100
# Up to this many levels, a linear scan is faster to plan and run than a hash lookup.
_MAX_LINEAR_SCAN_LEVELS = 64
# Spark interprets array functions element by element. Above this many columns, a NumPy UDF is cheaper.
_MAX_INTERPRETED_NUMERIC_COLUMNS = 16
_NUMERIC_RULES_SCHEMA = "array<struct<fill: double, low: double, high: double, log: boolean, center: double, spread: double>>"


class JsonPersistable(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage whose entire state is stored in one small JSON document."""

    document = Param(
        Params._dummy(),
        "document",
        "settings and fitted values, as JSON",
        TypeConverters.toString,
    )

    @classmethod
    def of(cls, **state: Any) -> Self:
        return cls()._set(document=json.dumps(state))

    @property
    def state(self) -> dict[str, Any]:
        return json.loads(self.getOrDefault(self.document))


class JsonTransformer(Transformer, JsonPersistable):
    """A transformer that is persisted as a JSON document."""


class SupportsSubsetFit(ABC):
    """A preprocessor that can be fitted on many subsets of a table at once, such as the training rows of each fold."""

    @abstractmethod
    def fit_subsets(self, df: DataFrame, num_subsets: int) -> Sequence[Transformer]:
        """Return one fitted stage for each value of the ``SUBSET`` column, from 0 to ``num_subsets - 1``."""

    def fit_overlapping(self, df: DataFrame, num_subsets: int) -> Sequence[Transformer]:
        """Like :meth:`fit_subsets`, where ``SUBSET`` is an array of all the subsets that a row belongs to."""
        return self.fit_subsets(df.withColumn(SUBSET, F.explode(SUBSET)), num_subsets)

    def _fit(self, dataset: DataFrame) -> Transformer:
        return self.fit_subsets(
            make_thread_safe(dataset).withColumn(SUBSET, F.lit(0)), 1
        )[0]


class PredictionFinalizer(JsonTransformer):
    """Post-processes model output: extracts label 1 from ``probabilities``, adds ``constants`` and drops ``inputs``.

    ``margins`` are mapped monotonically to between 0 and 1, with the decision boundary at 0.5.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state
        scores = {
            name: vector_to_array(column(name))[1] for name in state["probabilities"]
        }
        for name in state.get("margins", ()):
            margin = vector_to_array(column(name))[1]
            scores[name] = 0.5 + 0.5 * margin / (1 + F.abs(margin))
        constants = {
            name: F.lit(value).cast("double")
            for name, value in state["constants"].items()
        }
        return dataset.withColumns(scores | constants).drop(*state["inputs"])


class LinearModel(JsonTransformer):
    """Adds ``output``: the ``intercept`` plus the columns weighted by ``slopes``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state
        return dataset.withColumn(
            state["output"], linear_score(state["slopes"]) + state["intercept"]
        )


class ResidualCorrection(JsonTransformer):
    """Adds ``output``: the ``baseline`` plus a model's ``residual`` prediction, clipped to ``bounds``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state
        corrected = column(state["baseline"]) + F.coalesce(
            column(state["residual"]), F.lit(0.0)
        )
        return dataset.withColumn(state["output"], clip(corrected, *state["bounds"]))


class ZeroFillAssembler(JsonTransformer):
    """Assembles the ``inputs`` columns into an ``output`` vector, replacing missing and non-finite values with 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state
        values = F.array(*(finite(name, 0) for name in state["inputs"])).cast(
            "array<double>"
        )
        return dataset.withColumn(state["output"], array_to_vector(values))


class TableEncoderModel(JsonTransformer):
    """A fitted :class:`TableEncoder` that adds the ``FEATURES`` and ``TREE_FEATURES`` vectors."""

    @property
    def feature_names(self) -> list[str]:
        """The source column of each element of ``TREE_FEATURES``."""
        return [*self.state["numbers"], *self.state["levels"]]

    def only(self, output_cols: Collection[str]) -> TableEncoderModel:
        """Return a copy of this encoder that adds only the vectors named in ``output_cols``."""
        return self.of(
            **self.state
            | {
                "vectors": [
                    name for name in (FEATURES, TREE_FEATURES) if name in output_cols
                ]
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = {
            "vectors": [FEATURES, TREE_FEATURES],
            "drop_unseen": False,
        } | self.state
        numeric_values = _scale_numeric_columns(state["numbers"])
        levels = state["levels"]
        n_numeric = max(len(state["numbers"]), 1)
        index_cols, one_hot_cols = (
            [f"_{prefix}_{index}" for index in range(len(levels))]
            for prefix in ("place", "hot")
        )
        encoded = (
            add_category_indices(dataset, levels, index_cols) if levels else dataset
        )
        if TREE_FEATURES in state["vectors"]:
            values = (
                F.concat(numeric_values, _ordinal_codes(index_cols, levels))
                if levels
                else numeric_values
            )
            encoded = encoded.select(
                "*", _vector(values, n_numeric + len(levels), TREE_FEATURES)
            )
        if FEATURES in state["vectors"]:
            encoded = encoded.select(
                "*", _vector(numeric_values, n_numeric, "_numbers")
            )
            if levels:
                # The number of levels is in the index columns' metadata, so this fit reads no data.
                one_hot = OneHotEncoder(
                    inputCols=index_cols,
                    outputCols=one_hot_cols,
                    dropLast=state["drop_unseen"],
                )
                encoded = one_hot.fit(encoded).transform(encoded)
            encoded = VectorAssembler(
                inputCols=["_numbers", *one_hot_cols], outputCol=FEATURES
            ).transform(encoded)
        return encoded.drop("_numbers", *index_cols, *one_hot_cols)


@dataclass(frozen=True)
class TableEncoder(SupportsSubsetFit):
    """Learns to impute, scale and encode raw columns into feature vectors without missing values.

    Numeric columns that are constant or more than ``max_null_share`` missing are dropped. Missing values are imputed
    with the training ``median`` or the cheaper ``mean``. With ``clamp``, values are clipped to the training range.
    ``scaling`` is ``standard`` (mean and standard deviation), ``deskewed`` (the same after log-transforming skewed
    columns) or ``robust`` (median and interquartile range).

    Every level of a categorical column is kept; missing and unseen values share one extra level. Levels are ordered
    by their mean ``target``, or by frequency if there is no target. The model holds all levels in memory, so more
    than ``max_levels`` in total raises a ValueError: such a column is an id rather than a category. With
    ``drop_first``, the first level in code point order is treated as unseen, and unseen values get no indicator.
    """

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    scaling: Literal["standard", "deskewed", "robust"] = "standard"
    fill: Literal["median", "mean"] = "median"
    max_null_share: float = 1.0
    clamp: bool = False
    target: str | None = None
    max_levels: int = 1_000_000
    drop_first: bool = False

    def fit(self, train_df: DataFrame) -> TableEncoderModel:
        return self._fit(train_df)

    def fit_subsets(self, df: DataFrame, num_subsets: int) -> list[TableEncoderModel]:
        long_df = array_to_long(df, [SUBSET], columns_to_array(self.numeric, "double"))
        moments, quartiles, levels = run_concurrently(
            lambda: self._moments(long_df),
            lambda: self._quartiles(long_df),
            lambda: self._levels(df, num_subsets),
        )
        rules = [{} for _ in range(num_subsets)]
        for stats in moments:
            rules[stats[SUBSET]][self.numeric[stats.position]] = self._rule(
                stats, quartiles.get(stats[:2])
            )
        return [
            TableEncoderModel.of(
                numbers=subset_rules, levels=subset_levels, drop_unseen=self.drop_first
            )
            for subset_rules, subset_levels in zip(rules, levels, strict=True)
        ]

    def _rule(self, stats: Row, quartiles: Row | None) -> dict[str, Any]:
        use_log = self.scaling == "deskewed" and abs(stats.skew or 0.0) > SKEW_THRESHOLD
        if self.scaling == "robust":
            center = quartiles.q50
            spread = quartiles.q75 - quartiles.q25
        else:
            center, spread = (
                (stats.log_mean, stats.log_std) if use_log else (stats.mean, stats.std)
            )
        fill = quartiles.q50 if self.fill == "median" else stats.mean
        low, high = (
            (stats.low, stats.high)
            if self.clamp
            else (-_MAX_NUMERIC_VALUE, _MAX_NUMERIC_VALUE)
        )
        return dict(
            fill=fill,
            low=low,
            high=high,
            log=use_log,
            center=center,
            spread=spread or 1.0,
        )

    def _moments(self, long_df: DataFrame) -> list[Row]:
        value = finite("value")
        aggregates = {
            "null_share": F.avg(value.isNull().cast("int")),
            "low": F.min(value),
            "high": F.max(value),
            "mean": F.avg(value),
            "std": F.stddev_pop(value),
        }
        if self.scaling == "deskewed":
            log_value = _signed_log(value)
            aggregates |= {
                "skew": F.skewness(value),
                "log_mean": F.avg(log_value),
                "log_std": F.stddev_pop(log_value),
            }
        is_usable = (F.col("high") > F.col("low")) & (
            F.col("null_share") <= self.max_null_share
        )
        return sorted(
            long_df.groupBy(SUBSET, "position")
            .agg(*named(aggregates))
            .where(is_usable)
            .collect()
        )

    def _quartiles(self, long_df: DataFrame) -> dict[tuple[int, int], Row]:
        if self.fill == "mean" and self.scaling != "robust":
            return {}
        return {
            row[:2]: row
            for row in quantiles(
                long_df, "value", QUARTILES, [SUBSET, "position"]
            ).collect()
        }

    def _levels(
        self, df: DataFrame, num_subsets: int
    ) -> list[dict[str, list[str | None]]]:
        """Return each categorical column's ordered levels per subset. ``None`` represents missing and unseen values."""
        levels = [{} for _ in range(num_subsets)]
        if not self.categorical:
            return levels
        target = (
            finite(self.target) if self.target else F.lit(None).cast("double")
        ).alias("target")
        group_cols = [SUBSET, "feature", "value"]
        grouped = to_long(
            df, [SUBSET, target], self.categorical, data_type="string"
        ).groupBy(*group_cols)
        level_stats = grouped.agg(
            F.count("*"), F.count("target"), F.coalesce(F.sum("target"), F.lit(0.0))
        )
        level_rows = (
            level_stats.orderBy(*group_cols)
            .limit(num_subsets * self.max_levels + 1)
            .collect()
        )
        if any(
            size > self.max_levels
            for size in Counter(row[SUBSET] for row in level_rows).values()
        ):
            raise ValueError(
                f"the categories {list(self.categorical)} have more than {self.max_levels} levels"
            )
        for (subset, name), feature_rows in groupby(level_rows, lambda row: row[:2]):
            ordered = _sort_levels([row[2:] for row in feature_rows])
            if self.drop_first and len(ordered) > 1:
                ordered.remove(min(level for level in ordered if level is not None))
            if len(ordered) > 1:
                levels[subset][name] = ordered
        return levels


def chain_stages(*stages: Transformer) -> PipelineModel:
    """Combine fitted stages and pipeline models, in order, into one flat ``PipelineModel``."""
    return PipelineModel(
        [
            substage
            for stage in stages
            for substage in (
                stage.stages if isinstance(stage, PipelineModel) else [stage]
            )
        ]
    )


def _scale_numeric_columns(rules: Mapping[str, dict]) -> Column:
    """Impute, clip and scale the numeric columns into an array.

    MLlib rejects empty vectors, so the array holds a single constant if there are no numeric columns.
    """
    if len(rules) > _MAX_INTERPRETED_NUMERIC_COLUMNS:
        return _scale_numeric_columns_batched(rules)

    def clip_or_impute(value: Column, rule: Column) -> Column:
        return F.when(
            is_finite(value), F.least(F.greatest(value, rule["low"]), rule["high"])
        ).otherwise(rule["fill"])

    def scale(value: Column, rule: Column) -> Column:
        return (
            F.when(rule["log"], _signed_log(value)).otherwise(value) - rule["center"]
        ) / rule["spread"]

    raw = columns_to_array(rules, "double")
    column_rules = constant(list(rules.values()), _NUMERIC_RULES_SCHEMA)
    return (
        F.zip_with(F.zip_with(raw, column_rules, clip_or_impute), column_rules, scale)
        if rules
        else F.array(F.lit(0.0))
    )


def _scale_numeric_columns_batched(rules: Mapping[str, dict]) -> Column:
    """Vectorized version of :func:`_scale_numeric_columns` that processes each Arrow batch as one NumPy matrix."""
    fill, low, high, center, spread = (
        np.array([rule[key] for rule in rules.values()], float)
        for key in ("fill", "low", "high", "center", "spread")
    )
    log_indices = np.flatnonzero([rule["log"] for rule in rules.values()])

    @F.arrow_udf("array<double>")
    def scale_batch(raw: pa.Array) -> pa.Array:
        values = (
            raw.flatten().to_numpy(zero_copy_only=False).reshape(len(raw), len(fill))
        )
        values = np.where(np.isfinite(values), values.clip(low, high), fill)
        with np.errstate(over="ignore", invalid="ignore"):
            values[:, log_indices] = np.sign(values[:, log_indices]) * np.log1p(
                np.abs(values[:, log_indices])
            )
            values = (values - center) / spread
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, len(fill)), values.ravel()
        )

    return scale_batch(columns_to_array(rules, "double"))


def _vector(values: Column, size: int, name: str) -> Column:
    return array_to_vector(values).alias(
        name, metadata={"ml_attr": {"num_attrs": size}}
    )


def _sort_levels(
    level_stats: list[tuple[str | None, int, int, float]],
) -> list[str | None]:
    """Sort levels by smoothed target mean, then frequency, given (level, row count, target count, target sum) rows."""
    n_targets = sum(stats[2] for stats in level_stats)
    global_mean = sum(stats[3] for stats in level_stats) / max(n_targets, 1)
    sort_keys = {None: (global_mean, 0)} | {
        name: ((total + PRIOR_ROWS * global_mean) / (count + PRIOR_ROWS), size)
        for name, size, count, total in level_stats
    }
    # Floating-point sums depend on row order, so round the means to keep that noise from breaking ties.
    return sorted(
        sort_keys,
        key=lambda name: (float(f"{sort_keys[name][0]:.10g}"), sort_keys[name][1]),
    )


def add_category_indices(
    df: DataFrame, levels: Mapping[str, list[str | None]], output_cols: Sequence[str]
) -> DataFrame:
    """Add a level index, with nominal metadata, per categorical column. Null and unseen values get the last index."""
    index_cols, indexed = [], df
    for (name, column_levels), output_col in zip(
        levels.items(), output_cols, strict=True
    ):
        known_levels = [level for level in column_levels if level is not None]
        string_value = column(name).cast("string")
        if len(known_levels) <= _MAX_LINEAR_SCAN_LEVELS:
            position = F.coalesce(
                F.array_position(constant(known_levels, "array<string>"), string_value),
                F.lit(0),
            )
            index = F.pmod(position - 1, F.lit(len(column_levels)))
        else:
            indexer = StringIndexerModel.from_labels(
                known_levels, f"{output_col}_text", output_col, "keep"
            )
            index = F.col(output_col)
            indexed = indexer.transform(
                indexed.withColumn(f"{output_col}_text", string_value)
            )
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(column_levels)}}
        index_cols.append(index.cast("double").alias(output_col, metadata=metadata))
    return indexed.select(
        *(["*"] if indexed is df else map(quoted, df.columns)), *index_cols
    )


def _ordinal_codes(
    index_cols: Sequence[str], levels: Mapping[str, list[str | None]]
) -> Column:
    """Return the level indices as an array, remapping the last (null or unseen) index to null's sort position."""
    remaps = constant(
        [
            [len(column_levels) - 1, column_levels.index(None) - 0.5]
            for column_levels in levels.values()
        ],
        "array<array<double>>",
    )
    return F.zip_with(
        columns_to_array(index_cols, "double"),
        remaps,
        lambda index, remap: F.when(index < remap[0], index).otherwise(remap[1]),
    )


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))
