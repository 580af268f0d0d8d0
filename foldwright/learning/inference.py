"""Batch inference on DataFrames with non-MLlib models, using Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column
from foldwright.runtime import create_literal_df
from foldwright.sources.tables import write_table

# Takes a batch of inputs and returns one prediction per input.
BatchModel = Callable[[pd.Series], Sequence]


def batch_score(
    input_col: ColumnRef, load_model: Callable[[], BatchModel], data_type: str
) -> Column:
    """Apply a model to a column. The model is loaded once per task and reused across batches."""

    @F.pandas_udf(data_type)
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for batch in batches:
            yield pd.Series(list(model(batch)))

    return score_batches(column(input_col))


@dataclass(frozen=True)
class LinearHead:
    """A linear model that maps a feature vector to several named outputs, such as the last layer of an image network.

    Missing and non-finite elements are treated as 0.
    """

    outputs: Sequence[str]
    intercepts: np.ndarray
    weights: np.ndarray

    _SCHEMA = "position int, output string, intercept double, weights array<double>"

    def __call__(self, vectors: pd.Series) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.weights.shape[1]))
        for row, vector in zip(matrix, vectors, strict=True):
            if vector is not None:
                row[: len(vector)] = vector
        return (
            np.einsum(
                "rw,ow->ro", np.where(np.isfinite(matrix), matrix, 0.0), self.weights
            )
            + self.intercepts
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = zip(
            range(len(self.outputs)),
            self.outputs,
            self.intercepts.tolist(),
            self.weights.tolist(),
            strict=True,
        )
        write_table(create_literal_df(spark, rows, self._SCHEMA), path, "json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearHead:
        _, outputs, intercepts, weights = zip(
            *sorted(spark.read.json(path, cls._SCHEMA).collect()), strict=True
        )
        return cls(outputs, np.array(intercepts), np.array(weights))
