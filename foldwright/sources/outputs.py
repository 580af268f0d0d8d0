"""Storage for a job's output tables, reports and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwright.functions.columns import ColumnRef
from foldwright.operators.reshape import upsert
from foldwright.runtime import create_literal_df, new_scratch_path
from foldwright.sources.files import exists, escape_glob
from foldwright.sources.tables import write_table


class OutputStore:
    """A job's output directory. Each output has a fixed name, and a rerun overwrites only the outputs it writes.

    If ``out_dir`` is omitted, outputs go to a new directory in the cluster's shared scratch space.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "outputs")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        write_table(df, self.path(name), mode="overwrite")
        return self.read(name, df.schema)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table from this or an earlier run, or return an empty DataFrame if it does not exist."""
        if not exists(self.spark, escape_glob(self.path(name))):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(escape_glob(self.path(name)))

    def upsert(
        self, name: str, updates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert rows into a stored table with the same schema, and return the merged rows with ``change_kind``.

        The new version is fully staged as ``<name>_merge`` before it overwrites the table, so one of the two is always
        complete. If a crash leaves the table incomplete, the next run first restores it from the staging copy.
        """
        staging_name = f"{name}_merge"
        if self._is_complete(staging_name) and not self._is_complete(name):
            self.table(name, self.read(staging_name, updates_df.schema))
        merged_df = self.table(
            staging_name, upsert(self.read(name, updates_df.schema), updates_df, keys)
        )
        self.table(name, merged_df.drop("change_kind"))
        return merged_df

    def csv(self, name: str, df: DataFrame, order_by: Sequence[ColumnRef] = ()) -> None:
        """Write a directory of CSV files with headers."""
        write_table(df, self.path(name), "csv", order_by, mode="overwrite")

    def json(self, name: str, df: DataFrame) -> None:
        """Write a directory of JSON Lines files."""
        write_table(df, self.path(name), "json", mode="overwrite")

    def model(self, name: str, model: Pipeline | PipelineModel) -> str:
        """Save a fitted or unfitted pipeline, including its feature stages, and return the path to pass to ``load``."""
        model.write().overwrite().save(self.path(name))
        return self.path(name)

    def _is_complete(self, name: str) -> bool:
        return exists(self.spark, escape_glob(self.path(f"{name}/_SUCCESS")))
