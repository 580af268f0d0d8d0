"""Ingestion of a shop's CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.profiling import null_profile
from foldwright.operators.reshape import stack
from foldwright.runtime import parallel_map
from foldwright.sources import schemas
from foldwright.sources.folders import SOURCE_FILE_COLUMN, TableRule, load_dataset
from foldwright.sources.outputs import OutputStore

# The first matching rule applies, so "orders" comes last to avoid capturing order_reviews.csv and order_items.csv.
COMMERCE_TABLE_RULES = {
    "order_reviews": TableRule(
        r"(?i)review.*\.csv$", schemas.ORDER_REVIEWS_SCHEMA, ["review_id"]
    ),
    "lineitem": TableRule(r"(?i)item.*\.csv$", schemas.LINEITEM_SCHEMA, ["l_orderkey"]),
    "customer": TableRule(
        r"(?i)customer.*\.csv$", schemas.CUSTOMER_SCHEMA, ["c_custkey"]
    ),
    "orders": TableRule(r"(?i)order.*\.csv$", schemas.ORDERS_SCHEMA, ["o_orderkey"]),
}


def load_shop_folder(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory tree of shop CSV files into typed tables, and profile their nulls and duplicate rows.

    The tables are written under the names that the reports read. Files that match no table are listed in
    ``skipped_files``.
    """
    outputs = OutputStore(spark, out_dir)
    dataset = load_dataset(spark, csv_dir, COMMERCE_TABLE_RULES)
    outputs.csv("skipped_files", dataset.skipped)

    def write_and_profile(table_name: str) -> DataFrame:
        stored_df = outputs.table(
            f"{table_name}.parquet", dataset.tables[table_name].drop(SOURCE_FILE_COLUMN)
        )
        return null_profile(stored_df, count_repeats=True).drop("data_type")

    return stack(
        dict(
            zip(
                COMMERCE_TABLE_RULES,
                parallel_map(write_and_profile, COMMERCE_TABLE_RULES),
                strict=True,
            )
        ),
        "table_name",
    )
