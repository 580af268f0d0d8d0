"""Reports on a shop's orders. Missing and non-finite amounts count as 0."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.bins import cut
from foldwright.functions.dates import month_start
from foldwright.functions.numeric import finite
from foldwright.operators.cleaning import fill_constant
from foldwright.operators.joins import (
    enrich,
    check_referential_integrity,
    with_child_aggregates,
)
from foldwright.operators.ordering import rank_report, top_k
from foldwright.operators.reshape import complete, stack
from foldwright.operators.summaries import (
    summarize_activity,
    group_mode,
    group_summary,
    compute_kpis,
    period_counts,
)
from foldwright.sources.outputs import OutputStore
from foldwright.sources.tables import load

VALUE_BAND_EDGES = (0, 50_000, 100_000, 200_000, 500_000, 1_000_000, math.inf)
VALUE_BAND_LABELS = ("0-50", "50-100", "100-200", "200-500", "500-1000", "1000+")
NUM_TOP_SEGMENTS = 20


def build_order_facts(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``freight_value`` and ``item_value`` (price plus freight) to each order.

    All three are null for orders without line items.
    """
    price = finite("l_extendedprice", 0)
    freight = price * finite("l_tax", 0)
    aggregates = {
        "n_lines": F.count("*"),
        "freight_value": F.sum(freight),
        "item_value": F.sum(price + freight),
    }
    return with_child_aggregates(
        orders, "o_orderkey", (line_items, "l_orderkey", aggregates)
    )


def load_customer_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``nation_name`` and ``segment`` of each customer with a known nation, keyed by ``o_custkey``."""
    customers = load(spark, data_dir, "customer")
    nations = load(spark, data_dir, "nation")
    return customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey")).select(
        F.col("c_custkey").alias("o_custkey"),
        F.col("n_name").alias("nation_name"),
        F.col("c_mktsegment").alias("segment"),
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate orders, customers, paid value and item value by month and nation, counting each order exactly once.

    Orders are pre-aggregated by customer and month before the customer join. This shrinks the join, prevents skew
    from a high-volume customer, and replaces the distinct count with a plain count.
    """
    facts = build_order_facts(
        load(spark, data_dir, "orders"), load(spark, data_dir, "lineitem")
    )
    per_customer = facts.groupBy(
        "o_custkey", month_start("o_orderdate").alias("order_month")
    ).agg(
        F.count("*").alias("n_orders"),
        F.sum(finite("o_totalprice", 0)).alias("paid_value"),
        F.sum(F.coalesce("item_value", F.lit(0.0))).alias("item_value"),
    )
    report = group_summary(
        enrich(per_customer, load_customer_markets(spark, data_dir), ["o_custkey"]),
        ["order_month", "nation_name"],
        {
            "n_orders": ("sum", "n_orders"),
            "n_customers": ("count", "o_custkey"),
            "paid_value": ("sum", "paid_value"),
            "item_value": ("sum", "item_value"),
        },
    )
    report = report.withColumn(
        "avg_order_value", F.col("paid_value") / F.col("n_orders")
    )
    return OutputStore(spark, out_dir).table("monthly_revenue", report)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between orders, line items and customers, in both directions."""
    orders, line_items, customers = (
        load(spark, data_dir, name) for name in ("orders", "lineitem", "customer")
    )
    relations = {
        "order_items": check_referential_integrity(
            orders, "o_orderkey", line_items, "l_orderkey"
        ),
        "customer_orders": check_referential_integrity(
            customers, "c_custkey", orders, "o_custkey"
        ),
    }
    return stack(relations, "relation")


def geo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all nations and the top (nation, segment) pairs by order count, and report orders per customer."""
    per_customer = (
        load(spark, data_dir, "orders")
        .groupBy("o_custkey")
        .agg(F.count("*").alias("orders"))
    )
    enriched_df = enrich(
        per_customer, load_customer_markets(spark, data_dir), ["o_custkey"], "inner"
    )
    nations = summarize_activity(enriched_df, ["nation_name"], "o_custkey", "orders")
    segments = summarize_activity(
        enriched_df.dropna(subset="segment"),
        ["nation_name", "segment"],
        "o_custkey",
        "orders",
    )
    order_by = [F.desc("n_events"), "nation_name"]
    levels = {
        "nation": rank_report(nations, order_by, "area_rank"),
        "segment": top_k(
            segments, [*order_by, "segment"], NUM_TOP_SEGMENTS, rank="area_rank"
        ),
    }
    return stack(levels, "area_level").select(
        "area_level",
        "area_rank",
        "nation_name",
        "segment",
        F.col("n_events").alias("n_orders"),
        F.col("n_actors").alias("n_customers"),
        F.col("events_per_actor").alias("orders_per_customer"),
    )


def order_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by calendar month, month of year, quarter and status, with bucket shares and imbalance ratios."""
    orders = load(spark, data_dir, "orders")
    counts = period_counts(
        orders,
        "o_orderdate",
        ["month", "month_of_year", "quarter"],
        {"status": "o_orderstatus"},
    )
    return counts.withColumnsRenamed(
        {
            "feature": "breakdown",
            "value": "bucket",
            "n_rows": "n_orders",
            "share": "order_share",
        }
    )


def value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orders by paid value band (labelled in thousands), with each band's most frequent order priority."""
    orders = load(spark, data_dir, "orders")
    banded_df = orders.withColumn(
        "band", cut("o_totalprice", VALUE_BAND_EDGES, VALUE_BAND_LABELS)
    ).dropna(subset="band")
    value_stats = {
        f"{statistic}_value": (statistic, "o_totalprice")
        for statistic in ("mean", "std", "min", "max")
    }
    totals = {
        "n_orders": ("count", "band"),
        "n_customers": ("distinct", "o_custkey"),
        "total_value": ("sum", "o_totalprice"),
    }
    summary = group_summary(banded_df, ["band"], totals | value_stats)
    all_bands = complete(
        summary,
        ["band"],
        product(VALUE_BAND_LABELS),
        n_orders=0,
        n_customers=0,
        total_value=0.0,
    )
    priorities = group_mode(banded_df, ["band"], "o_orderpriority", "top_priority")
    return fill_constant(
        all_bands.join(priorities, "band", "left"), {"top_priority": "N/A"}
    )


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of KPIs: revenue, freight, average basket value and size, and urgent order percentage."""
    kpis = compute_kpis(
        build_order_facts(
            load(spark, data_dir, "orders"), load(spark, data_dir, "lineitem")
        ),
        counts={"n_orders": "o_orderkey", "n_baskets": "n_lines"},
        distinct={"n_customers": "o_custkey"},
        totals={"paid_value": "o_totalprice", "freight_value": "freight_value"},
        means={"avg_basket_value": "item_value", "avg_basket_lines": "n_lines"},
        rates={"urgent_pct": F.col("o_orderpriority") == "1-URGENT"},
    )
    basket_cols = ["n_baskets", "avg_basket_value", "avg_basket_lines"]
    return kpis.select(
        "n_orders",
        "n_customers",
        "paid_value",
        "freight_value",
        *basket_cols,
        "urgent_pct",
    )


def priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order count, value and basket size by order priority."""
    facts = build_order_facts(
        load(spark, data_dir, "orders"), load(spark, data_dir, "lineitem")
    )
    paid_value = finite("o_totalprice", 0)
    value_stats = {
        "n_orders": ("count", paid_value),
        "total_value": ("sum", paid_value),
        "mean_value": ("mean", paid_value),
        "std_value": ("std", paid_value),
    }
    return group_summary(
        facts,
        ["o_orderpriority"],
        {
            **value_stats,
            "mean_lines": ("mean", "n_lines"),
            "max_lines": ("max", "n_lines"),
        },
    )
