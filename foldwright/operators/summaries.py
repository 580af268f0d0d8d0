"""Grouped business summaries: counts, shares, modes, cross-tabulations and rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns, named
from foldwright.functions.dates import period_label
from foldwright.functions.numeric import finite, percent, sample_std
from foldwright.operators.joins import with_group_aggregates
from foldwright.operators.reshape import to_long, to_wide
from foldwright.operators.sequences import group_transform
from foldwright.runtime import checkpoint

_STATISTICS = {
    "count": F.count,
    "distinct": F.count_distinct,
    "sum": F.sum,
    "mean": F.avg,
    "std": sample_std,
    "min": F.min,
    "max": F.max,
}


def group_summary(
    df: DataFrame,
    keys: Sequence[ColumnRef],
    measures: Mapping[str, tuple[str, ColumnRef]],
) -> DataFrame:
    """Compute named aggregates per group.

    ``measures`` maps each output name to a ``(statistic, column)`` pair, where the statistic is one of count,
    distinct, sum, mean, std, min or max.
    """
    aggregates = {
        name: _STATISTICS[statistic](column(value))
        for name, (statistic, value) in measures.items()
    }
    return df.groupBy(*columns(keys)).agg(*named(aggregates))


def compute_kpis(
    df: DataFrame,
    counts: Mapping[str, ColumnRef] | None = None,
    distinct: Mapping[str, ColumnRef] | None = None,
    totals: Mapping[str, ColumnRef] | None = None,
    means: Mapping[str, ColumnRef] | None = None,
    rates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return a single row of KPIs. Totals and means skip non-finite values; rates are percentages of all rows."""
    kpis = {
        **{name: F.count(column(value)) for name, value in (counts or {}).items()},
        **{
            name: F.count_distinct(column(value))
            for name, value in (distinct or {}).items()
        },
        **{
            name: F.coalesce(F.sum(finite(value)), F.lit(0.0))
            for name, value in (totals or {}).items()
        },
        **{name: F.avg(finite(value)) for name, value in (means or {}).items()},
        **{
            name: percent(F.count_if(condition), F.count("*"))
            for name, condition in (rates or {}).items()
        },
    }
    return df.agg(*named(kpis))


def summarize_activity(
    df: DataFrame,
    keys: Sequence[str],
    actor_col: str,
    event_count: ColumnRef | None = None,
) -> DataFrame:
    """Compute the event count ``n_events``, distinct actor count ``n_actors`` and ``events_per_actor`` per group.

    For pre-aggregated input, ``event_count`` gives the number of events in each row.
    """
    measures = {
        "n_events": ("sum", F.lit(1) if event_count is None else event_count),
        "n_actors": ("distinct", actor_col),
    }
    return group_summary(df, keys, measures).withColumn(
        "events_per_actor", F.try_divide("n_events", "n_actors")
    )


def value_counts(
    df: DataFrame,
    features: Sequence[str] | Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``share`` and the feature's ``imbalance`` per ``feature`` and ``value``, including nulls.

    The imbalance is the ratio of the largest count to the smallest. For pre-aggregated input, ``weight`` names the
    column holding each row's count.
    """
    long_df = to_long(
        df,
        [(F.lit(1) if weight is None else column(weight)).alias("_rows")],
        features,
        data_type="string",
    )
    counts = checkpoint(
        long_df.groupBy("feature", "value").agg(F.sum("_rows").alias("n_rows"))
    )
    count_stats = {
        "_all": F.sum("n_rows"),
        "_most": F.max("n_rows"),
        "_fewest": F.min("n_rows"),
    }
    ratios = {
        "share": F.col("n_rows") / F.col("_all"),
        "imbalance": F.col("_most") / F.col("_fewest"),
    }
    return (
        group_transform(counts, ["feature"], count_stats)
        .withColumns(ratios)
        .drop(*count_stats)
    )


def period_counts(
    df: DataFrame,
    timestamp_col: str,
    grains: Sequence[str],
    extra_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute :func:`value_counts` for calendar periods (see ``period_label``) and the columns in ``extra_cols``."""
    extra_cols = extra_cols or {}
    daily_counts = df.groupBy(
        column(timestamp_col).cast("date").alias("_day"), *columns(extra_cols.values())
    ).agg(F.count("*").alias("_n"))
    periods = {grain: period_label("_day", grain) for grain in grains}
    return value_counts(
        daily_counts,
        {**periods, **{label: column(name) for label, name in extra_cols.items()}},
        weight="_n",
    )


def group_mode(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "mode"
) -> DataFrame:
    """Return the most frequent non-null value per group, the smallest on ties. All-null groups are omitted."""
    counts = (
        df.where(column(value_col).isNotNull())
        .groupBy(*columns([*keys, value_col]))
        .agg(F.count("*").alias("_n"))
    )
    mode = F.min_by(column(value_col), F.struct(-F.col("_n"), column(value_col)))
    return counts.groupBy(*columns(keys)).agg(mode.alias(output_col))


def crosstab(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: ColumnRef,
    levels: Mapping[object, str],
) -> DataFrame:
    """Count the listed levels per group: ``n_rows``, then ``n_<label>`` and the row percentages ``pct_<label>``."""
    filtered_df = df.where(column(pivot_col).isin(list(levels)))
    count_names = {level: f"n_{label}" for level, label in levels.items()}
    counts = to_wide(
        filtered_df,
        keys,
        pivot_col,
        count_names,
        F.lit(1),
        F.count,
        extra={"n_rows": F.count("*")},
    )
    return counts.withColumns(
        {f"pct_{label}": percent(f"n_{label}", "n_rows") for label in levels.values()}
    )


def target_rate(
    df: DataFrame, dimensions: Mapping[str, Column], is_positive: Column
) -> DataFrame:
    """Compute the positive rate for each ``segment`` of each ``dimension`` in a single scan.

    ``is_best`` and ``is_worst`` each flag one non-null segment per dimension, the smallest on ties.
    """
    long_df = to_long(
        df,
        [is_positive.alias("_positive")],
        dimensions,
        "dimension",
        "segment",
        "string",
    )
    counts = long_df.groupBy("dimension", "segment").agg(
        F.count("*").alias("n_rows"), F.count_if("_positive").alias("n_positive")
    )
    rates = checkpoint(counts.withColumn("rate_pct", percent("n_positive", "n_rows")))
    segment = F.col("segment")
    rate = F.col("rate_pct")
    extremes = {
        flag: F.min_by(
            segment, F.when(segment.isNotNull(), F.struct(sort_key, segment))
        )
        for flag, sort_key in {"is_best": -rate, "is_worst": rate}.items()
    }
    flags = {
        flag: F.coalesce(segment == F.col(flag), F.lit(False)) for flag in extremes
    }
    return group_transform(rates, ["dimension"], extremes).withColumns(flags)


def group_any(
    df: DataFrame, keys: Sequence[str], condition: Column, with_share: bool = False
) -> DataFrame:
    """Compute ``n_matches`` and ``any_match`` per group; ``with_share`` adds the fraction of groups with a match."""
    groups = df.groupBy(*columns(keys)).agg(F.count_if(condition).alias("n_matches"))
    groups = groups.withColumn("any_match", F.col("n_matches") > 0)
    if not with_share:
        return groups
    return with_group_aggregates(
        groups, [], {"matching_share": F.avg(F.col("any_match").cast("int"))}
    )
