"""Mix data sources to target weights by Sainte-Lague apportionment, using only DataFrame functions.

1. Compute each source's token target: its weighted share of the budget, capped at a maximum number of passes (epochs).
2. Split the budget into fixed-size token blocks and apportion them to the sources by highest quotient.
3. Hash-partition each source into shards, so that no task holds a large source, and apportion its blocks to its shards
   the same way. Each shard gets a whole number of blocks, and a partial block corrects the remaining difference from
   the source's target.
4. Arrange each shard's documents in a ring in seeded random order and sample its quota of consecutive blocks from a
   seeded start block, wrapping around as needed. At most two documents per shard are therefore partially sampled.

Steps 1 and 2 operate on a table with one row per source, which must be small enough to sort in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns, named, index_range
from foldwright.functions.seeded import DEFAULT_SEED, choice, seeded_hash
from foldwright.llm.frames import unique_column_name, row_as_struct
from foldwright.operators.joins import lookup_join
from foldwright.runtime import checkpoint

# A source with n documents gets sqrt(n) / SHARD_DIVISOR shards, which keeps both shard size and shard count small.
SHARD_DIVISOR = 4

Weights = Mapping[str | None, float] | Sequence[float]


def apportion_sainte_lague(
    parties: DataFrame,
    votes_col: str,
    total_seats_col: str,
    by: Sequence[str],
    tie_breakers: Sequence[Column],
) -> DataFrame:
    """Add ``seats``, apportioning ``total_seats_col`` within each ``by`` group using the Sainte-Lague method.

    Seats go to the highest quotients ``votes / (2 * seats + 1)``. Ties are resolved by ``tie_breakers``, which must
    uniquely order the rows of a group. A party with no votes gets no seats. Rounding changes each party's allocation
    by at most half a seat, which bounds the last winning quotient. Only the few seats within those bounds are
    enumerated and ranked, regardless of the total number of seats.
    """
    group_window = Window.partitionBy(*by)
    share = F.coalesce(
        F.try_divide(F.col(votes_col), F.sum(votes_col).over(group_window)), F.lit(0.0)
    )
    rounding_margin = F.count("*").over(group_window) / 2 + 1
    seat_bounds = parties.select(
        "*",
        F.floor(
            share * F.greatest(F.col(total_seats_col) - rounding_margin, F.lit(0)) + 0.5
        ).alias("_sure"),
        F.floor(share * (F.col(total_seats_col) + rounding_margin) + 0.5).alias(
            "_most"
        ),
    )
    candidates = seat_bounds.withColumn(
        "_held", F.explode(F.sequence("_sure", "_most"))
    )
    remaining_seats = F.col(total_seats_col) - F.sum(
        F.when(F.col("_held") == F.col("_sure"), F.col("_sure"))
    ).over(group_window)
    quotient = F.col(votes_col) / (2 * F.col("_held") + 1)
    is_won = (
        F.row_number().over(group_window.orderBy(quotient.desc(), *tie_breakers))
        <= remaining_seats
    ) & (F.col(votes_col) > 0)
    by_party = candidates.withColumn("_is_won", is_won).groupBy(
        *columns(parties.columns)
    )
    return by_party.agg((F.min("_sure") + F.count_if("_is_won")).alias("seats"))


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_passes: float
) -> DataFrame:
    """Add a ``target`` token count to a DataFrame of ``source`` and ``source_size``.

    ``budget`` times the total size is split across the sources by weight. Each target is capped at ``max_passes`` times
    its source's size, and the excess is redistributed to the other sources until none exceeds its cap.
    """
    global_window = Window.partitionBy()
    weighted = sources.withColumn("weight", _weight(weights))
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_passes)
    ).otherwise(0.0)
    # Water-filling: compute tokens per unit of weight assuming only the preceding sources are capped, then take the max.
    fill_window = global_window.orderBy(
        F.try_divide(cap, F.col("weight")), F.asc_nulls_last("source")
    )
    preceding_caps = F.sum(cap).over(fill_window) - cap
    preceding_weight = F.sum("weight").over(fill_window) - F.col("weight")
    remaining_tokens = (
        F.sum("source_size").over(global_window) * float(budget) - preceding_caps
    )
    levels = weighted.withColumn(
        "level",
        F.try_divide(
            remaining_tokens, F.sum("weight").over(global_window) - preceding_weight
        ),
    )
    share = F.coalesce(F.max("level").over(global_window) * F.col("weight"), F.lit(0.0))
    return levels.withColumn("target", F.least(share, cap)).drop("level", "weight")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: ColumnRef,
    budget: float = 1.0,
    max_passes: int = 2,
    block_tokens: int = 1024,
    source: str = "source",
    key: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many tokens each row contributes to the mix.

    Adds ``size``, ``source_size``, ``target`` (per source) and ``taken`` (the row's sampled tokens, including repeats).

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a list that is cycled over
    the sources in code point order, nulls last. ``budget`` is the size of the mix as a multiple of the corpus size. No
    row is sampled more than ``max_passes`` times. A null source is treated as a separate source, a null or negative
    size counts as 0, and null or duplicate keys get no special handling. The result is deterministic for the same rows
    and seed.
    """
    rows = docs.select(
        row_as_struct(docs),
        column(source).cast("string").alias("source"),
        F.greatest(column(size).cast("long"), F.lit(0)).alias("size"),
        seeded_hash(seed, "mix order", key).alias("draw"),
    )
    shard_counts = rows.groupBy("source").agg(
        F.ceil(F.sqrt(F.count("*")) / SHARD_DIVISOR).alias("shards")
    )
    sharded = lookup_join(rows, shard_counts, ["source"], match_nulls=True)
    sharded = sharded.withColumn(
        "shard", choice(F.col("shards"), seed, "mix shard", "draw", "size")
    ).drop("shards")

    shard_sizes = checkpoint(
        sharded.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )
    ring_ranges = _compute_ring_ranges(
        compute_shard_quotas(shard_sizes, weights, budget, max_passes, block_tokens),
        max_passes,
        seed,
    )
    shard_window = (
        Window.partitionBy("source", "shard")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = sharded.withColumn(
        "place", F.sum("size").over(shard_window) - F.col("size")
    )
    with_offsets = lookup_join(
        with_offsets, ring_ranges, ["source", "shard"], match_nulls=True
    )

    result_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    result_cols["taken"] = _tokens_before(F.col("arc_end")) - _tokens_before(
        F.col("arc_start")
    )
    passthrough_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in result_cols
    }
    return with_offsets.select(*named(passthrough_cols | result_cols))


def compute_shard_quotas(
    shard_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_passes: int,
    block_tokens: int,
) -> DataFrame:
    """Add source-level totals and each shard's ``quota``, counted in blocks of ``block`` tokens.

    ``shard_sizes`` must have the columns ``source``, ``shard`` and ``shard_size``.
    """
    sources = shard_sizes.groupBy("source").agg(
        F.sum("shard_size").alias("source_size")
    )
    global_window = Window.partitionBy()
    targets = compute_source_targets(sources, weights, budget, max_passes).withColumn(
        "block", F.lit(block_tokens)
    )
    targets = targets.withColumn(
        "blocks", F.floor(F.sum("target").over(global_window) / F.col("block") + 0.5)
    )
    per_source = apportion_sainte_lague(
        targets, "target", "blocks", [], [F.asc_nulls_last("source")]
    )
    per_source = per_source.drop("blocks").withColumnRenamed("seats", "source_blocks")

    shards = lookup_join(shard_sizes, per_source, ["source"], match_nulls=True)
    per_shard = apportion_sainte_lague(
        shards, "shard_size", "source_blocks", ["source"], [F.asc("shard")]
    )
    return per_shard.withColumnRenamed("seats", "quota")


def resample_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``taken / size`` times, rounded. Rows of size 0 are dropped."""
    n_copies = F.floor(F.try_divide("taken", "size") + 0.5)
    copy_col = unique_column_name(mixed, "copy")
    return mixed.withColumn(copy_col, F.explode(index_range(n_copies))).drop(copy_col)


def _weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in values]), source_index % len(values)
    )


def _compute_ring_ranges(quotas: DataFrame, max_passes: int, seed: int) -> DataFrame:
    """Compute the token range to sample from each shard's ring. The first shards with room absorb the source's remainder."""
    max_tokens = F.col("shard_size") * max_passes
    quota_tokens = F.least(F.col("quota") * F.col("block"), max_tokens)
    source_window = Window.partitionBy("source")
    quotas = quotas.withColumn(
        "missing",
        F.floor(F.col("target") + 0.5) - F.sum(quota_tokens).over(source_window),
    )
    is_below_target = F.col("missing") > 0
    max_adjustment = F.when(is_below_target, max_tokens - quota_tokens).otherwise(
        quota_tokens
    )
    remainder = F.abs("missing") - (
        F.sum(max_adjustment).over(source_window.orderBy("shard")) - max_adjustment
    )
    adjustment = F.least(F.greatest(remainder, F.lit(0)), max_adjustment)
    length = quota_tokens + F.when(is_below_target, adjustment).otherwise(-adjustment)
    n_blocks = F.greatest(F.ceil(F.col("shard_size") / F.col("block")), F.lit(1))
    start = choice(n_blocks, seed, "first block", "source", "shard") * F.col("block")
    passthrough_cols = ["source", "shard", "shard_size", "source_size", "target"]
    return quotas.select(
        *passthrough_cols, start.alias("arc_start"), (start + length).alias("arc_end")
    )


def _tokens_before(offset: Column) -> Column:
    """Count a row's tokens within the first ``offset`` tokens of its shard's ring, including wraparound."""
    ring_size = F.greatest("shard_size", F.lit(1))
    partial_pass_tokens = F.least(
        F.greatest(offset % ring_size - F.col("place"), F.lit(0)), "size"
    )
    return (
        F.call_function("div", offset, ring_size) * F.col("size") + partial_pass_tokens
    )
