"""Holdout splits, folds and sample weights. Assignments are deterministic for a given seed, regardless of row order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, column, columns
from foldwright.functions.numeric import (
    clip,
    finite,
    to_indicator,
    integer_divide,
    row_sum,
)
from foldwright.functions.seeded import DEFAULT_SEED, choice, seeded_hash, uniform
from foldwright.operators.joins import lookup_join, with_group_aggregates
from foldwright.operators.ordering import sort_and_number
from foldwright.operators.quantiles import quantiles
from foldwright.operators.reshape import stack, to_long
from foldwright.operators.sequences import Sequences, build_sequences
from foldwright.runtime import checkpoint

TRAIN = "train"
VALID = "valid"
HOLDOUT = "holdout"
SCORE = "score"
TEST = "test"
NUM_HASH_BUCKETS = 4096


def holdout(
    df: DataFrame,
    id_cols: Sequence[str],
    stratum: ColumnRef,
    share: float = 0.2,
    folds: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a stratified ``split``: ``holdout`` for exactly ``share`` (rounded) of each stratum, ``train`` for the rest.

    Rows with a null stratum, such as unlabelled rows, get ``score``. With ``folds``, training rows also get a
    ``fold``; fold sizes within a stratum differ by at most 1.
    """
    stratum = column(stratum)
    hashed = df.where(stratum.isNotNull()).withColumns(
        {"_stratum": stratum, "_draw": seeded_hash(seed, "split", *id_cols)}
    )
    split_df = (
        build_sequences(hashed, ["_stratum"], ["_draw", *id_cols])
        .numbered("_place", size="_size")
        .rows
    )
    is_holdout = F.col("_place") <= F.floor(F.col("_size") * share + 0.5)
    split_cols = {"split": F.when(is_holdout, HOLDOUT).otherwise(TRAIN)}
    if folds:
        split_cols["fold"] = F.when(~is_holdout, (F.col("_place") - 1) % folds).cast(
            "int"
        )
    split_df = split_df.withColumns(split_cols).drop(
        "_stratum", "_draw", "_place", "_size"
    )
    return stack(
        [split_df, df.where(stratum.isNull()).withColumn("split", F.lit(SCORE))]
    )


def hash_holdout(
    df: DataFrame,
    id_cols: Sequence[str],
    stratum: ColumnRef,
    share: float = 0.2,
    folds: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like :func:`holdout`, but with approximate split and fold sizes, and without sorting or materializing rows.

    Rows are hashed by id into ``NUM_HASH_BUCKETS`` buckets, and whole buckets are assigned by cumulative row count.
    """
    bucket_keys = ["_stratum", "_cell"]
    hashed = df.withColumns(
        {
            "_stratum": column(stratum),
            "_cell": choice(NUM_HASH_BUCKETS, seed, "split", *id_cols),
        }
    )
    bucket_sizes = (
        hashed.where(F.col("_stratum").isNotNull()).groupBy(*bucket_keys).count()
    )
    stratum_window = Window.partitionBy("_stratum")
    midpoint = (
        F.sum("count").over(stratum_window.orderBy("_cell")) - F.col("count") / 2
    ) / F.sum("count").over(stratum_window)
    split_cols = {"split": F.when(midpoint < share, HOLDOUT).otherwise(TRAIN)}
    if folds:
        split_cols["fold"] = F.when(
            midpoint >= share, F.floor((midpoint - share) / (1 - share) * folds)
        ).cast("int")
    split_df = lookup_join(
        hashed.drop(*split_cols),
        bucket_sizes.withColumns(split_cols).drop("count"),
        bucket_keys,
    )
    return split_df.drop(*bucket_keys).fillna({"split": SCORE})


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return F.col("split") == name


def assign_kfold(
    df: DataFrame,
    id_cols: Sequence[str],
    stratum: ColumnRef,
    k: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` from 0 to ``k - 1``, balanced within each stratum; null for rows with a null stratum."""
    return holdout(df, id_cols, stratum, 0.0, k, seed).drop("split")


def labelled_stratum(label: ColumnRef) -> Column:
    """Return a single stratum for all labelled rows, for unstratified splits."""
    return F.when(column(label).isNotNull(), 0)


def assign_quantile_folds(
    df: DataFrame,
    id_cols: Sequence[str],
    target_col: str,
    bins: int = 5,
    k: int = 15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``target_bin``, the number of distinct quantile edges below the target, and folds stratified by it."""
    probabilities = {f"edge_{index}": index / bins for index in range(1, bins)}
    edges = {
        edge
        for edge in quantiles(df, target_col, probabilities).collect()[0]
        if edge is not None
    }
    bin_index = row_sum(
        [F.lit(0), *(to_indicator(column(target_col) > edge) for edge in edges)]
    )
    return assign_kfold(
        df.withColumn("target_bin", F.when(finite(target_col).isNotNull(), bin_index)),
        id_cols,
        "target_bin",
        k,
        seed,
    )


def group_fold(
    group_cols: Sequence[ColumnRef], k: int = 5, seed: int = DEFAULT_SEED
) -> Column:
    """Return the same fold for all rows of a group. Requires no shuffle; folds are approximately balanced."""
    return choice(k, seed, "fold", *group_cols).cast("int")


def group_holdout(
    group_cols: Sequence[ColumnRef], share: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Return true for all rows of about ``share`` of the groups. Assignments are stable as the table grows."""
    return uniform(seed, "holdout", *group_cols) < share


def assign_leave_one_group_out_folds(
    df: DataFrame, group_cols: Sequence[str], output_col: str = "fold"
) -> DataFrame:
    """Assign each group its own fold, numbered from 1 in key order, nulls first."""
    group_folds = sort_and_number(
        df.select(*columns(group_cols)).distinct(), group_cols, output_col, start=1
    )
    return lookup_join(df, group_folds, group_cols, match_nulls=True)


def assign_time_series_folds(series: Sequences, k: int = 5) -> DataFrame:
    """Add the row number ``place``, the series ``length``, and each row's validation ``fold`` (1 to ``k``, or null).

    Uses an expanding window: each of the last ``k`` blocks of ``length // (k + 1)`` rows is a validation set, and
    all earlier rows are its training set.
    """
    numbered = series.numbered("place", size="length").rows
    block_size = integer_divide("length", k + 1)
    offset_from_end = F.col("length") - F.col("place")
    return numbered.withColumn(
        "fold",
        F.when(
            offset_from_end < k * block_size,
            k - integer_divide(offset_from_end, block_size),
        ).cast("int"),
    )


def describe_time_series_splits(
    folds_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    k: int = 5,
    final_train_pct: int = 80,
) -> DataFrame:
    """Summarize the sizes and time boundaries of the splits from :func:`assign_time_series_folds`.

    Fold 0 is an additional final split that trains on the first ``final_train_pct`` percent of rows. Series too
    short to give every fold a row are excluded.
    """
    length = F.col("length")
    row_number = F.col("place")
    timestamp = column(time_col)
    block_size = integer_divide(length, k + 1)
    final_train_size = integer_divide(length * final_train_pct, 100)
    sizes = [
        (final_train_size, length - final_train_size),
        *(
            (length - (k + 1 - fold) * block_size, block_size)
            for fold in range(1, k + 1)
        ),
    ]
    splits = [
        F.struct(
            F.lit(fold).alias("fold"),
            n_train.alias("n_train"),
            n_valid.alias("n_valid"),
        )
        for fold, (n_train, n_valid) in enumerate(sizes)
    ]
    exploded = folds_df.where(length > k).select(
        *columns(keys), timestamp, row_number, F.inline(F.array(*splits))
    )
    train_size = F.col("n_train")
    boundaries = {
        "train_end": train_size,
        "valid_start": train_size + 1,
        "valid_end": train_size + F.col("n_valid"),
    }
    grouped = exploded.where(row_number.isin(*boundaries.values())).groupBy(
        *columns(keys), "fold", "n_train", "n_valid"
    )
    return grouped.agg(
        *(
            F.max(F.when(row_number == boundary, timestamp)).alias(name)
            for name, boundary in boundaries.items()
        )
    )


def compute_time_cutoffs(
    df: DataFrame, time_col: str, fractions: Sequence[tuple[int, int]]
) -> list[Column]:
    """For each fraction a/b, return the time of row number ``floor(n * a / b) + 1`` with all rows sorted by time."""
    counts = checkpoint(
        df.groupBy(column(time_col).alias("_time")).agg(F.count("*").alias("_rows"))
    )
    cumulative_counts = (
        build_sequences(counts, [], ["_time"])
        .running("sum", {"_reached": "_rows"})
        .rows
    )
    total = counts.agg(F.sum("_rows")).scalar()
    cutoff_exprs = [
        F.min(F.when(F.col("_reached") > integer_divide(total * a, b), F.col("_time")))
        for a, b in fractions
    ]
    (cutoffs,) = cumulative_counts.agg(
        *(expr.cast("string") for expr in cutoff_exprs)
    ).collect()
    return [F.lit(cutoff).cast(df.schema[time_col].dataType) for cutoff in cutoffs]


def assign_curriculum_stages(
    df: DataFrame,
    id_cols: Sequence[str],
    difficulties: Mapping[str, Column],
    num_stages: int = 3,
) -> DataFrame:
    """Order rows from easy to hard for each ``strategy``, returning ``difficulty``, ``sort_position`` and ``stage``.

    Stage boundaries use integer division of the row count, so the remainder goes to later stages.
    """
    scored = checkpoint(to_long(df, id_cols, difficulties, "strategy", "difficulty"))
    ordered = (
        build_sequences(scored, ["strategy"], ["difficulty", *id_cols])
        .numbered("_place", size="_size")
        .rows
    )
    position = F.col("_place") - 1
    stage = row_sum(
        to_indicator(position >= integer_divide(F.col("_size") * index, num_stages))
        for index in range(num_stages)
    )
    return ordered.withColumns({"sort_position": position, "stage": stage}).drop(
        "_place", "_size"
    )


def add_class_weights(
    df: DataFrame,
    label_col: str,
    output_col: str = "class_weight",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add balanced class weights, ``n / (n_classes * class_size)``, so all classes in ``fit_on`` have equal totals."""
    labelled_df = (df if fit_on is None else fit_on).where(
        column(label_col).isNotNull()
    )
    class_sizes = checkpoint(
        labelled_df.groupBy(column(label_col)).agg(F.count("*").alias("_size"))
    )
    weights = with_group_aggregates(class_sizes, [], {"_mean_size": F.avg("_size")})
    return lookup_join(
        df,
        weights.select(
            column(label_col), (F.col("_mean_size") / F.col("_size")).alias(output_col)
        ),
        [label_col],
    )


def horizon_weight(steps_ahead: ColumnRef) -> Column:
    """Return a sample weight that increases over the first five steps of the forecast horizon."""
    return 1 + 0.3 * clip(steps_ahead, 1, 5)
