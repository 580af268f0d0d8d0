"""Exact evaluation metrics. All group by ``by`` keys such as model, fold or target, and skip non-finite pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwright.functions.bins import equal_width_bin, map_values
from foldwright.functions.columns import ColumnRef, column, columns, named
from foldwright.functions.numeric import (
    finite,
    is_finite,
    percent,
    population_std,
    square,
    is_non_constant,
)
from foldwright.operators.joins import with_group_aggregates
from foldwright.operators.ordering import rank_report
from foldwright.operators.reshape import to_long
from foldwright.operators.sequences import Sequences, build_sequences
from foldwright.operators.windows import rank
from foldwright.runtime import checkpoint

DECISION_THRESHOLD = 0.5


def unpivot_by_model(
    df: DataFrame, truth: str, predictions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot one column per model into ``model_name``, ``truth`` and ``pred`` rows, the format the metrics expect."""
    return to_long(
        df, [*keep, column(truth).alias("truth")], predictions, "model_name", "pred"
    )


def unpivot_by_target(
    df: DataFrame,
    targets: Sequence[str],
    keep: Sequence[str] = (),
    prefix: str = "pred_",
) -> DataFrame:
    """Unpivot each target column and its prediction column into a row of ``target_name``, ``truth`` and ``pred``."""
    target_structs = [
        F.struct(
            F.lit(name).alias("target_name"),
            column(name).alias("truth"),
            column(prefix + name).alias("pred"),
        )
        for name in targets
    ]
    return df.select(*columns(keep), F.inline(F.array(*target_structs)))


def rmse(truth: ColumnRef, pred: ColumnRef) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(square(column(pred) - column(truth))))


def mae(truth: ColumnRef, pred: ColumnRef) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(F.abs(column(pred) - column(truth)))


def rmse_2d(error_x: ColumnRef, error_y: ColumnRef) -> Column:
    """Return an aggregate expression for the square root of the MSE averaged over both axes."""
    return F.sqrt((F.avg(square(error_x)) + F.avg(square(error_y))) / 2)


def regression_metrics(
    df: DataFrame, by: Sequence[str] = (), truth: str = "truth", pred: str = "pred"
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse``, ``mae``, ``r2`` (null if ``truth`` is constant) and ``sign_agreement``."""
    actual, predicted = column(truth), column(pred)
    mse = F.avg(square(predicted - actual))
    metrics = {
        "n_rows": F.count("*"),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": mae(actual, predicted),
        "r2": F.when(is_non_constant(actual), 1 - F.try_divide(mse, F.var_pop(actual))),
        "sign_agreement": F.avg((F.signum(actual) == F.signum(predicted)).cast("int")),
    }
    return (
        df.where(is_finite(truth) & is_finite(pred))
        .groupBy(*columns(by))
        .agg(*named(metrics))
    )


def confusion_metrics(truth: ColumnRef, pred: ColumnRef) -> dict[str, Column]:
    """Return aggregates for the confusion matrix, accuracy, precision, recall and F1. Division by zero yields 0."""
    actual = column(truth) == 1
    predicted = column(pred) > DECISION_THRESHOLD
    tp = F.count_if(actual & predicted)
    fp = F.count_if(~actual & predicted)
    fn = F.count_if(actual & ~predicted)
    tn = F.count_if(~actual & ~predicted)
    ratios = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision_score": (tp, tp + fp),
        "recall_score": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    metrics = {
        name: F.coalesce(F.try_divide(*ratio), F.lit(0.0))
        for name, ratio in ratios.items()
    }
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn, **metrics}


def classification_metrics(
    df: DataFrame, by: Sequence[str] = (), truth: str = "truth", pred: str = "pred"
) -> DataFrame:
    """Compute :func:`confusion_metrics` and :func:`auc` for predicted scores against 0/1 labels."""
    valid_df = checkpoint(_select_scorable_rows(df, by, truth, pred))
    confusion_df = valid_df.groupBy(*columns(by)).agg(
        *named(confusion_metrics("truth", "pred"))
    )
    auc_df = auc(valid_df, by).select(*columns(by), "auc")
    return (
        confusion_df.join(auc_df, list(by), "left")
        if by
        else confusion_df.withColumn("auc", auc_df.scalar())
    )


def classification_report(
    df: DataFrame, model: str = "model_name", truth: str = "truth", pred: str = "pred"
) -> DataFrame:
    """Compute each model's per-class support, precision, recall and F1, plus ``macro`` and ``weighted`` averages.

    Every row also includes the model's ``accuracy`` and ``accuracy_rank``; tied models get their average rank.
    Division by zero yields 0.
    """
    valid_df = _select_scorable_rows(df, [model], truth, pred)
    confusion_df = checkpoint(
        valid_df.groupBy(column(model)).agg(*named(confusion_metrics("truth", "pred")))
    )
    ranked_df = rank(
        confusion_df.withColumn("_loss", -F.col("accuracy")),
        "_loss",
        name="accuracy_rank",
    )

    def class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        ratios = {
            "precision_score": (true_pos, true_pos + false_pos),
            "recall_score": (true_pos, true_pos + false_neg),
            "f1_score": (2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }
        return {
            name: F.coalesce(F.try_divide(*ratio), F.lit(0.0))
            for name, ratio in ratios.items()
        }

    tp, fp, fn, tn = columns(["tp", "fp", "fn", "tn"])
    negative = class_metrics(tn, fn, fp)
    positive = class_metrics(tp, fp, fn)
    total = tp + fp + fn + tn

    def average_metrics(positive_weight: Column | float) -> dict[str, Column]:
        return {
            name: (1 - positive_weight) * negative[name]
            + positive_weight * positive[name]
            for name in positive
        }

    report_rows = {
        "negative": {"support": tn + fp, **negative},
        "positive": {"support": tp + fn, **positive},
        "macro": {"support": total, **average_metrics(0.5)},
        "weighted": {"support": total, **average_metrics((tp + fn) / total)},
    }
    report = F.array(
        *(
            F.struct(F.lit(name).alias("class_name"), *named(row))
            for name, row in report_rows.items()
        )
    )
    return ranked_df.select(
        column(model), F.inline(report), "accuracy", "accuracy_rank"
    )


def roc_curve(
    df: DataFrame, by: Sequence[str] = (), truth: str = "truth", pred: str = "pred"
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tpr`` and ``fpr`` using each distinct score as the ``threshold``."""
    counts = _class_counts_by_threshold(df, by, truth, pred).totals(
        {"_all_tp": F.sum("_positives"), "_all_fp": F.sum("_negatives")}
    )
    cumulative_df = counts.running("sum", {"tp": "_positives", "fp": "_negatives"}).rows
    rates = {"tpr": F.try_divide("tp", "_all_tp"), "fpr": F.try_divide("fp", "_all_fp")}
    return cumulative_df.select(*columns(by), "threshold", "tp", "fp", *named(rates))


def auc(
    df: DataFrame, by: Sequence[str] = (), truth: str = "truth", pred: str = "pred"
) -> DataFrame:
    """Compute ``n_rows`` and ``auc``, the fraction of correctly ranked positive-negative pairs. Ties count as half."""
    cumulative_df = (
        _class_counts_by_threshold(df, by, truth, pred)
        .running("sum", {"_at_or_above": "_positives"})
        .rows
    )
    concordant_pairs = F.sum(
        F.col("_negatives") * (F.col("_at_or_above") - F.col("_positives") / 2)
    )
    positives = F.sum("_positives")
    negatives = F.sum("_negatives")
    area = F.try_divide(concordant_pairs, positives.cast("double") * negatives)
    return cumulative_df.groupBy(*columns(by)).agg(
        (positives + negatives).alias("n_rows"), area.alias("auc")
    )


def weighted_r2(
    df: DataFrame, by: Sequence[str], target: str, weights: Mapping[str, float]
) -> DataFrame:
    """Compute R-squared pooled over all targets, with per-target row weights and one weighted mean of ``truth``."""
    weighted_df = df.withColumn("_weight", map_values(target, weights))
    weighted_df = weighted_df.where(
        F.col("_weight").isNotNull() & is_finite("truth") & is_finite("pred")
    )
    weight, truth = F.col("_weight"), F.col("truth")
    stats_df = weighted_df.groupBy(*columns(by), "_weight").agg(
        F.count("*").alias("_rows"),
        F.avg(truth).alias("_mean"),
        square(population_std(truth)).alias("_variance"),
        F.min(truth).alias("_low"),
        F.max(truth).alias("_high"),
        F.sum(square(truth - F.col("pred"))).alias("_errors"),
    )
    weight_sum = weight * F.col("_rows")
    window = Window.partitionBy(*columns(by))
    stats_df = stats_df.withColumn(
        "_center",
        F.sum(weight_sum * F.col("_mean")).over(window)
        / F.sum(weight_sum).over(window),
    )
    ss_tot = F.sum(
        weight_sum * (F.col("_variance") + square(F.col("_mean") - F.col("_center")))
    )
    totals_df = stats_df.groupBy(*columns(by)).agg(
        F.sum("_rows").alias("n_rows"),
        F.max("_center").alias("weighted_mean"),
        F.sum(weight * F.col("_errors")).alias("ss_res"),
        F.when(F.max("_high") > F.min("_low"), ss_tot).otherwise(0.0).alias("ss_tot"),
    )
    return totals_df.withColumn("weighted_r2", 1 - F.try_divide("ss_res", "ss_tot"))


def weighted_mae(df: DataFrame, by: Sequence[str], target: str) -> DataFrame:
    """Compute each target's ``mae`` and ``weight``, and each group's weighted sum of MAEs as ``wmae``.

    Targets with a narrow range or few labels get higher weights, and those with a zero range get weight 0.
    A group's weights sum to its number of targets.
    """
    truth = F.when(is_finite("pred"), finite("truth"))
    per_target_df = df.groupBy(*columns([*by, target])).agg(
        F.count(truth).alias("n_labels"),
        mae(truth, "pred").alias("mae"),
        (F.max(truth) - F.min(truth)).alias("truth_range"),
    )
    window = Window.partitionBy(*columns(by))
    zero = F.lit(0.0)
    raw_weight = F.coalesce(
        F.try_divide(F.lit(1.0), F.col("truth_range") * F.sqrt("n_labels")), zero
    )
    weight = F.coalesce(F.try_divide(raw_weight, F.avg(raw_weight).over(window)), zero)
    weighted_df = per_target_df.withColumn("weight", weight)
    return weighted_df.withColumn(
        "wmae", F.sum(F.col("weight") * F.coalesce("mae", zero)).over(window)
    )


def error_by_feature_bin(
    df: DataFrame, by: Sequence[str], features: Mapping[str, Column], bins: int = 4
) -> DataFrame:
    """Compute the error per equal-width bin of each ``feature``, and a linear fit of absolute error on the feature."""
    error, value = F.col("_error"), F.col("value")
    long_df = to_long(
        df, [*by, (finite("pred") - finite("truth")).alias("_error")], features
    )
    long_df = checkpoint(long_df.where(error.isNotNull() & is_finite(value)))
    slope = F.when(
        is_non_constant(value),
        F.try_divide(F.covar_pop(value, F.abs(error)), F.var_pop(value)),
    )
    feature_stats = {
        "_low": F.min(value),
        "_high": F.max(value),
        "trend_slope": slope,
        "trend_intercept": F.avg(F.abs(error)) - slope * F.avg(value),
    }
    binned_df = with_group_aggregates(long_df, [*by, "feature"], feature_stats)
    binned_df = binned_df.withColumn(
        "bin_no", equal_width_bin(value, "_low", "_high", bins, closed="right")
    )
    return binned_df.groupBy(*columns(by), "feature", "bin_no").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("mean_error"),
        F.max("trend_slope").alias("trend_slope"),
        F.max("trend_intercept").alias("trend_intercept"),
    )


def leaderboard(
    fold_scores: DataFrame,
    metric: str,
    by: Sequence[str] = (),
    baseline: str | None = None,
    higher_is_better: bool = False,
) -> DataFrame:
    """Rank each ``model_name`` by mean fold score, with its standard deviation and percent gain over ``baseline``."""
    mean_col = f"fold_{metric}_mean"
    sign = -1 if higher_is_better else 1
    summary_df = fold_scores.groupBy(*columns(by), "model_name").agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg(column(metric)).alias(mean_col),
        population_std(metric).alias(f"fold_{metric}_std"),
    )
    summary_df = rank_report(
        summary_df, [sign * column(mean_col), "model_name"], "model_rank", by
    )
    if baseline is None:
        return summary_df
    baseline_score = F.max(
        F.when(F.col("model_name") == baseline, column(mean_col))
    ).over(Window.partitionBy(*columns(by)))
    return summary_df.withColumn(
        "gain_pct", percent(sign * (baseline_score - column(mean_col)), baseline_score)
    )


def mark_best_trial(
    trials: DataFrame, loss: ColumnRef, prefer: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Add ``is_best`` to a small table of hyperparameter trials, flagging at most one row with the lowest loss.

    Rows within ``tolerance`` of the minimum loss count as tied, and the first in ``prefer`` order is flagged.
    """
    loss = column(loss)
    tiebreaker = F.struct(*columns(prefer))
    global_window = Window.partitionBy()
    candidate = F.when(loss <= F.min(loss).over(global_window) + tolerance, tiebreaker)
    candidates_df = trials.withColumn("_contender", candidate)
    return candidates_df.withColumn(
        "is_best", tiebreaker.eqNullSafe(F.min("_contender").over(global_window))
    ).drop("_contender")


def _select_scorable_rows(
    df: DataFrame, by: Sequence[str], truth: str, pred: str
) -> DataFrame:
    valid_df = df.where(column(truth).isin(0, 1) & is_finite(pred))
    return valid_df.select(
        *columns(by), column(truth).alias("truth"), column(pred).alias("pred")
    )


def _class_counts_by_threshold(
    df: DataFrame, by: Sequence[str], truth: str, pred: str
) -> Sequences:
    """Count positives and negatives at each distinct score, in descending score order."""
    grouped = _select_scorable_rows(df, by, truth, pred).groupBy(
        *columns(by), F.col("pred").alias("threshold")
    )
    counts_df = grouped.agg(
        F.count_if(F.col("truth") == 1).alias("_positives"),
        F.count_if(F.col("truth") == 0).alias("_negatives"),
    )
    return build_sequences(checkpoint(counts_df), by, [F.desc("threshold")])
