"""Model comparison and regularisation tuning for house price regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.functions.numeric import population_std
from foldwright.learning.crossval import search_space, tune
from foldwright.learning.estimators import (
    REGRESSION,
    decision_tree,
    fit_models,
    with_label_column,
    forest,
    linear,
)
from foldwright.learning.metrics import (
    unpivot_by_model,
    mark_best_trial,
    regression_metrics,
    rmse,
)
from foldwright.learning.ridge import fit_ridge, ridge_leave_one_group_out
from foldwright.learning.stages import chain_stages
from foldwright.operators.ordering import rank_report
from foldwright.operators.projection import drop_missing
from foldwright.operators.reshape import complete
from foldwright.plans.houses.features import priced, records
from foldwright.plans.houses.models import (
    FOLDS,
    PRICE_LEARNERS,
    model_table,
    with_folds,
)
from foldwright.runtime import checkpoint, create_literal_df
from foldwright.sources.outputs import OutputStore

RIDGE_FEATURES = (
    "overall_qual",
    "overall_cond",
    "year_built",
    "gr_liv_area",
    "lot_area",
    "full_bath",
    "fireplaces",
)
# Regularisation parameter grids.
RIDGE_ALPHAS = (5, 10, 15, 20, 25, 30, 35, 40, 50)
LASSO_ALPHAS = (0.0001, 0.0003, 0.0005, 0.0007, 0.001, 0.003, 0.005, 0.01)
ELASTIC_NET_PARAM_GRID = {"alpha": (0.0003, 0.003, 0.03), "l1_ratio": (0.2, 0.5, 0.8)}


def ridge_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the ridge alpha for log price with five-fold cross-validation, then refit and save the best model."""
    houses = drop_missing(priced(records(spark, data_dir)), RIDGE_FEATURES)
    houses = houses.withColumns(
        {"log_price": F.log1p("sale_price"), "fold": F.pmod("house_id", F.lit(FOLDS))}
    )
    cv_scores = (
        ridge_leave_one_group_out(
            houses, RIDGE_FEATURES, ["log_price"], ["fold"], RIDGE_ALPHAS
        )
        .groupBy(F.col("alpha").cast("int").alias("alpha"), "fold")
        .agg(F.count("*").alias("houses"), rmse("truth", "pred").alias("rmse"))
        .groupBy("alpha")
        .agg(
            F.sum("houses").alias("n_houses"),
            F.avg("rmse").alias("rmse_mean"),
            population_std("rmse").alias("rmse_std"),
        )
    )
    all_alpha_scores = complete(cv_scores, ["alpha"], product(RIDGE_ALPHAS), n_houses=0)
    trials_df = checkpoint(
        mark_best_trial(all_alpha_scores, "rmse_mean", prefer=["alpha"])
    )
    if best_trial := trials_df.where("is_best").first():
        model = fit_ridge(
            houses,
            RIDGE_FEATURES,
            "log_price",
            best_trial.alpha,
            output="pred_log_price",
        )
        OutputStore(spark, out_dir).model("ridge_model", chain_stages(model))
    return trials_df


def lasso_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold RMSE of log price for each lasso alpha, using all imputed, derived and encoded features."""
    return _tune_regularisation(records(spark, data_dir), {"alpha": LASSO_ALPHAS})


def elastic_net_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold RMSE of log price for each combination of elastic-net alpha and L1 ratio."""
    return _tune_regularisation(records(spark, data_dir), ELASTIC_NET_PARAM_GRID)


def regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log price errors of six regressors on a 20% holdout of the houses with a sale price."""
    is_training = F.col("fold") > 0
    features_df, preprocessor = model_table(with_folds(records(spark, data_dir)))
    learners = {
        name.removeprefix("pred_"): learner for name, learner in PRICE_LEARNERS.items()
    }
    learners |= {"tree": decision_tree(REGRESSION), "forest": forest(REGRESSION)}
    models = fit_models(
        features_df.where(is_training),
        with_label_column(learners, "log_price"),
        preprocessor,
    )
    holdout_df = unpivot_by_model(
        models.transform(features_df.where(~is_training)), "log_price", list(learners)
    )
    metrics_df = regression_metrics(holdout_df, ["model_name"]).drop(
        "mse", "sign_agreement"
    )
    return rank_report(metrics_df, ["rmse", "model_name"], "model_rank")


def _tune_regularisation(
    houses: DataFrame, param_grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    features_df, preprocessor = model_table(with_folds(houses))
    trials = tune(
        features_df,
        make_learner=lambda **params: linear(**params).on(label="log_price"),
        settings=search_space(param_grid),
        folds=FOLDS,
        score=lambda prediction_col: -rmse("log_price", prediction_col),
        prepare=preprocessor,
    )
    rows = [
        (*trial.setting.values(), -trial.score, trial.score_std, trial is trials[0])
        for trial in trials
    ]
    numeric_ddl = ", ".join(
        f"{name} double" for name in (*param_grid, "rmse_mean", "rmse_std")
    )
    return create_literal_df(
        houses.sparkSession, rows, f"{numeric_ddl}, is_best boolean"
    )
