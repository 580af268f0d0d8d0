"""Test training jobs on messy data: every row gets a valid prediction and holdout metrics beat a simple baseline."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from foldwright.plans import chemistry, houses, loans, reviews, tracking
from foldwright.sources.tables import load, read_csv, write_table
from tests.support import compute_roc_auc, collect_pandas, read_pandas

pytestmark = pytest.mark.training


def rmse(y_true, y_pred):
    return np.sqrt(((y_true - y_pred) ** 2).mean())


def export(spark, data_dir, table_name, label_col, output_dir):
    df = load(spark, data_dir, table_name)
    write_table(
        df.where(df[label_col].isNotNull()), str(output_dir / "train.csv"), "csv"
    )
    write_table(
        df.where(df[label_col].isNull()).drop(label_col),
        str(output_dir / "test.csv"),
        "csv",
    )
    return str(output_dir)


def report(spark, report_dir):
    return collect_pandas(spark.read.json(str(report_dir)))


def get_holdout_rows(result, probability_cols):
    assert result[probability_cols].stack(future_stack=True).between(0, 1).all()
    assert (result.label.isna() == (result.split == "score")).all()
    assert np.allclose(
        (result.split == "holdout").groupby(result.label).mean(), 0.2, atol=0.01
    )
    return result[result.split == "holdout"]


def test_loan_payback_model(spark, messy_dir, tmp_path, any_size):
    input_dir = export(
        spark, messy_dir, "loan_applications", "loan_paid_back", tmp_path
    )
    result = collect_pandas(
        loans.payback_model(spark, input_dir, str(tmp_path / "out"))
    )
    result = result.merge(
        read_pandas(messy_dir, "loan_applications"), how="outer", validate="1:1"
    )
    holdout = get_holdout_rows(result, ["p_logistic", "p_forest", "p_boosted"])
    aucs = {
        name: compute_roc_auc(holdout.label, holdout[f"p_{name}"])
        for name in ("logistic", "forest", "boosted")
    }
    best = max(aucs, key=aucs.get)
    assert set(result.best_model) == {best} and result.p_paid.equals(
        result[f"p_{best}"]
    )
    assert aucs[best] > 0.05 + compute_roc_auc(
        holdout.label, holdout.credit_score.fillna(holdout.credit_score.median())
    )
    assert (
        read_csv(spark, str(tmp_path / "out/submission")).count()
        == result.label.isna().sum()
    )
    saved_aucs = (
        collect_pandas(spark.read.parquet(str(tmp_path / "out/holdout_scores")))
        .set_index("model_name")
        .auc
    )
    assert saved_aucs.to_dict() == pytest.approx(
        {f"p_{name}": auc for name, auc in aucs.items()}
    )


def test_loan_boosted_search(spark, data_dir, tmp_path):
    result = collect_pandas(loans.boosted_search(spark, data_dir, str(tmp_path)))
    labeled = result.dropna(subset="label")
    unlabeled = result[result.label.isna()]
    probs = labeled.pivot(index="loan_id", columns="setting_no", values="p_paid")
    assert len(probs) + len(unlabeled) == len(
        read_pandas(data_dir, "loan_applications")
    )
    assert (
        probs.shape[1] == 9
        and not probs.T.duplicated().any()
        and result.p_paid.between(0, 1).all()
    )
    by_fold = labeled.groupby(["setting_no", "fold"])[["label", "p_paid"]]
    aucs = (
        by_fold.apply(lambda group: compute_roc_auc(group.label, group.p_paid))
        .groupby("setting_no")
        .mean()
    )
    assert np.allclose(result.cv_auc, aucs[result.setting_no]) and aucs.max() >= 0.75
    assert (result.is_best == (result.setting_no == aucs.idxmax())).all()
    assert unlabeled.is_best.all() and unlabeled.fold.isna().all()
    assert result[result.setting_no == 6].iloc[0][
        ["max_depth", "learning_rate"]
    ].tolist() == [6, 0.1]
    assert len(report(spark, tmp_path / "search_trials")) == 27
    scored_df = PipelineModel.load(str(tmp_path / "boosted_model")).transform(
        load(spark, data_dir, "loan_applications")
    )
    submission_df = read_csv(
        spark, str(tmp_path / "submission"), "loan_id long, p_paid double"
    )
    assert (
        submission_df.count()
        == len(unlabeled)
        == submission_df.intersect(scored_df.select("loan_id", "p_paid")).count()
    )


def test_loan_stacked_classifier(spark, messy_dir, tmp_path):
    result = collect_pandas(loans.stacked_classifier(spark, messy_dir, str(tmp_path)))
    holdout = get_holdout_rows(result, ["p_forest", "p_boosted", "p_stacked"])
    forest_auc, boosted_auc, stacked_auc = (
        compute_roc_auc(holdout.label, holdout[name])
        for name in ("p_forest", "p_boosted", "p_stacked")
    )
    assert (result.fold.notna() == (result.split == "train")).all()
    assert stacked_auc >= max(0.72, forest_auc - 0.03, boosted_auc - 0.03)
    assert sorted(report(spark, tmp_path / "holdout_auc").auc) == pytest.approx(
        sorted([forest_auc, boosted_auc, stacked_auc])
    )
    assert (
        read_csv(spark, str(tmp_path / "submission")).count()
        == result.label.isna().sum()
    )


def test_loan_rare_default_model(spark, messy_dir, tmp_path):
    result = collect_pandas(loans.rare_default_model(spark, messy_dir, str(tmp_path)))
    assert sorted(result.loan_id) == sorted(
        read_pandas(messy_dir, "loan_applications").loan_id
    )
    holdout = get_holdout_rows(result, ["p_tuned", "p_vote"])
    assert (
        min(
            compute_roc_auc(holdout.label, holdout[name])
            for name in ("p_tuned", "p_vote")
        )
        >= 0.7
    )
    assert holdout.flagged[holdout.label == 1].mean() >= 0.4
    assert spark.read.json(str(tmp_path / "search_trials")).count() == 20


def test_loan_feature_importance(spark, messy_dir):
    result = collect_pandas(loans.feature_importance(spark, messy_dir)).set_index(
        "feature"
    )
    assert sorted(result.feature_rank) == list(range(1, 12))
    assert result.forest_importance.max() == result.boosted_importance.max() == 1
    assert (
        result.feature_rank[["employment_status", "debt_to_income_ratio"]].max()
        < result.feature_rank[["gender", "marital_status"]].min()
    )


def test_loan_classifier_comparison(spark, messy_dir):
    result = collect_pandas(loans.classifier_comparison(spark, messy_dir))
    assert len(result) == 6 and result.auc.min() > 0.55 and result.auc.max() > 0.72


def test_house_lasso_search_and_regressor_comparison(spark, messy_dir):
    target_std = np.log1p(
        read_pandas(messy_dir, "house_records").query("sale_price > 0").sale_price
    ).std()
    search = collect_pandas(houses.lasso_search(spark, messy_dir))
    comparison = collect_pandas(houses.regressor_comparison(spark, messy_dir))
    assert len(search) == 8 and search.rmse_mean[search.is_best].tolist() == [
        search.rmse_mean.min()
    ] < [0.7 * target_std]
    assert (
        comparison.sort_values("model_rank").rmse.is_monotonic_increasing
        and comparison.r2.min() > 0.3
    )


def test_elastic_net_search_tunes_alpha_and_l1_ratio(spark, data_dir):
    search = collect_pandas(houses.elastic_net_search(spark, data_dir)).set_index(
        ["alpha", "l1_ratio"]
    )
    assert search.rmse_mean.nunique() == 9 and search.index[
        search.is_best
    ].tolist() == [search.rmse_mean.idxmin()]
    assert search.rmse_mean.idxmax() == (0.03, 0.8)


def test_position_forecast_covers_all_rows_with_baseline_prediction(spark, messy_dir):
    result = collect_pandas(tracking.position_forecast(spark, messy_dir))
    baseline = collect_pandas(tracking.motion_baseline(spark, messy_dir)).dropna(
        subset=["base_x", "base_y"]
    )
    assert len(result) == len(baseline) == len(result.merge(baseline))
    assert result.pred_x.between(0, 120).all() and result.pred_y.between(0, 53.3).all()
    labeled = result.dropna(subset=["true_x", "true_y"])
    assert (
        labeled.groupby(["game_id", "play_id", "player_id"]).fold.nunique() == 1
    ).all()
    assert result.fold.count() == len(labeled)


def test_position_forecast_beats_baseline(spark, data_dir):
    """Evaluate on clean data: the messy data merges many plays into one, separating targets from their input frames."""
    labeled = collect_pandas(tracking.position_forecast(spark, data_dir)).dropna()
    errors = {
        prefix: sum(
            rmse(labeled[f"true_{axis}"], labeled[f"{prefix}_{axis}"]) ** 2
            for axis in "xy"
        )
        for prefix in ("pred", "base")
    }
    assert errors["pred"] < 0.8 * errors["base"]


def test_review_sentiment_model(spark, messy_dir):
    result = collect_pandas(reviews.sentiment_model(spark, messy_dir))
    result = result.merge(
        read_pandas(messy_dir, "order_reviews").drop_duplicates(),
        how="outer",
        validate="1:1",
    )
    holdout = get_holdout_rows(result, ["p_positive", "confidence"])
    assert compute_roc_auc(holdout.label, holdout.p_positive) >= 0.75
    assert (
        result.groupby(result.review_comment_message.fillna("").str.lower())
        .p_positive.nunique()
        .max()
        == 1
    )


def test_review_model_comparison(spark, messy_dir):
    result = collect_pandas(reviews.model_comparison(spark, messy_dir))
    holdout = get_holdout_rows(result, list(result.filter(like="pred_")))
    accuracy = holdout.filter(like="pred_").eq(holdout.label, axis=0).mean()
    majority_rate = holdout.label.value_counts(normalize=True).max()
    assert (
        len(accuracy) == 5
        and accuracy.max() > majority_rate
        and accuracy.min() >= majority_rate - 0.05
    )


def test_recursive_selection(spark, messy_dir):
    result = collect_pandas(chemistry.recursive_selection(spark, messy_dir))
    assert (
        result.dropped_in.value_counts().to_dict() == dict.fromkeys(range(1, 7), 4)
        and result.is_selected.sum() == 8
    )
    polymers = (
        read_pandas(messy_dir, "molecule_records")
        .query("family == 'polymer'")
        .dropna(subset=["descriptors", "ffv"])
    )
    x = np.nan_to_num(
        [np.pad(vector, (0, 32))[:32] for vector in polymers.descriptors],
        posinf=0,
        neginf=0,
    )
    assert (
        result.sort_values("feature_no").importance[np.ptp(x, axis=0) == 0] == 0
    ).all()


def test_recursive_selection_retains_most_explained_variance(spark, data_dir):
    result = collect_pandas(chemistry.recursive_selection(spark, data_dir))
    polymers = (
        read_pandas(data_dir, "molecule_records")
        .query("family == 'polymer'")
        .dropna(subset=["descriptors", "ffv"])
    )
    x = np.nan_to_num(
        [np.pad(vector, (0, 32))[:32] for vector in polymers.descriptors],
        posinf=0,
        neginf=0,
    )

    def compute_explained_variance(features):
        features = features - features.mean(axis=0)
        return (
            features @ np.linalg.lstsq(features, polymers.ffv - polymers.ffv.mean())[0]
        ).var()

    assert compute_explained_variance(
        x[:, result.feature_no[result.is_selected]]
    ) >= 0.7 * compute_explained_variance(x)


def test_melting_point_model(spark, messy_dir):
    records = read_pandas(messy_dir, "molecule_records").query("family == 'melting'")
    result = collect_pandas(chemistry.melting_point_model(spark, messy_dir)).merge(
        records, how="outer", validate="1:1"
    )
    train = result[result.split == "train"]
    holdout = result[result.split == "holdout"]
    assert np.isfinite(result.prediction).all() and not set(train.smiles) & set(
        holdout.smiles
    )
    assert (holdout.prediction - holdout.measured).abs().mean() < 0.7 * (
        train.measured.median() - holdout.measured
    ).abs().mean()


def test_polymer_property_model(spark, data_dir, tmp_path):
    records = read_pandas(data_dir, "molecule_records").query("family == 'polymer'")
    result = collect_pandas(
        chemistry.property_model(spark, data_dir, str(tmp_path))
    ).merge(records)
    assert len(result) == 5 * len(records) and np.isfinite(result.prediction).all()
    assert result.groupby("smiles", dropna=False).fold.nunique().max() == 1
    for _, group in result.dropna(subset="measured").groupby("property_name"):
        assert (group.prediction - group.measured).abs().mean() < 0.85 * (
            group.measured.median() - group.measured
        ).abs().mean()
    assert collect_pandas(read_csv(spark, str(tmp_path / "submission"))).shape == (
        (records.source_file == "test.csv").sum(),
        6,
    )


def test_reaction_yields_are_invariant_to_solvent_order(spark, messy_dir, tmp_path):
    targets = ["sm", "product_2", "product_3"]
    runs = read_pandas(messy_dir, "reaction_runs")
    unlabeled = runs[runs[targets].isna().any(axis=1)]
    swapped = unlabeled.rename(
        columns={"solvent_a_name": "solvent_b_name", "solvent_b_name": "solvent_a_name"}
    )
    swapped = swapped.assign(
        run_id=-unlabeled.run_id, solvent_b_pct=100 - unlabeled.solvent_b_pct.fillna(0)
    )
    pd.concat([runs, swapped]).to_parquet(
        tmp_path / "reaction_runs.parquet", index=False
    )
    write_table(
        load(spark, messy_dir, "molecule_records"),
        str(tmp_path / "molecule_records.parquet"),
    )

    predictions = (
        collect_pandas(chemistry.yield_model(spark, str(tmp_path)))
        .set_index("run_id")
        .filter(like="pred_")
    )
    assert np.allclose(predictions.sum(axis=1), 1)
    assert np.allclose(
        predictions.loc[unlabeled.run_id], predictions.loc[swapped.run_id]
    )
    labeled = runs.set_index("run_id")[targets].dropna()
    assert np.abs(
        predictions.loc[labeled.index].to_numpy() - labeled.to_numpy()
    ).mean() < 0.6 * (labeled - labeled.mean()).abs().mean(axis=None)
