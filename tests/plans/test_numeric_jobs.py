"""Test jobs with no SQL equivalent against NumPy and pandas reference implementations or documented invariants."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from foldwright.learning.inference import LinearHead
from foldwright.plans import (
    chemistry,
    embeddings,
    houses,
    loans,
    reviews,
    scoring,
    tracking,
)
from foldwright.plans.houses.searches import RIDGE_ALPHAS, RIDGE_FEATURES
from foldwright.plans.loans.features import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from foldwright.sources.tables import read_csv
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_pandas,
    read_pandas,
    read_rows,
    get_tables_dir,
)


def ridge_predictions(train_x, train_y, test_x, alpha):
    centered = train_x - train_x.mean(axis=0)
    coefficients = np.linalg.solve(
        centered.T @ centered + alpha * np.eye(centered.shape[1]), centered.T @ train_y
    )
    return (test_x - train_x.mean(axis=0)) @ coefficients + train_y.mean()


def test_ridge_search_and_saved_model_match_reference(
    spark, table, messy_dir, tmp_path
):
    valid_rows = (
        read_pandas(messy_dir, "house_records")
        .query("sale_price > 0")
        .dropna(subset=RIDGE_FEATURES)
    )
    x = valid_rows[list(RIDGE_FEATURES)].to_numpy(float)
    y = np.log1p(valid_rows.sale_price.to_numpy())
    folds = valid_rows.house_id % 5
    scores = {}
    for alpha in RIDGE_ALPHAS:
        errors = [
            ridge_predictions(x[folds != k], y[folds != k], x[folds == k], alpha)
            - y[folds == k]
            for k in range(5)
        ]
        fold_rmses = [math.sqrt(np.mean(error**2)) for error in errors]
        scores[alpha] = statistics.fmean(fold_rmses), statistics.pstdev(fold_rmses)
    best_alpha = min(scores, key=scores.get)
    expected = [
        (alpha, len(valid_rows), *score, alpha == best_alpha)
        for alpha, score in scores.items()
    ]
    assert_same_rows(houses.ridge_search(spark, messy_dir, str(tmp_path)), expected)
    house_df = table(
        ", ".join(f"{name} double" for name in RIDGE_FEATURES), x[:1].tolist()
    )
    scored_row = (
        PipelineModel.load(str(tmp_path / "ridge_model")).transform(house_df).first()
    )
    assert scored_row.pred_log_price == pytest.approx(
        ridge_predictions(x, y, x[0], best_alpha)
    )


def test_ramp_validation(spark, messy_dir, any_size):
    feature_cols = ["temperature", "residence_time", "solvent_b_pct"]
    targets = ["sm", "product_2", "product_3"]
    runs = (
        read_pandas(messy_dir, "reaction_runs")
        .fillna({"solvent_b_pct": 0})
        .dropna(subset=feature_cols + targets)
    )
    ramps = list(zip(runs.solvent_a_name, runs.solvent_b_name, strict=True))
    x = runs[feature_cols].to_numpy()
    expected = []
    for fold, ramp in enumerate(
        sorted(
            set(ramps), key=lambda pair: [(name is not None, name) for name in pair]
        ),
        1,
    ):
        is_holdout = np.array([pair == ramp for pair in ramps])
        for target in targets:
            y = runs[target].to_numpy()
            error = (
                ridge_predictions(
                    x[~is_holdout], y[~is_holdout], x[is_holdout], 1
                ).clip(0, 1)
                - y[is_holdout]
            )
            sizes = int((~is_holdout).sum()), int(is_holdout.sum())
            expected.append(
                (
                    fold,
                    target,
                    *ramp,
                    *sizes,
                    float(np.abs(error).mean()),
                    math.sqrt(np.mean(error**2)),
                )
            )
    assert_same_rows(chemistry.ramp_validation(spark, messy_dir), expected)


def test_fourier_features_approximate_rbf_kernel(spark, messy_dir):
    records = read_pandas(messy_dir, "molecule_records").dropna(subset="descriptors")
    result = collect_pandas(chemistry.fourier_features(spark, messy_dir)).merge(
        records, how="outer", validate="1:1"
    )
    x = np.nan_to_num(
        [np.pad(vector, (0, 32))[:32] for vector in result.descriptors],
        posinf=0,
        neginf=0,
    )
    features = np.stack(result.features)
    kernel = np.exp(
        -0.1 * ((x**2).sum(axis=1)[:, None] + (x**2).sum(axis=1) - 2 * x @ x.T)
    )
    assert features.shape[1] == 300 and np.abs(features).max() <= math.sqrt(2 / 300)
    assert np.abs(features @ features.T - kernel).mean() < 0.06
    assert np.abs(features @ features.T - kernel)[kernel > 0.3].mean() < 0.06
    assert len(np.unique(features, axis=0)) == len(np.unique(x, axis=0))


def test_stratified_folds(spark, messy_dir, any_size):
    result = collect_pandas(loans.stratified_folds(spark, messy_dir))
    assert set(result.loan_id) == set(
        read_pandas(messy_dir, "loan_applications")
        .dropna(subset="loan_paid_back")
        .loan_id
    )
    assert (result.fold.isna() == (result.split == "holdout")).all()
    assert (
        abs(result.loan_id.corr(result.fold)) < 0.1
        and abs(result.loan_id.corr(result.fold.isna())) < 0.1
    )
    for _, group in result.groupby("label"):
        sizes = group.fold.value_counts()
        assert (
            group.fold.isna().sum() == (len(group) + 2) // 5
            and len(sizes) == 5
            and sizes.max() - sizes.min() <= 1
        )
        assert np.allclose(group.class_weight, len(result) / (2 * len(group)))


def test_seeded_sample_returns_all_labeled_rows_of_small_table(spark, messy_dir):
    result = loans.seeded_sample(spark, messy_dir)
    labeled = [
        row
        for row in read_rows(messy_dir, "loan_applications")
        if row["loan_paid_back"] is not None
    ]
    assert_same_rows(
        result, [[row[name] for name in result.columns] for row in labeled]
    )


def test_seeded_sample_of_large_table_is_uniform_and_deterministic(spark):
    input_dir = get_tables_dir("sf0.1")
    first, second = (
        collect_pandas(loans.seeded_sample(spark, input_dir)) for _ in range(2)
    )
    labeled_ids = (
        read_pandas(input_dir, "loan_applications")
        .dropna(subset="loan_paid_back")
        .loan_id.sort_values()
    )
    assert first.loan_id.nunique() == len(first) == 10_000 and set(
        first.loan_id
    ) == set(second.loan_id) < set(labeled_ids)
    sample_rates = [
        chunk.mean()
        for chunk in np.array_split(labeled_ids.isin(first.loan_id).to_numpy(), 5)
    ]
    assert np.allclose(sample_rates, 10_000 / len(labeled_ids), atol=0.03)


def test_model_matrix_one_hot_encodes_labeled_levels_and_drops_first(
    spark, data_dir, tmp_path
):
    result = (
        collect_pandas(loans.model_matrix(spark, data_dir, str(tmp_path)))
        .set_index("loan_id")
        .sort_index()
    )
    result.columns = result.columns.str.replace(r"#\d+$", "", regex=True)
    applications = (
        read_pandas(data_dir, "loan_applications").set_index("loan_id").sort_index()
    )
    labeled = applications.dropna(subset="loan_paid_back")
    levels = [
        (name, level)
        for name in CATEGORICAL_COLUMNS
        for level in sorted(labeled[name].dropna().unique())[1:]
    ]
    assert set(result.columns) == {
        "loan_paid_back",
        *NUMERIC_COLUMNS,
        *map("=".join, levels),
    }
    assert all(
        (result[f"{name}={level}"] == (applications[name] == level)).all()
        for name, level in levels
    )
    duplicate_count = (
        spark.read.json(str(tmp_path / "refiled_applications")).first().n_repeated
    )
    assert (
        duplicate_count
        == applications.duplicated([*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]).sum()
        > 0
    )


def test_selects_highest_variance_descriptors(spark, table, tmp_path):
    rows = [(1, [1.0, 0.0, 5.0, 7.0]), (2, [2.0, 90.0, 5.0, -7.0]), (3, None)]
    table("record_id long, descriptors array<double>", rows).write.parquet(
        str(tmp_path / "molecule_records.parquet")
    )
    assert_same_rows(
        chemistry.varying_descriptors(spark, str(tmp_path), k=2),
        [(1, [0.0, 7.0]), (2, [90.0, -7.0])],
    )


def test_score_biomass_uses_saved_model_and_writes_submission(spark, table, tmp_path):
    vectors_df = table(
        "vec_id long, embedding array<float>",
        [(1, [1.0, 2.0]), (2, None), (3, [math.nan, 1.0])],
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    head = LinearHead(
        ["green", "dead"], np.array([1.0, 2.0]), np.array([[3.0, 0.5], [0.0, -4.0]])
    )
    head.save(spark, str(tmp_path / "model"))
    result = embeddings.score_biomass(
        spark, str(tmp_path), str(tmp_path / "model"), str(tmp_path / "out")
    )
    expected = {
        "1__green": 5.0,
        "1__dead": 0.0,
        "2__green": 1.0,
        "2__dead": 2.0,
        "3__green": 1.5,
        "3__dead": 0.0,
    }
    assert_same_rows(result.select("sample_id", "prediction"), expected.items())
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out/submission")), expected.items()
    )


def test_minority_oversample_interpolates_between_nearest_neighbors(
    spark, messy_dir, any_size
):
    numeric_cols = list(NUMERIC_COLUMNS)
    valid_rows = (
        read_pandas(messy_dir, "loan_applications")
        .dropna(subset=[*numeric_cols, "loan_paid_back"])
        .set_index("loan_id")
    )
    minority = valid_rows[valid_rows.loan_paid_back == 0][numeric_cols]
    result = collect_pandas(loans.minority_oversample(spark, messy_dir))
    assert sorted(result.sample_no) == list(
        range(1, 4 * (len(valid_rows) - len(minority)) // 5 - len(minority) + 1)
    )
    assert (result.loan_paid_back == 0).all() and (
        result.base_id != result.neighbor_id
    ).all()
    base = minority.loc[result.base_id].to_numpy()
    neighbor = minority.loc[result.neighbor_id].to_numpy()
    assert np.allclose(
        result[numeric_cols], base + result[["gap"]].to_numpy() * (neighbor - base)
    )
    scale = valid_rows[numeric_cols].std(ddof=0).to_numpy()
    fifth_nearest = np.sort(
        np.linalg.norm((base[:, None] - minority.to_numpy()) / scale, axis=2), axis=1
    )[:, 5]
    assert (
        np.linalg.norm((base - neighbor) / scale, axis=1) <= fifth_nearest + 1e-12
    ).all()
    assert result.gap.between(0, 1).all() and abs(result.gap.mean() - 0.5) < 0.05
    assert result.base_id.nunique() > 0.8 * len(minority)


def test_approx_profile_is_within_error_bounds(spark, messy_dir):
    input_frames = (
        read_pandas(messy_dir, "tracking_frames")
        .query("phase == 'input'")
        .fillna({"player_role": "<null>"})
    )
    groups = (
        input_frames.melt(["player_role", "player_id"], ["s", "a"], "measure")
        .dropna()
        .groupby(["player_role", "measure"])
    )
    result = collect_pandas(tracking.approx_profile(spark, messy_dir)).fillna(
        {"player_role": "<null>"}
    )
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        group = groups.get_group((row.player_role, row.measure))
        assert (
            row.n_values,
            row.min_value,
            row.max_value,
            row.mean_value,
        ) == pytest.approx(group.value.agg(["count", "min", "max", "mean"]).tolist())
        assert abs(row.n_players - group.player_id.nunique()) <= max(
            0.05 * group.player_id.nunique(), 1
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (group.value < estimate).sum() <= (quantile + 0.01) * len(group) + 1
            assert (group.value <= estimate).sum() >= (quantile - 0.01) * len(group) - 1


def test_review_text_clean(spark, messy_dir):
    messages = {
        (row["review_id"], row["order_id"]): row["review_comment_message"]
        for row in read_rows(messy_dir, "order_reviews")
    }
    expected = [
        (
            *key,
            len(text or ""),
            len(brute_force.words(text)),
            brute_force.clean_message(text),
        )
        for key, text in messages.items()
    ]
    assert_same_rows(reviews.text_clean(spark, messy_dir), expected)


@pytest.fixture(scope="module")
def translations(messy_dir):
    outputs = (
        pd.DataFrame(read_rows(messy_dir, "model_outputs"))
        .query("task == 'translation'")
        .sort_values("output_id")
    )
    return list(
        outputs.groupby(["item_id", "target_name", "model_name"])
        .tail(1)
        .sort_values("model_name")
        .itertuples()
    )


def test_translation_bleu(spark, messy_dir, translations):
    scores_by_model = defaultdict(list)
    for row in translations:
        if row.truth_text is not None:
            scores_by_model[row.model_name].append(
                brute_force.bleu(row.truth_text, row.pred_text)
            )
    expected = [
        (
            model,
            len(scores),
            scores.count(0),
            statistics.fmean(scores),
            statistics.pstdev(scores),
        )
        for model, scores in scores_by_model.items()
    ]
    assert_same_rows(scoring.translation_bleu(spark, messy_dir), expected)


def test_translation_candidate_pick(spark, messy_dir, translations):
    def select_candidates(rows):
        texts = [row.pred_text for row in rows]
        median_word_count = statistics.median(
            len(brute_force.words(text)) for text in texts
        )
        scored = [
            (brute_force.bleu(row.truth_text, row.pred_text), row.pred_text)
            for row in rows
            if row.truth_text is not None
        ]
        by_bleu = next(
            (text for score, text in scored if score >= max(scored)[0] - 1e-9), None
        )
        by_median = min(
            texts,
            key=lambda text: abs(len(brute_force.words(text)) - median_word_count),
        )
        return (
            len(texts),
            texts[0],
            max(texts, key=Counter(texts).get),
            max(texts, key=len),
            min(texts, key=len),
            by_median,
            by_bleu,
        )

    candidates = defaultdict(list)
    for row in translations:
        if row.pred_text is not None:
            candidates[row.item_id, row.target_name].append(row)
    assert_same_rows(
        scoring.translation_candidate_pick(spark, messy_dir),
        [(*key, *select_candidates(rows)) for key, rows in candidates.items()],
    )
