"""Tests for learners, cross-validation, blending and inference on synthetic data with known signals."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from foldwright.learning import estimators, metrics, ridge, translation
from foldwright.learning.estimators import CLASSIFICATION, REGRESSION, fit_models
from foldwright.learning.stages import TableEncoder, ZeroFillAssembler
from foldwright.learning.text import FeatureUnion, TfidfFeatures, fit_text_models
from foldwright.runtime import checkpoint
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    collect_pandas,
    collect_rows,
)

PASSAGE_SCHEMA = "id int, text string, language string"


@pytest.fixture(scope="module")
def planted(table):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 400))
    y = 30 * a - 20 * b + 5 + noise
    return table(
        "id int, a double, b double, y double, label int",
        zip(range(400), a, b, y, map(int, y > 5), strict=True),
    )


def test_ridge_and_lasso_satisfy_optimality_conditions(planted):
    pdf = collect_pandas(planted)
    x = pdf[["a", "b"]] - pdf[["a", "b"]].mean()
    y = pdf.y - pdf.y.mean()
    expected = np.linalg.solve(x.T @ x + 100 * np.eye(2), x.T @ y)
    features_df = ZeroFillAssembler.of(inputs=["a", "b"], output="features").transform(
        planted
    )
    models = fit_models(
        features_df,
        {
            "ridge": estimators.ridge(100).on(label="y"),
            "lasso": estimators.linear(2.0).on(label="y"),
        },
    )
    assert np.allclose(
        estimators.get_fitted_model(models, "ridge").coefficients, expected
    )
    assert np.allclose(
        list(ridge.fit_ridge(planted, ["a", "b"], "y", 100).state["slopes"].values()),
        expected,
    )
    residuals = (
        y - x @ estimators.get_fitted_model(models, "lasso").coefficients.toArray()
    )
    assert np.allclose(x.T @ residuals / len(y), [2, -2], atol=1e-2)


def test_reloaded_model_gives_same_predictions_from_raw_columns(planted, tmp_path):
    learners = {
        "logistic": estimators.logistic(maxIter=10),
        "tree": estimators.decision_tree(CLASSIFICATION, depth=4),
        "constant": estimators.forest(REGRESSION).on(label="flat"),
        "untaught": estimators.logistic().on(label="unknown"),
    }
    train_df = planted.withColumns(
        {"flat": F.lit(3.0), "unknown": F.lit(None).cast("int")}
    )
    models = fit_models(train_df, learners, TableEncoder(["a", "b"]))
    models.save(str(tmp_path / "model"))
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(planted),
        collect_rows(models.transform(planted)),
    )
    scored_pdf = collect_pandas(models.transform(planted))
    assert list(scored_pdf.columns) == [*planted.columns, *learners]
    assert (scored_pdf.constant == 3).all()
    assert (scored_pdf.untaught == 0.5).all()
    assert all(
        ((scored_pdf[name] > 0.5) == scored_pdf.label).mean() > 0.9
        for name in ("logistic", "tree")
    )


def test_models_fit_high_cardinality_categorical_feature(table):
    effects = np.random.default_rng(0).normal(size=300)
    df = table(
        "id int, c string, y double",
        [(n, f"level {n % 300}", effects[n % 300]) for n in range(3600)],
    )
    learners = {
        "ridge": estimators.ridge(0.1),
        "tree": estimators.decision_tree(REGRESSION),
    }
    encoder = TableEncoder([], ["c"], target="y")
    models = fit_models(
        df.where("id < 3000"), estimators.with_label_column(learners, "y"), encoder
    )
    holdout_pdf = collect_pandas(models.transform(df.where("id >= 3000")))
    assert all(
        ((holdout_pdf[name] - holdout_pdf.y) ** 2).mean() < 0.05 * holdout_pdf.y.var()
        for name in learners
    )


def test_svm_auc_matches_auc_of_raw_margins(planted):
    noisy_df = planted.withColumn(
        "label", (F.col("y") > 5 + (F.col("id") % 7 - 3) * 15).cast("int")
    )
    features_df = ZeroFillAssembler.of(inputs=["a", "b"], output="features").transform(
        noisy_df
    )
    models = fit_models(features_df, {"svm": estimators.linear_svm()})
    svm = estimators.get_fitted_model(models, "svm")
    scored_df = models.transform(features_df).drop("features")
    pdf = collect_pandas(scored_df)
    margins = pdf[["a", "b"]] @ svm.coefficients.toArray() + svm.intercept
    assert ((pdf.svm > 0.5) == (margins > 0)).all()
    assert metrics.auc(scored_df, [], "label", "svm").first().auc == pytest.approx(
        compute_roc_auc(pdf.label, margins)
    )


def test_ridge_leave_one_group_out_predicts_null_for_single_group(planted):
    predictions_df = ridge.ridge_leave_one_group_out(
        planted.withColumn("g", F.lit(1)), ["a"], ["y"], ["g"], [1.0]
    )
    assert collect_rows(predictions_df.select("n_train", "pred").distinct()) == [
        (0, None)
    ]


def test_auc_gives_half_credit_to_tied_scores(table, any_size):
    df = table(
        "truth int, pred double",
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (2, 0.3), (1, None)],
    )
    assert collect_rows(metrics.classification_metrics(df)) == [
        (1, 0, 1, 2, 0.75, 1, 0.5, 2 / 3, 0.875)
    ]
    assert collect_rows(metrics.auc(df.where("truth = 0"))) == [(2, None)]


def test_translate_selects_lexicon_by_language(table):
    lexicon = table(
        "language string, word string, translation string",
        [("x", "a", "one"), ("y", "a", "two")],
    )
    df = table(
        PASSAGE_SCHEMA,
        [(1, '"A, b!"', "x"), (2, "a ...", "y"), (3, "a  b", "other"), (4, "a", None)],
    )
    translated_df = translation.translate(df, ["id"], "text", lexicon).select(
        "id", "translation"
    )
    assert_same_rows(
        translated_df, [(1, '"one, b!"'), (2, "two ..."), (3, "a  b"), (4, "a")]
    )


def test_fit_lexicon_recovers_known_word_mapping(table):
    rng = np.random.default_rng(1)
    sentences = [rng.integers(30, size=rng.integers(1, 12)) for _ in range(400)]
    pairs = [
        (
            "x",
            " ".join(f"s{word}" for word in sentence),
            " ".join(f"T{word}" for word in sentence) + ".",
        )
        for sentence in sentences
    ]
    lexicon = translation.fit_lexicon(
        table(
            "language string, source string, target string",
            [*pairs, ("x", "s1", ""), ("x", None, "t")],
        )
    )
    test_df = table(
        PASSAGE_SCHEMA,
        [(1, "S7 s29, name s7", "x"), (2, "s7", "english"), (3, None, "x")],
    )
    translated_df = translation.translate(test_df, ["id"], "text", lexicon).drop(
        "text", "language"
    )
    assert_same_rows(
        translated_df, [(1, "t7 t29, name t7", 0.25), (2, "s7", None), (3, None, None)]
    )


def test_fit_lexicon_does_not_truncate_large_vocabulary(spark, table, any_size):
    pairs_df = spark.range(60_000).selectExpr(
        "'x' AS language", "'s' || id AS source", "'t' || id AS target"
    )
    word_ids = range(0, 60_000, 7)
    passage_df = table(
        PASSAGE_SCHEMA, [(1, " ".join(f"s{word_id}" for word_id in word_ids), "x")]
    )
    (row,) = translation.translate(
        passage_df, ["id"], "text", translation.fit_lexicon(pairs_df)
    ).collect()
    assert row.translation.split() == [f"t{word_id}" for word_id in word_ids]


def test_fit_on_precomputed_terms_matches_fit_on_raw_text(table):
    texts = [
        ("good fast shop", 1),
        ("good price", 1),
        ("broken slow shop", 0),
        ("broken box", 0),
        (None, 0),
        ("", 1),
    ]
    train_df = table("text string, label int", texts * 5)
    learners = {"chance": estimators.logistic()}
    features = TfidfFeatures("text")
    scored_df = fit_text_models(train_df, learners, features).transform(train_df)
    assert scored_df.columns == ["text", "label", "chance"]
    assert_same_rows(
        scored_df,
        collect_rows(fit_models(train_df, learners, features).transform(train_df)),
        tolerance=1e-6,
    )
    assert all(
        (probability > 0.5) == label
        for text, label, probability in collect_rows(scored_df)
        if text
    )


def test_feature_union_on_precomputed_terms_supports_single_and_combined_blocks(table):
    texts = [
        ("good fast shop", 1),
        ("good price", 1),
        ("broken slow shop", 0),
        ("broken box", 0),
        (None, 0),
    ]
    train_df = table("text string, label int", texts * 3)
    features = FeatureUnion(
        [
            TfidfFeatures("text", output="words"),
            TfidfFeatures("text", "char", [3], output="chars"),
        ]
    )
    learners = {
        "on_words": estimators.naive_bayes().on(features="words"),
        "on_all": estimators.naive_bayes(),
    }
    scored_df = fit_text_models(train_df, learners, features).transform(train_df)
    assert scored_df.columns == ["text", "label", *learners]
    assert_same_rows(
        scored_df,
        collect_rows(fit_models(train_df, learners, features).transform(train_df)),
    )
