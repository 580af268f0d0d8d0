"""Test jobs on small synthetic inputs against hand-computed expected results."""

from datetime import date, datetime
from math import log, nan, sqrt

import pytest

from foldwright.plans import (
    commerce,
    corpus,
    defects,
    intake,
    loans,
    packing,
    reviews,
    scoring,
    tracking,
)
from foldwright.sources import schemas
from foldwright.sources.tables import read_csv
from tests.support import assert_same_rows

OUTPUT_LOG_SCHEMA = (
    "output_id long, task string, item_id long, target_name string, model_name string"
)
MASK_SCHEMA = "image_id string, class_id int, origin string, encoded_pixels string"


@pytest.fixture
def store(table, tmp_path):
    def write_parquet(name, schema, rows):
        table(schema, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_parquet


@pytest.fixture
def logged(store):
    """Return a function that writes one task's (item, target, model, *fields) rows. Later rows are newer."""

    def write_model_outputs(task, rows, fields="truth double, pred double"):
        return store(
            "model_outputs",
            f"{OUTPUT_LOG_SCHEMA}, {fields}",
            [(i, task, *row) for i, row in enumerate(rows)],
        )

    return write_model_outputs


@pytest.fixture
def shop_dir(store):
    orders = [
        (1, 10, 50_000.0, datetime(2020, 1, 31), "1-URGENT"),
        (2, 10, 50_000.5, datetime(2020, 1, 1), "2-HIGH"),
        (3, 99, nan, datetime(2020, 1, 15), "1-urgent"),
        (4, None, 100_000.0, None, "1-URGENT"),
    ]
    line_items = [
        (1, 100.0, 0.1),
        (1, 100.0, 0.1),
        (2, None, 0.5),
        (3, 10.0, None),
        (7, 1000.0, 0.0),
        (None, 5.0, 0.0),
    ]
    store(
        "lineitem", "l_orderkey long, l_extendedprice double, l_tax double", line_items
    )
    store(
        "customer",
        "c_custkey long, c_nationkey int, c_mktsegment string",
        [(10, 0, "A"), (11, 0, "B")],
    )
    store("nation", "n_nationkey int, n_name string", [(0, "PERU")])
    fields = "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"
    return store("orders", f"o_orderkey long, o_custkey long, {fields}", orders)


@pytest.fixture
def masks_dir(store):
    """Write sample defect masks. The first has overlapping runs that wrap from one column into the next."""
    rows = [("a", 1, "annotator", "256 4 255 3"), ("a", 1, "network", "258 4")]
    rows += [("a", 2, "annotator", "1 2 3"), ("a", 2, "network", "409600 9")]
    return store("defect_masks", MASK_SCHEMA, rows + rows)


def january_date(day):
    return datetime(2024, 1, day)


def test_class_report_handles_tied_models_and_empty_class(spark, store):
    cases = {
        "a": [(1, 0.9), (1, 0.5), (0, 0.1), (0, 0.2)],
        "b": [(1, 0.9)] * 3 + [(1, 0.1)],
        "c": [(0, 0.0), (2, 0.9)],
    }
    rows = [
        (item, "diabetes", item, "y", model, *case)
        for model in cases
        for item, case in enumerate(cases[model])
    ]
    input_dir = store(
        "model_outputs",
        f"{OUTPUT_LOG_SCHEMA}, truth double, pred double",
        [*rows, (-1, "diabetes", 0, "y", "c", 0, 1)],
    )
    report = {
        (row[0], row[1]): row[2:]
        for row in scoring.classifier_class_report(spark, input_dir).collect()
    }
    assert len(report) == 12
    assert report["a", "negative"] == pytest.approx((2, 2 / 3, 1, 0.8, 0.75, 2.5))
    assert report["a", "macro"] == pytest.approx((4, 5 / 6, 0.75, 11 / 15, 0.75, 2.5))
    assert report["b", "weighted"] == pytest.approx((4, 1, 0.75, 6 / 7, 0.75, 2.5))
    assert report["c", "positive"] == (0, 0, 0, 0, 1, 1)


def test_exports_smallest_eligible_layout_with_exact_rounding(spark, store, tmp_path):
    layouts = {
        (1, "roomy"): {"002_0": ("0", "0", "0"), "002_1": ("5", "0", "0")},
        (1, "tight"): {
            "002_0": ("s-0.0000001", "s0.0078125", "s0.35"),
            "002_1": ("s1", "-0", "720.25"),
        },
        (1, "twin"): {
            "002_0": ("s0", "s0.0078125", "s0.35"),
            "002_1": ("s1", "-0", "720.25"),
        },
        (1, "piled"): {"002_0": ("0", "0", "0"), "002_1": ("0.1", "0", "0")},
        (1, "short"): {"002_0": ("0", "0", "0")},
        (2, "garbled"): {"001_0": ("s1e3", "0", "0")},
        (2, "padded"): {"001_00": ("0", "0", "0")},
    }
    rows = [
        (0, "packing", item, piece_id, model, placement)
        for (item, model), layout in layouts.items()
        for piece_id, placement in layout.items()
    ]
    input_dir = store(
        "model_outputs",
        f"{OUTPUT_LOG_SCHEMA}, placement struct<x string, y string, deg string>",
        rows,
    )
    expected = [
        (1, "002_0", "tight", "s-0.000000", "s0.007812", "s0.3"),
        (1, "002_1", "tight", "s1.000000", "s-0.000000", "s720.2"),
    ]
    assert_same_rows(
        packing.submission_export(spark, input_dir, str(tmp_path / "out")).drop("side"),
        expected,
    )
    reasons = [(1, "piled", "overlapping pieces"), (1, "short", "wrong piece ids")]
    reasons += [
        (2, "garbled", "unreadable placement"),
        (2, "padded", "wrong piece ids"),
    ]
    assert_same_rows(read_csv(spark, str(tmp_path / "out/ineligible_layouts")), reasons)
    assert_same_rows(read_csv(spark, str(tmp_path / "out/unsolved_items")), [(2,)])
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out/submission")),
        [row[:2] + row[3:] for row in expected],
    )


def test_field_coercion_requires_exact_format_match(spark, store, tmp_path):
    dates = ["2018-11-04 00:30:00", "2023-02-29 10:00:00", None, ""]
    review_rows = [(str(i), "order", text) for i, text in enumerate(dates)]
    store(
        "order_reviews",
        "review_id string, order_id string, review_creation_date string",
        review_rows + review_rows,
    )
    measurements = [
        ("input", "-1.5", "6-1.5"),
        ("input", "5.", "6-.5"),
        ("input", " 7", None),
        ("output", "9", "9-9"),
    ]
    key_fields = "game_id long, play_id long, player_id long, frame_id int"
    frames = [
        (1, 1, 1, frame_id, *values) for frame_id, values in enumerate(measurements)
    ]
    input_dir = store(
        "tracking_frames",
        f"{key_fields}, phase string, player_weight string, player_height string",
        frames,
    )
    expected = [
        ("review_creation_date", dates[0], "ok", None, datetime(2018, 11, 4, 0, 30), 1),
        ("review_creation_date", dates[1], "invalid", None, None, 1),
        ("review_creation_date", "", "missing", None, None, 2),
        ("player_weight", "-1.5", "ok", -1.5, None, 1),
        ("player_weight", "5.", "invalid", 200.0, None, 1),
        ("player_weight", " 7", "invalid", 200.0, None, 1),
        ("player_height", "6-1.5", "ok", 73.5, None, 1),
        ("player_height", "6-.5", "invalid", 72.0, None, 1),
        ("player_height", "", "missing", 72.0, None, 1),
    ]
    assert_same_rows(
        intake.field_coercion(spark, input_dir, str(tmp_path / "out")), expected
    )
    typed_df = spark.read.parquet(str(tmp_path / "out/typed_frames")).select(
        "player_weight", "player_height"
    )
    assert_same_rows(typed_df, [(-1.5, 73.5), (200.0, 72.0), (200.0, 72.0)])
    counts = [
        ("player_height", 1, 1, 1),
        ("player_weight", 1, 2, 0),
        ("review_creation_date", 1, 1, 2),
    ]
    assert_same_rows(spark.read.json(str(tmp_path / "out/coercion_report")), counts)


def test_revenue_counts_each_payment_once_and_keeps_null_months_and_nations(
    spark, shop_dir
):
    expected = [
        (date(2020, 1, 1), "PERU", 2, 1, 100_000.5, 220.0, 50_000.25),
        (date(2020, 1, 1), None, 1, 1, 0.0, 10.0, 0.0),
        (None, None, 1, 0, 100_000.0, 0.0, 100_000.0),
    ]
    assert_same_rows(commerce.monthly_revenue(spark, shop_dir), expected)


def test_key_audit_finds_unmatched_keys_on_both_sides(spark, shop_dir):
    expected = [
        ("order_items", 4, 4, 3, 1, 1, 4, 1),
        ("customer_orders", 2, 2, 1, 1, 1, 2, 1),
    ]
    assert_same_rows(commerce.key_audit(spark, shop_dir), expected)


def test_basket_averages_exclude_orders_without_line_items(spark, shop_dir):
    assert_same_rows(
        commerce.headline_figures(spark, shop_dir),
        [(4, 2, 200_000.5, 20.0, 3, 230 / 3, 4 / 3, 50.0)],
    )


def test_value_bands_have_inclusive_upper_bound(spark, shop_dir):
    expected = [
        ("0-50", 1, 1, 50_000.0, 50_000.0, None, 50_000.0, 50_000.0, "1-URGENT"),
        (
            "50-100",
            2,
            1,
            150_000.5,
            75_000.25,
            49_999.5 / sqrt(2),
            50_000.5,
            100_000.0,
            "1-URGENT",
        ),
        *(
            (band, 0, 0, 0.0, None, None, None, None, "N/A")
            for band in ("100-200", "200-500", "500-1000", "1000+")
        ),
    ]
    assert_same_rows(commerce.value_bands(spark, shop_dir), expected)


def test_score_at_threshold_is_negative_and_ties_get_half_credit_in_auc(spark, logged):
    cases = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.7), (0, 0.1), (2, 0.9), (1, nan)]
    rows = [(item, "y", "a", *case) for item, case in enumerate(cases)]
    input_dir = logged(
        "diabetes", [(0, "y", "a", 1, 0.0), *rows, (0, "y", "b", 0, 0.2)]
    )
    metrics = [
        ("a", 1, 1, 1, 2, 0.6, 0.5, 0.5, 0.5, 0.75),
        ("b", 0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(scoring.classifier_metrics(spark, input_dir), metrics)
    curve = [
        (0.9, 1, 0, 0.5, 0.0),
        (0.7, 1, 1, 0.5, 1 / 3),
        (0.5, 2, 2, 1.0, 2 / 3),
        (0.1, 2, 3, 1.0, 1.0),
    ]
    points = [*(("a", *point) for point in curve), ("b", 0.2, 0, 1, None, 1.0)]
    assert_same_rows(scoring.classifier_roc_curve(spark, input_dir), points)


def test_biomass_r2_uses_latest_run_and_pivot_averages_all_runs(spark, logged):
    rows = [
        (1, "green", "m", 10, 20),
        (1, "green", "m", 10, 12),
        (1, "total", "m", 40, 36),
        (1, "Dead", "m", 1, 9),
    ]
    input_dir = logged("biomass", rows)
    assert_same_rows(
        scoring.biomass_weighted_r2(spark, input_dir),
        [("m", 2, 35.0, 8.4, 75.0, 0.888)],
    )
    assert_same_rows(
        scoring.biomass_wide_table(spark, input_dir),
        [(1, "m", 3, 16.0, None, None, None, 36.0)],
    )


def test_weighted_mae_upweights_narrow_ranges_and_ignores_unlabeled_properties(
    spark, logged
):
    rows = [
        (item, "tg", "m", truth, truth + 1) for item, truth in enumerate([0, 1, 2, 10])
    ]
    rows += [
        (item, "ffv", "m", truth, truth - 0.5)
        for item, truth in enumerate([0, 0, 0, 2.5])
    ]
    expected = [
        ("tg", 4, 1.0, 10.0, 0.6),
        ("ffv", 4, 0.5, 2.5, 2.4),
        ("rg", 0, None, None, 0.0),
    ]
    result = scoring.polymer_weighted_mae(
        spark, logged("polymer", [*rows, (0, "rg", "m", None, 1)])
    )
    assert_same_rows(result, [("m", *row, 1.8) for row in expected])


def test_leaderboard_measures_improvement_over_linear_baseline(spark, logged):
    rows = [
        (0, "y", "linear", 0, 0, 2),
        (1, "y", "linear", 1, 10, 14),
        (2, "y", "linear", None, 0, 99),
    ]
    rows += [(0, "y", "trees", 0, 0, 1), (1, "y", "trees", 1, 10, 9)]
    expected = [
        ("road", "trees", 2, 2, 1.0, 1.0, 0.96, 1.0, 0.0, 1, 200 / 3),
        ("road", "linear", 2, 2, sqrt(10), 3.0, 0.6, 3.0, 1.0, 2, 0.0),
    ]
    input_dir = logged("road", rows, "fold int, truth double, pred double")
    assert_same_rows(scoring.regression_leaderboard(spark, input_dir), expected)


def test_pseudo_labels_prefer_ground_truth_and_require_high_confidence(spark, logged):
    items = {
        1: [(0.2, 1.0), (0.3, 0.0), (1.5, 0.0)],
        2: [(0.2, 1.4), (None, -0.1), (nan, 0.1)],
        3: [(None, 1.0), (None, 0.0), (None, 0.2)],
        4: [(None, 1.0), (None, 0.0), (None, None)],
    }
    targets = ("sm", "product_2", "product_3")
    rows = [
        (item, name, "physics", *case)
        for item in items
        for name, case in zip(targets, items[item], strict=True)
    ]
    expected = [(1, 0.2, 0.3, 1.5, False, None), (2, 1.0, 0.0, 0.1, True, 0.88)]
    input_dir = logged(
        "reaction",
        [(*row, None) for row in rows],
        "truth double, pred double, fold int",
    )
    assert_same_rows(scoring.reaction_pseudo_labels(spark, input_dir), expected)


def test_answer_vote_follows_pattern_priority_and_breaks_ties_by_solver_order(
    spark, logged
):
    solutions = {
        1: [
            "x = 5, so the ANSWER is 007",
            r"\boxed{7} after 3 steps",
            "first 7, then 123456 and 9",
            None,
        ],
        2: ["result: 123456, or rather 42", "$8$"],
        3: ["no idea"],
    }
    rows = [
        (item, "y", f"m{i}", text)
        for item, texts in solutions.items()
        for i, text in enumerate(texts)
    ]
    result = scoring.math_answer_vote(spark, logged("math", rows, "pred_text string"))
    assert_same_rows(result, [(1, 7, 4, 3, 2), (2, 42, 2, 2, 1), (3, 0, 1, 0, 0)])


def test_collisions_flag_overlapping_but_not_touching_pieces(spark, logged):
    placements = {
        "side": ("0.6", "0", "0"),
        "bases": ("s0", "0", "180"),
        "tip": ("0", "0.7", "0"),
        "bad": ("?",) * 3,
    }
    rows = [
        (1, piece_id, model, placement)
        for model in placements
        for piece_id, placement in (("p", ("0", "0", "0")), ("q", placements[model]))
    ]
    result = packing.collisions(
        spark,
        logged("packing", rows, "placement struct<x string, y string, deg string>"),
    )
    assert_same_rows(
        result,
        [
            (1, "bases", "p", "q", 0.0, True, False),
            (1, "tip", "p", "q", 0.7, False, True),
        ],
    )


def test_crosstab_purposes_and_grades_are_case_sensitive(spark, store):
    cases = [
        ("Car", "A1"),
        ("Car", "A5"),
        ("Car", "A"),
        ("Car", "F2"),
        ("Car", "a1"),
        ("car", "B1"),
        (None, "A1"),
    ]
    rows = [(loan_id, *case) for loan_id, case in enumerate(cases)]
    input_dir = store(
        "loan_applications",
        "loan_id long, loan_purpose string, grade_subgrade string",
        rows,
    )
    expected = [
        ("Car", 4, 3, 0, 0, 0, 0, 1, 75.0, 0.0, 0.0, 0.0, 0.0, 25.0),
        ("car", 1, 0, 1, 0, 0, 0, 0, 0.0, 100.0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(loans.purpose_crosstab(spark, input_dir), expected)


def test_label_mentions_match_literal_substrings_and_order_by_pdf_then_page(
    spark, store
):
    pages = [
        ("a.pdf", 1, "kt 1"),
        ("B.pdf", 10, "KT 1"),
        ("B.pdf", 9, "see kt 12, abc"),
        ("A.pdf", 1, None),
    ]
    store("publication_pages", "pdf_name string, page_no int, page_text string", pages)
    texts = [
        (1, "Kt 1", "x" * 10, None),
        (2, "a.c", "x" * 10, None),
        (3, "kt", "x" * 9, None),
        (4, "", "x" * 10, None),
    ]
    schema = "text_id long, catalog_label string, transliteration string, translated_text string"
    result = corpus.label_mentions(spark, store("tablet_texts", schema, texts))
    assert_same_rows(result, [(1, "Kt 1", "B.pdf", 9), (2, "a.c", None, None)])


def test_formation_assigns_no_team_when_player_side_is_null(spark, store):
    players = [
        (1, "Offense", 0.0, 0.0),
        (2, "Offense", 6.0, 8.0),
        (2, "Offense", 6.0, 8.0),
        (3, None, 50.0, 50.0),
    ]
    key_fields = "game_id long, play_id long, frame_id int, phase string, player_id long, player_side string"
    schema = f"{key_fields}, x double, y double, ball_land_x double, ball_land_y double"
    input_dir = store(
        "tracking_frames",
        schema,
        [(1, 1, 1, "input", *player, 6.0, None) for player in players],
    )
    team_stats = (3.0, 4.0, sqrt(18), sqrt(32), 24.0, 6.0, 8.0)
    expected = [
        (1, 1, 1, 1, *team_stats, -3.0, -4.0, 5.0, -0.8, 0.6),
        (1, 1, 2, 1, *team_stats, 3.0, 4.0, 5.0, -0.8, 0.6),
        (1, 1, 3, 1, None, None, *[0.0] * 5, *[None] * 5),
    ]
    assert_same_rows(tracking.formation(spark, input_dir), expected)


def test_mask_geometry_merges_and_clips_runs_and_computes_bounding_boxes(
    spark, masks_dir
):
    expected = [
        ("a", 1, "annotator", "ok", 5, 1, 0, 255, 0, 1),
        ("a", 1, "network", "ok", 4, 1, 1, 4, 1, 1),
        ("a", 2, "annotator", "malformed", 0, 0, None, None, None, None),
        ("a", 2, "network", "ok", 1, 1, 255, 255, 1599, 1599),
    ]
    assert_same_rows(defects.mask_geometry(spark, masks_dir), expected)


def test_dice_scores_treat_malformed_and_missing_masks_as_empty(spark, masks_dir):
    expected = [
        ("a", 1, 5, 4, 2, 0.5),
        ("a", 2, 0, 1, 0, 0.5),
        ("a", 3, 0, 0, 0, 1.0),
        ("a", 4, 0, 0, 0, 1.0),
    ]
    assert_same_rows(defects.dice_scores(spark, masks_dir), expected)


def test_heat_map_splits_runs_across_tiles_and_counts_each_pixel_once(spark, store):
    annotations = [
        ("a", 1, "256 4 255 3"),
        ("b", 1, "32 2"),
        ("b", 1, "32 2"),
        ("b", 2, "409600 9"),
        ("c", 2, "1 2 3"),
    ]
    rows = [
        (image, class_id, "annotator", rle)
        for image, class_id, rle in [*annotations, ("d", 3, None)]
    ]
    input_dir = store("defect_masks", MASK_SCHEMA, [*rows, ("a", 1, "network", "1 99")])
    expected = [
        (1, 0, 0, 2, 4),
        (1, 32, 0, 1, 1),
        (1, 224, 0, 1, 2),
        (2, 224, 1568, 1, 1),
    ]
    percentages = [400 / 7, 100 / 7, 200 / 7, 100.0]
    assert_same_rows(
        defects.heat_map(spark, input_dir),
        [(*row, pct) for row, pct in zip(expected, percentages, strict=True)],
    )


def test_word_log_odds_count_each_review_once_and_keep_negations(spark, store):
    cases = [
        (5, "Ótimo, ótimo para mim"),
        (4, "ótimo"),
        (5, None),
        (1, "não foi ótimo"),
        (3, "neutro"),
        (None, "bom"),
    ]
    rows = [(str(i), "order", *case) for i, case in enumerate(cases)]
    schema = "review_id string, order_id string, review_score int, review_comment_message string"
    expected = [
        ("ótimo", 2, 1, log(5 / 3), log(5 / 3) / sqrt(1 / 2.5 + 2 + 1 / 1.5 + 2)),
        ("mim", 1, 0, log(3), log(3) / 2),
        ("não", 0, 1, -log(15), -log(15) / sqrt(2 + 1 / 2.5 + 1 / 1.5 + 2)),
    ]
    assert_same_rows(
        reviews.telling_words(spark, store("order_reviews", schema, rows + rows)),
        expected,
    )


def test_annotation_gaps(spark, store):
    store(
        "sheet_images",
        "scan_id long, image_id string",
        [(1, "both"), (2, "both"), (3, "new"), (4, "guessed")],
    )
    masks = [
        ("both", 1, "annotator", None),
        ("guessed", 1, "network", "1 5"),
        ("neither", 1, "network", "1 5"),
    ]
    input_dir = store(
        "defect_masks",
        MASK_SCHEMA,
        masks + [("lost", class_id, "annotator", "1 5") for class_id in (1, 2)],
    )
    expected = [
        ("new", "annotation"),
        ("guessed", "annotation"),
        ("lost", "photograph"),
    ]
    assert_same_rows(defects.annotation_gaps(spark, input_dir), expected)


def test_complaint_tickets(spark, store):
    messages = {
        "a": (1, " não\n\n chegou "),
        "b": (2, "x" * 61),
        "c": (3, "so-so"),
        "d": (1, " "),
        "e": (0, "odd"),
    }
    rows = [
        (key, "o7", score, None, message, None, datetime(2024, 1, 1))
        for key, (score, message) in messages.items()
    ]
    expected = [
        ("a", "o7", 1, "Order o7, 1 of 5: não chegou", "não chegou"),
        ("b", "o7", 2, f"Order o7, 2 of 5: {'x' * 60}...", "x" * 61),
    ]
    input_dir = store("order_reviews", schemas.ORDER_REVIEWS_SCHEMA, [*rows, rows[0]])
    assert_same_rows(reviews.complaint_tickets(spark, input_dir), expected)
