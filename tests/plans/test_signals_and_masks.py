import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from foldwright.plans import defects, ecg
from foldwright.plans.defects.masks import MASK_KEY
from foldwright.sources.tables import read_csv
from tests import brute_force
from tests.support import assert_same_rows, collect_pandas, read_rows, collect_rows


def iter_lead_pairs(data_dir):
    traces_by_lead = defaultdict(dict)
    for row in read_rows(data_dir, "ecg_leads"):
        samples = np.nan_to_num(
            np.array(row["samples"] or [], float), posinf=0, neginf=0
        )
        traces_by_lead[row["record_id"], row["lead_name"]][row["origin"]] = samples
    for key, traces in traces_by_lead.items():
        truth = traces.get("device", [])
        pred = traces.get("digitized", [])
        yield key, truth[: len(pred)], pred[: len(truth)]


def test_snr_score(spark, messy_dir, tmp_path):
    leads = []
    powers = defaultdict(lambda: np.zeros(2))
    for key, truth, pred in iter_lead_pairs(messy_dir):
        if n := len(truth):
            padded = np.concatenate([np.zeros(n), pred, np.zeros(n)])
            shifts = {
                k: padded[n - k : 2 * n - k]
                for k in range(max(-100, -(n // 2)), min(100, n - 1 - n // 2) + 1)
            }
            _, best_lag = min((-truth @ shifted, k) for k, shifted in shifts.items())
            error = shifts[best_lag] - truth
            leads.append(
                (
                    *key,
                    n,
                    best_lag,
                    float(error.mean()),
                    float(truth @ truth),
                    float(error.var() * n),
                )
            )
            powers[key[0]] += leads[-1][-2:]
    scores = {
        record: 10 * math.log10(total[0] / total[1]) if total.all() else None
        for record, total in powers.items()
    }
    assert_same_rows(
        ecg.snr_score(spark, messy_dir, str(tmp_path)),
        [(*lead, scores[lead[0]]) for lead in leads],
    )
    mean_snr = np.mean([score for score in scores.values() if score is not None])
    assert spark.read.json(str(tmp_path / "mean_score")).first()[0] == pytest.approx(
        mean_snr
    )


def test_signal_distance(spark, messy_dir):
    expected = []
    for key, truth, pred in iter_lead_pairs(messy_dir):
        if (n := len(truth)) >= 2:
            dft_matrix = np.exp(
                -2j * np.pi * np.outer(np.arange(n // 2 + 1), np.arange(n)) / n
            )
            errors = (
                pred - truth,
                np.abs(dft_matrix @ pred) - np.abs(dft_matrix @ truth),
                np.diff(pred) - np.diff(truth),
            )
            time_mse, spectrum_mse, slope_mse = (
                float(np.mean(error**2)) for error in errors
            )
            expected.append(
                (
                    *key,
                    n,
                    time_mse,
                    spectrum_mse,
                    slope_mse,
                    time_mse + 0.5 * spectrum_mse + 0.3 * slope_mse,
                )
            )
    assert_same_rows(ecg.signal_distance(spark, messy_dir), expected)


def test_defect_submission(spark, tiny_dir, tmp_path):
    rows = read_rows(tiny_dir, "defect_masks")
    pred_masks = {
        (row["image_id"], row["class_id"]): row["encoded_pixels"]
        for row in rows
        if row["origin"] == "network"
    }
    keys = {(row["image_id"], class_id) for row in rows for class_id in (1, 2, 3, 4)}
    expected = [
        (
            *key,
            *brute_force.remove_small_regions(
                brute_force.decode_mask_pixels(pred_masks.get(key), 409_600), 256, 3500
            ),
        )
        for key in keys
    ]
    assert any(row[2] for row in expected) and any(row[3] for row in expected)
    assert_same_rows(defects.submission(spark, tiny_dir, str(tmp_path)), expected)
    submission_df = read_csv(
        spark, str(tmp_path / "submission"), "image_class string, encoded_pixels string"
    )
    assert_same_rows(
        submission_df, [(f"{row[0]}_{row[1]}", row[-1]) for row in expected]
    )


def test_image_split_assigns_each_image_to_one_split(spark, messy_dir, tmp_path):
    classes_by_image = defaultdict(set)
    for row in read_rows(messy_dir, "defect_masks"):
        if row["origin"] == "annotator":
            classes_by_image[row["image_id"]] |= (
                {row["class_id"]} if brute_force.words(row["encoded_pixels"]) else set()
            )
    result = defects.image_split(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        result.drop("split"),
        [
            (image, len(classes), bool(classes))
            for image, classes in classes_by_image.items()
        ],
    )
    splits = collect_pandas(result).groupby("split").image_id.agg(set)
    assert abs(
        len(splits["valid"]) - 0.2 * len(classes_by_image)
    ) <= 1 + 1.6 * math.sqrt(len(classes_by_image))
    for split, images in splits.items():
        assert {
            row[0]
            for row in collect_rows(
                spark.read.parquet(str(tmp_path / f"{split}_masks"))
            )
        } == images


def test_disagreement_masks_match_pixel_set_differences(spark, messy_dir, tmp_path):
    rle_masks = {
        tuple(row[name] for name in MASK_KEY): row["encoded_pixels"]
        for row in read_rows(messy_dir, "defect_masks")
    }
    expected = []
    for key in product({image for image, _, _ in rle_masks}, (1, 2, 3, 4)):
        truth, pred = (
            brute_force.decode_mask_pixels(rle_masks.get((*key, origin)), 409_600)
            for origin in ("annotator", "network")
        )
        differences = truth - pred, pred - truth
        expected.append(
            (*key, *map(len, differences), *map(brute_force.run_lengths, differences))
        )
    assert_same_rows(
        defects.disagreement_masks(spark, messy_dir, str(tmp_path)), expected
    )
    assert read_csv(spark, str(tmp_path / "disagreements")).count() == sum(
        row[2] + row[3] > 0 for row in expected
    )
