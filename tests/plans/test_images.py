"""Tests for the jobs that process scans and photographs. Neural networks are evaluated on held-out images."""

import math

import numpy as np
import pytest

from foldwright.plans import defects, ecg
from foldwright.plans.ecg.files import LEADS
from foldwright.sources.media import read_images
from foldwright.sources.tables import read_csv
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_pandas,
    read_pandas,
    collect_rows,
    get_tables_dir,
    write_files,
)


def load_scan_fixtures(data_dir, table_name, key_col):
    scans = (
        read_pandas(data_dir, table_name)
        .dropna(subset="content")
        .sort_values("scan_id")
    )
    scans = scans[scans.content.map(len) > 0]
    return scans.assign(
        file=[
            f"{scan_id}_{key}.png"
            for scan_id, key in zip(scans.scan_id, scans[key_col], strict=True)
        ],
        is_whole=[
            data.startswith(b"\x89PNG") and data[-8:-4] == b"IEND"
            for data in scans.content
        ],
        width=[int.from_bytes(data[16:20]) for data in scans.content],
    )


def write_scan_files(scans, key_col, scans_dir):
    """Write the scans to files and return the latest intact scan for each key."""
    write_files(scans_dir, dict(zip(scans.file, scans.content, strict=True)))
    return (
        scans[scans.is_whole].drop_duplicates(key_col, keep="last").set_index(key_col)
    )


def assert_broken_scans_are_listed(spark, scans, out_dir):
    unreadable_df = read_csv(spark, str(out_dir / "unreadable_scans")).select("file")
    assert not scans.is_whole.all()
    assert_same_rows(unreadable_df, zip(scans.file[~scans.is_whole], strict=True))


@pytest.mark.training
def test_digitize_printouts_extracts_all_leads_at_every_image_size(spark, tmp_path):
    data_dir = get_tables_dir("sf0.1")
    scans = load_scan_fixtures(data_dir, "ecg_printouts", "record_id")
    latest_scans = write_scan_files(scans, "record_id", tmp_path / "scans")
    result = collect_pandas(
        ecg.digitize_printouts(
            spark, str(tmp_path / "scans"), data_dir, str(tmp_path / "out")
        )
    )
    assert_broken_scans_are_listed(spark, scans, tmp_path / "out")
    assert read_csv(spark, str(tmp_path / "out/askew_scans")).count() == 0

    device_leads = (
        read_pandas(data_dir, "ecg_leads")
        .query("origin == 'device'")
        .drop_duplicates(["record_id", "lead_name"])
    )
    splits = {
        key: "valid" if key % 20 in (3, 4, 5) else "train"
        for key in device_leads.record_id
    }
    expected = [
        (
            key,
            lead,
            scan.scan_id,
            splits.get(key, "test"),
            scan.width if lead == "II" else scan.width // 4,
        )
        for key, scan in latest_scans.iterrows()
        for lead in LEADS
    ]
    assert_same_rows(
        result.assign(samples=result.samples.map(len)).itertuples(index=False), expected
    )
    assert np.isfinite(np.concatenate(result.samples)).all()

    held_out = result.query("split == 'valid'").merge(
        device_leads.dropna(), on=["record_id", "lead_name"]
    )
    trace_pairs = zip(held_out.samples_x, held_out.samples_y, strict=True)
    errors = [
        predicted[: len(truth)] - truth[: len(predicted)]
        for predicted, truth in trace_pairs
        if predicted.any()
    ]
    assert len(errors) > 0.9 * len(held_out) > 100
    assert np.nanquantile(np.abs(np.concatenate(errors)), 0.99) < 0.05
    assert (
        spark.read.json(str(tmp_path / "out/validation_score")).first().mean_snr_db > 15
    )


@pytest.mark.training
def test_digitize_printouts_meets_snr_threshold_with_small_training_set(
    spark, data_dir, tmp_path
):
    write_scan_files(
        load_scan_fixtures(data_dir, "ecg_printouts", "record_id"),
        "record_id",
        tmp_path / "scans",
    )
    ecg.digitize_printouts(
        spark, str(tmp_path / "scans"), data_dir, str(tmp_path / "out")
    )
    assert (
        spark.read.json(str(tmp_path / "out/validation_score")).first().mean_snr_db > 15
    )


@pytest.mark.training
def test_segment_sheets_handles_any_image_size_and_reports_only_corrupt_files(
    spark, tmp_path
):
    data_dir = get_tables_dir("sf0.1")
    scans = load_scan_fixtures(data_dir, "sheet_images", "image_id")
    latest_scans = write_scan_files(scans, "image_id", tmp_path / "scans")
    result = collect_pandas(
        defects.segment_sheets(
            spark, str(tmp_path / "scans"), data_dir, str(tmp_path / "out")
        )
    )
    assert_broken_scans_are_listed(spark, scans, tmp_path / "out")
    assert latest_scans.width.nunique() > 1

    masks = read_pandas(data_dir, "defect_masks").query("origin == 'annotator'")
    expected = [
        (
            image_id,
            class_id,
            scan_id,
            (
                "test"
                if image_id not in set(masks.image_id)
                else "train" if scan_id % 5 else "valid"
            ),
        )
        for image_id, scan_id in latest_scans.scan_id.items()
        for class_id in (1, 2, 3, 4)
    ]
    assert_same_rows(result.iloc[:, :4].itertuples(index=False), expected)
    annotations = {
        (row.image_id, row.class_id): row.encoded_pixels for row in masks.itertuples()
    }
    intersection = total = 0
    for row in result.query("split == 'valid'").itertuples():
        annotated_pixels = brute_force.decode_mask_pixels(
            rle := annotations.get((row.image_id, row.class_id)), 409_600
        )
        if brute_force.is_malformed_mask(rle):
            continue
        truth = brute_force.decode_mask_pixels(
            brute_force.remove_small_regions(annotated_pixels, 256, 3500)[-1], 409_600
        )
        predicted = brute_force.decode_mask_pixels(row.encoded_pixels, 409_600)
        intersection = intersection + len(truth & predicted)
        total = total + len(truth) + len(predicted)
    reported_dice = (
        spark.read.json(str(tmp_path / "out/validation_overlap")).first().dice
    )
    assert (
        reported_dice == pytest.approx((2 * intersection + 1) / (total + 1))
        and reported_dice > 0.85
    )


def test_probability_regions_match_flood_fill_on_real_photographs(
    spark, data_dir, tmp_path
):
    scans = (
        load_scan_fixtures(data_dir, "sheet_images", "image_id")
        .groupby(["is_whole", "width"])
        .head(6)
    )
    # Add a synthetic later scan of the first sheet with only its last few bytes truncated.
    first_scan = scans[scans.is_whole].iloc[0].to_dict()
    truncated = {
        "file": f"999999_{first_scan['image_id']}.png",
        "content": first_scan["content"][:-6],
        "is_whole": False,
    }
    scans.loc[-1] = first_scan | truncated
    latest_scans = write_scan_files(scans, "image_id", tmp_path / "scans")
    result = defects.probability_regions(
        spark, str(tmp_path / "scans"), str(tmp_path / "out")
    )
    assert_broken_scans_are_listed(spark, scans, tmp_path / "out")
    assert latest_scans.width.nunique() > 1

    def resize_1d(values, size):
        return np.interp(
            (np.arange(size) + 0.5) * len(values) / size - 0.5,
            np.arange(len(values)),
            values,
        )

    pixels = {
        row.image_id: row.pixels
        for row in read_images(spark, str(tmp_path / "scans")).collect()
    }
    written_masks = dict(
        collect_rows(
            read_csv(
                spark,
                str(tmp_path / "out/kept_masks"),
                "image_id string, encoded_pixels string",
            )
        )
    )
    expected = []
    for image_id, scan in latest_scans.iterrows():
        gray = np.frombuffer(pixels[scan.file], np.uint8).astype(int)
        probs = np.minimum(
            abs(gray - np.sort(gray)[math.ceil(len(gray) / 2) - 1]) / 32, 1
        ).reshape(-1, scan.width)
        mask = (
            np.apply_along_axis(
                resize_1d, 1, np.apply_along_axis(resize_1d, 0, probs, 256), 1600
            )
            > 0.5
        )
        expected += [
            (image_id, *box[:2], box[1] >= 3500, *box[2:])
            for box in brute_force.compute_region_boxes(mask, 10)
        ]
        large_regions = [
            region for region in brute_force.flood_fill(mask) if len(region) >= 3500
        ]
        expected_pixels = {
            col * 256 + row + 1 for region in large_regions for col, row in region
        }
        assert (
            brute_force.decode_mask_pixels(written_masks.pop(image_id), 409_600)
            == expected_pixels
        )
    assert_same_rows(result, expected)
    assert not written_masks and any(
        row[3] and (row[6] + 10) // 256 < (row[7] - 10) // 256 for row in expected
    )
