"""Tests for the image networks, evaluated on synthetic held-out images."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from foldwright.learning import printouts, segmentation
from foldwright.learning.vision import PATCH_SCHEMA, PatchNetwork, fit_patch_network
from foldwright.operators import joins
from foldwright.operators.masks import ImageSize
from foldwright.sources.media import iter_images, join_images

pytestmark = pytest.mark.training

IMAGE_SCHEMA = "image_id string, height int, width int, pixels binary"


def make_image_row(image_id, image):
    return str(image_id), *image.shape, image.clip(0, 255).astype(np.uint8).tobytes()


def save_and_reload(model, directory):
    model.save(str(directory / "network"))
    return PatchNetwork.load(str(directory / "network"))


def test_loaded_network_matches_saved_model_scores(table, tmp_path):
    patches = np.random.default_rng(1).normal(size=(60, 5)).astype(np.float32)
    rows = [
        ("a.png", i, patch.tolist(), int(patch[:3].argmax()))
        for i, patch in enumerate(patches)
    ]
    patches_df = table(PATCH_SCHEMA, rows)
    model = fit_patch_network(patches_df, [5, 7, 4, 3], iterations=3)
    scored_df = model.transform(
        patches_df.withColumn("features", array_to_vector("patch"))
    )
    expected = [
        scores
        for _, scores in sorted(
            scored_df.select("patch_no", vector_to_array("rawPrediction")).collect()
        )
    ]
    assert np.allclose(save_and_reload(model, tmp_path)(patches), expected, atol=1e-4)


def test_digitize_charts_recovers_traces_despite_gridlines(table, tmp_path):
    layout = printouts.ChartLayout([["top"], ["blank"]], limit=2.0)
    signals = [np.sin(np.arange(150) / (4 + i)) for i in range(13)]
    images = []
    for signal in signals:
        ink = np.zeros((80, 170))
        ink[::8] = ink[:, ::10] = 60
        ink[:40, :150] += 200 * np.clip(
            1.5 - np.abs(np.arange(40)[:, None] - layout.row_of(signal, 40)), 0, 1
        )
        ink[:, 75] = 0
        images.append(255 - ink)
    images_df = table(
        IMAGE_SCHEMA, [make_image_row(i, image) for i, image in enumerate(images)]
    )
    ground_truth_df = table(
        "image_id string, channel string, samples array<double>",
        [(str(i), "top", signal) for i, signal in enumerate(signals[:-1])],
    )
    network = save_and_reload(
        printouts.fit_trace_network(images_df, ground_truth_df, layout), tmp_path
    )
    top, blank = printouts.digitize_charts(
        images_df.where("image_id = '12'"), network, layout
    ).collect()
    assert (top.channel, len(top.samples), top.slant, blank.samples) == (
        "top",
        170,
        0,
        [0.0] * 170,
    )
    assert np.abs(np.array(top.samples[:150]) - signals[-1]).max() < 0.06

    row_indices = np.arange(80)[:, None] - np.rint(
        (np.arange(170) / 170 - 0.5) * 17
    ).astype(int)
    slanted_df = table(
        IMAGE_SCHEMA,
        [make_image_row(12, np.take_along_axis(images[-1], row_indices % 80, axis=0))],
    )
    for max_slant in (0.03, 0.2):
        top = printouts.digitize_charts(
            slanted_df, network, replace(layout, max_slant=max_slant)
        ).first()
        assert top.slant == pytest.approx(0.1)
        assert (np.abs(np.array(top.samples[:150]) - signals[-1]).max() < 0.06) == (
            max_slant > top.slant
        )


def test_segment_detects_defects_by_brightness_and_texture(table, tmp_path):
    rng, (height, width) = np.random.default_rng(0), (30, 81)
    images, masks = [], []
    for i in range(9):
        image = rng.normal(100 + 5 * i, 5, (height, width))
        left = 4 * i
        image[:, left : left + 8] -= 50
        image[::2, 60:72] += 60
        images.append(make_image_row(i, image))
        masks += [
            (str(i), 1, [(left * height + 1, (left + 8) * height)]),
            (str(i), 2, [(60 * height + 1, 72 * height)]),
        ]
    schema = (
        "image_id string, class_id int, runs array<struct<first: bigint, last: bigint>>"
    )
    train_masks_df = table(schema, [*masks[:-2], ("0", 3, None)])
    image_size = ImageSize(height, width)
    network = save_and_reload(
        segmentation.fit_tile_network(
            table(IMAGE_SCHEMA, images), train_masks_df, image_size, classes=3
        ),
        tmp_path,
    )
    predicted_masks = segmentation.segment(
        table(IMAGE_SCHEMA, images[-1:]), network, image_size
    ).collect()
    assert {row.class_id: row.runs for row in predicted_masks} == {
        1: masks[-2][2],
        2: masks[-1][2],
        3: [],
    }


def test_join_images_compresses_pixels_losslessly_for_shuffle_joins(table, as_if_huge):
    rows = [make_image_row(i, np.full((200, 500), i)) for i in range(4)]
    joined_df = table(IMAGE_SCHEMA, [*rows, ("unreadable", -1, -1, b"")])
    for name in ("scan_id", "label"):
        dimension_df = table(
            f"image_id string, {name} int", [(str(i), i) for i in (1, 2, 3, 9)]
        )
        joined_df = join_images(
            joined_df, joins.DimensionTable(dimension_df, ["image_id"])
        )
    arrow_table = joined_df.toArrow()
    assert arrow_table["pixels"].nbytes < 3_000
    actual = sorted(
        tuple(image.values()) for image in iter_images(iter(arrow_table.to_batches()))
    )
    assert actual == [(*rows[i], i, i) for i in (1, 2, 3)]


def test_training_tiles_match_with_and_without_mask_broadcast(table, monkeypatch):
    monkeypatch.setattr(
        segmentation,
        "fit_patch_network",
        lambda patches_df, *_, **__: sorted(patches_df.collect()),
    )
    rng = np.random.default_rng(0)
    images_df = table(
        IMAGE_SCHEMA,
        [make_image_row(i, rng.normal(100, 9, (16, 24))) for i in range(3)],
    )
    schema = (
        "image_id string, class_id int, runs array<struct<first: bigint, last: bigint>>"
    )
    masks_df = table(schema, [("0", 1, [(1, 128)]), ("2", 1, [])])
    broadcast_tiles = segmentation.fit_tile_network(
        images_df, masks_df, ImageSize(16, 24), classes=1
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert (
        segmentation.fit_tile_network(images_df, masks_df, ImageSize(16, 24), classes=1)
        == broadcast_tiles
    )
    assert len(broadcast_tiles) == 48


def test_slant_estimation_avoids_quadratic_memory_use():
    height, width = 960, 640
    page = np.full((height, width), 255)
    page[np.random.default_rng(0).choice(height, 60)] = 100
    row_indices = np.arange(height)[:, None] - np.rint(
        (np.arange(width) / width - 0.5) * 16
    ).astype(int)
    pixels = make_image_row(0, np.take_along_axis(page, row_indices % height, axis=0))[
        -1
    ]
    image = {"height": height, "width": width, "pixels": pixels}
    layout = printouts.ChartLayout([["all"]], limit=1.0)
    tracemalloc.start()
    strips, slant = layout.strips(image)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert slant == 16 / width and np.array_equal(strips["all"] > 0, page < 255)
    assert peak_bytes < 20 * height * width
    assert np.array_equal(
        layout.strips(image, any_slant=False)[0]["all"], strips["all"]
    )
