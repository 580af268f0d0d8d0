import math

import numpy as np
import pyarrow as pa
import pytest

from foldwright.operators import regions
from foldwright.operators.masks import ImageSize, runs_to_pixels
from foldwright.operators.regions import find_regions, region_boxes
from foldwright.plans.defects.regions import resize_bilinear
from tests.brute_force import compute_region_boxes, flood_fill
from tests.support import assert_same_rows

PIXEL_SCHEMA = "image string, row int, col int, probability double"


@pytest.mark.parametrize("tile", [7, 70, 500])
def test_regions_match_flood_fill_across_tile_boundaries(table, tile):
    image_size = ImageSize(150, 90)
    prob_maps = {
        "noise": np.random.default_rng(0).random(image_size) * 0.83,
        None: np.full(image_size, 0.5),
    }
    # Edge cases: a serpentine region spanning many tiles, both diagonals crossing tile corners, and the last pixel
    # of one column with the first of the next (consecutive in column-major order, but not connected).
    prob_maps[None][100:140:2, 1:] = prob_maps[None][101:140:4, -1] = prob_maps[None][
        103:139:4, 1
    ] = 1
    prob_maps[None][range(80), range(80)] = prob_maps[None][
        range(83, 60, -1), range(23)
    ] = prob_maps[None][[-1, 0], [85, 86]] = 0.6
    rows = [
        (name, *coords, float(value))
        for name, probs in prob_maps.items()
        for coords, value in np.ndenumerate(probs)
    ]
    rows += [
        *rows[:999],
        (None, 150, 3, 1.0),
        (None, 90, 90, 1.0),
        (None, 90, 50, math.nan),
        (None, None, 2, 1.0),
    ]

    runs_df = find_regions(table(PIXEL_SCHEMA, rows), ["image"], image_size, tile=tile)
    expected = [
        (name, region[0][0] * image_size.height + region[0][1] + 1, row, col)
        for name, probs in prob_maps.items()
        for region in flood_fill(probs > 0.5)
        for col, row in region
    ]
    assert_same_rows(
        runs_to_pixels(runs_df, ["image", "region"], image_size).drop("pixel"), expected
    )
    expected_boxes = [
        (name, *box)
        for name, probs in prob_maps.items()
        for box in compute_region_boxes(probs > 0.5, 3)
    ]
    assert_same_rows(
        region_boxes(runs_df, ["image"], image_size, margin=3), expected_boxes
    )


def test_run_batch_size_is_bounded_for_fragmented_tiles():
    # Every other pixel of a full tile is set, which produces 32,768 runs.
    words = [(offset, 0x5555555555555555) for offset in range(0, 256 * 256, 64)]
    word_lists = pa.array(
        [words] * 21, pa.list_(pa.struct({"top": pa.int64(), "bits": pa.int64()}))
    )
    tiles = pa.record_batch({"image": range(21), "words": word_lists})
    batches = list(regions._iter_run_batches(iter([tiles]), height=256))
    assert max(map(len, batches)) < 100_000
    assert (
        np.bincount(pa.Table.from_batches(batches)["image"]).tolist() == [32_768] * 21
    )


def test_no_regions_when_no_pixel_exceeds_threshold(table):
    assert (
        find_regions(
            table(PIXEL_SCHEMA, [("a", 0, 0, 0.8)]),
            ["image"],
            ImageSize(4, 4),
            threshold=0.8,
        ).count()
        == 0
    )


def test_resize_bilinear_samples_at_pixel_centers():
    assert (
        resize_bilinear(np.array([[0.0, 1.0]]), ImageSize(2, 4)).tolist()
        == [[0, 0.25, 0.75, 1]] * 2
    )
    assert resize_bilinear(
        np.array([[0.0], [1.0], [3.0], [5.0]]), ImageSize(2, 1)
    ).tolist() == [[0.5], [4]]
    assert (resize_bilinear(np.full((7, 13), 0.5), ImageSize(11, 30)) == 0.5).all()
