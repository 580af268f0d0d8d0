"""Tests for proximity search, shape, mask and graph operators against brute-force references."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.operators import graphs, layouts, masks, nearest, spatial
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

SMALL_CANVAS = masks.ImageSize(height=7, width=12)


@pytest.fixture(scope="module")
def crowd():
    """Return points for a sparse scene and a dense one with clusters, duplicates, tied distances and outliers."""
    rng = np.random.default_rng(11)
    lattice = [(x, y) for x in range(-3, 3) for y in range(6)]
    dense_points = [
        *rng.normal(5, 0.01, (60, 2)),
        *rng.normal(9, 2e-7, (20, 2)),
        *[(5.0, 5.0)] * 25,
        *lattice,
        (500, 0),
        (40, 5),
    ]
    scenes = {"packed": dense_points, "sparse": rng.uniform(0, 80, (11, 2))}
    return [
        (scene, index, float(x), float(y))
        for scene, points in scenes.items()
        for index, (x, y) in enumerate(points)
    ]


def distance(a, b):
    return math.sqrt((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2)


def test_neighbors_match_brute_force_in_dense_clusters(table, crowd, any_size):
    expected = []
    for query in crowd:
        candidates = sorted(
            (distance(query, point), point[1])
            for point in crowd
            if point[0] == query[0]
        )
        neighbor_ids = [point_id for dist, point_id in candidates if 1e-6 < dist <= 35][
            :3
        ]
        expected += [
            (*query[:2], rank, neighbor_id)
            for rank, neighbor_id in enumerate(neighbor_ids, 1)
        ]
    points_df = table(
        "scene string, id int, x double, y double",
        [*crowd, ("sparse", 99, math.nan, 1.0), ("sparse", 98, None, 1.0)],
    )
    result_df = spatial.neighbors(points_df, points_df, ["scene"], "id", k=3)
    assert_same_rows(
        result_df.select(
            "scene", "id", "neighbor_rank", F.col("neighbor.id").alias("other")
        ),
        expected,
    )


def test_close_pairs_match_brute_force(table, crowd):
    expected = [
        (a[0], a[1], b[1])
        for a, b in combinations(crowd, 2)
        if a[0] == b[0] and distance(a, b) < 2
    ]
    pairs_df = spatial.find_close_pairs(
        table(
            "scene string, id int, x double, y double",
            [*crowd, ("sparse", 99, 1e300, 0.0)],
        ),
        ["scene"],
        "id",
        2,
    )
    assert_same_rows(
        pairs_df.select("scene", "a.id", F.col("b.id").alias("other")), expected
    )


def test_nearest_vectors_are_exact(table, any_size):
    rng = np.random.default_rng(2)
    points = np.vstack(
        [
            rng.lognormal(size=(700, 3)),
            rng.integers(3, size=(300, 3)),
            np.ones((200, 3)),
        ]
    )
    actual = collect_rows(
        nearest.nearest_vectors(
            table("id int, v array<double>", enumerate(points.tolist())), "id", "v", 4
        )
    )
    assert len(actual) == len(np.unique(points, axis=0))
    for vector, ids in actual:
        distances = np.linalg.norm(points - vector, axis=1)
        assert len(set(ids)) == 4 and np.allclose(
            distances[ids], np.sort(distances)[:4]
        )


@pytest.mark.parametrize("depth", [0, 2])
def test_nearest_vectors_are_exact_when_max_depth_regions_are_split_into_layers(
    table, monkeypatch, depth
):
    for name, limit in {
        "REGION_ROWS": 20,
        "MAX_DEPTH": depth,
        "LAYER_ROWS": 40,
    }.items():
        monkeypatch.setattr(nearest, name, limit)
    points = np.vstack(
        [np.random.default_rng(3).normal(size=(450, 3)), np.ones((50, 3))]
    )
    actual = collect_rows(
        nearest.nearest_vectors(
            table("id int, v array<double>", enumerate(points.tolist())), "id", "v", 4
        )
    )
    assert len(actual) == 451
    for vector, ids in actual:
        distances = np.linalg.norm(points - vector, axis=1)
        assert len(set(ids)) == 4 and np.allclose(
            distances[ids], np.sort(distances)[:4]
        )


def test_nearest_vectors_with_fewer_than_k_rows(table):
    result_df = nearest.nearest_vectors(
        table("id int, v array<double>", [(7, [0.0]), (8, [1.0])]), "id", "v", 5
    )
    assert sorted(collect_rows(result_df)) == [([0], [7, 8]), ([1], [8, 7])]


def test_touching_shapes_do_not_collide(table):
    square = [(0, 0), (0, 1), (1, 1), (1, 0)]
    placements = [
        ("a", 0.0, 0.0, 0.0),
        ("same", 1.0, 1.0, 180.0),
        ("beside", 1.0, 0.0, 0.0),
        ("corner", 1.5, 0.9, 45.0),
        ("bad", 0.0, None, 0.0),
    ]
    pieces_df = table(
        "id string, x double, y double, deg double", placements
    ).withColumn("layout", F.lit(1))
    assert_same_rows(
        layouts.collisions(pieces_df, ["layout"], "id", square).select(
            "piece_a", "piece_b"
        ),
        [("a", "same"), ("beside", "corner")],
    )
    assert_same_rows(
        layouts.bounding_boxes(pieces_df, ["layout"], margin=1),
        [(1, 4, 1, -1.0, -1.0, 3.5, 3.0, 3.5, 3.5**2 / 4)],
    )


@pytest.fixture(scope="module")
def drawn_masks():
    """Return random run-length encoded (RLE) masks for a small image, followed by malformed and extreme cases."""
    rng = random.Random(4)
    rle_strings = [
        " ".join(
            f"{rng.randint(1, 88)} {rng.choice([1, 1, 2, 3, 9])}"
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(300)
    ]
    return [
        *rle_strings,
        None,
        " ",
        "3",
        "3 0",
        "3 -1",
        "a 2",
        "2 1.5",
        "007 2\n",
        f"80 {10**30}",
        f"{10**30} 1",
    ]


def test_drop_small_regions_matches_flood_fill(table, drawn_masks):
    cleaned_df = masks.drop_small_regions(
        table("id int, rle string", enumerate(drawn_masks)),
        masks.parse_runs("rle", SMALL_CANVAS),
        SMALL_CANVAS,
        5,
    )
    expected = [
        (
            index,
            *brute_force.remove_small_regions(
                brute_force.decode_mask_pixels(rle, 84), 7, 5
            ),
        )
        for index, rle in enumerate(drawn_masks)
    ]
    assert_same_rows(cleaned_df.drop("rle"), expected)


def test_rle_masks_round_trip_through_pixels(table, drawn_masks):
    runs_df = masks.merge_runs(
        table("id int, rle string", enumerate(drawn_masks)),
        ["id"],
        masks.parse_runs("rle", SMALL_CANVAS),
    )
    canonical_rles = [
        brute_force.remove_small_regions(brute_force.decode_mask_pixels(rle, 84), 7, 1)[
            -1
        ]
        for rle in drawn_masks
    ]
    encoded_df = masks.pixels_to_rle(
        masks.runs_to_pixels(runs_df, ["id"], SMALL_CANVAS), ["id"]
    )
    assert_same_rows(
        encoded_df, [(index, rle) for index, rle in enumerate(canonical_rles) if rle]
    )
    assert collect_rows(
        masks.pixels_to_rle(table("id int, pixel bigint", [(1, None)]), ["id"])
    ) == [(1, "")]


def test_pixels_use_column_major_order(table):
    pixels_df = masks.runs_to_pixels(
        table("first bigint, last bigint", [(2, 4)]), [], masks.ImageSize(3, 2)
    )
    assert collect_rows(pixels_df) == [(2, 1, 0), (3, 2, 0), (4, 0, 1)]


def test_dice_coefficient(table):
    pairs_df = table(
        "id int, a string, b string",
        [(1, "1 4", "3 4"), (2, None, ""), (3, "1 2 2 3", "1 4")],
    )
    scores_df = masks.dice(
        pairs_df,
        ["id"],
        masks.parse_runs("a", SMALL_CANVAS),
        masks.parse_runs("b", SMALL_CANVAS),
    )
    assert_same_rows(
        scores_df, [(1, 4, 4, 2, 5 / 9), (2, 0, 0, 0, 1.0), (3, 4, 4, 4, 1.0)]
    )


def test_graph_features_ignore_invalid_edges(table):
    dirty_edges = [(0, 1), (1, 0), (2, 2), (0, 3), (-1, 0), (None, 1), None]
    molecules_df = table(
        "id int, atoms array<int>, bonds array<struct<a: int, b: int>>",
        [(1, [1, 2, None], dirty_edges), (2, None, [(0, 1)]), (3, [6], None)],
    )
    expected = [
        (1, 3, 1, 3, 6, 2.0, 4.0),
        (2, 0, 0, None, None, None, None),
        (3, 1, 0, 6, 6, 6.0, 6.0),
    ]
    for n_partitions in (1, 3):
        assert_same_rows(
            graphs.graph_features(
                molecules_df.coalesce(n_partitions), "atoms", "bonds", hops=2
            ).drop("atoms", "bonds"),
            expected,
        )
