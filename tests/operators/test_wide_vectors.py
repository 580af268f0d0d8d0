"""Test correlations, nearest-neighbor search and oversampling on wide vectors against NumPy reference results."""

import statistics
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.learning.resampling import smote_vectors
from foldwright.operators.correlation import vector_correlations
from foldwright.operators.hashed_neighbors import assign_lsh_buckets, find_lsh_neighbors
from foldwright.plans import embeddings
from tests.support import (
    assert_same_rows,
    collect_pandas,
    get_executed_plan,
    read_rows,
    collect_rows,
)

POINT_SCHEMA = "id long, label int, vector array<double>"


def kth_neighbour_distance(vectors, key, candidate_ids, k=5):
    distances = sorted(
        np.linalg.norm(vectors[key] - vectors[other])
        for other in candidate_ids
        if other != key
    )
    return distances[:k][-1] * (1 + 1e-9)


def test_correlations_handle_missing_values_large_offsets_and_constants(
    table, any_size
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 30)) + rng.normal(size=(300, 1))
    matrix[:, 1] += 1e6
    matrix[:, 2] = 0.1
    # In the rows where column 4 is present, column 3 is constant and column 25 is far from its other values.
    matrix[:40, 3], matrix[40:, 4] = 0.7, np.nan
    matrix[40:, 25] += 1e12
    matrix[1:, 5] = np.inf
    matrix[:, 6:][rng.random((300, 24)) < 0.2] = np.nan
    matrix[-9:, 20:] = np.nan
    vectors = [
        [None if index % 2 and np.isnan(x) else x for index, x in enumerate(row)]
        for row in matrix.tolist()
    ]
    vectors[-9:] = [vector[:20] for vector in vectors[-9:]]

    expected = []
    for a, b in product(range(30), repeat=2):
        x, y = matrix[np.isfinite(matrix[:, [a, b]]).all(axis=1)][:, [a, b]].T.tolist()
        expected.append(
            (
                a,
                b,
                len(x),
                (
                    statistics.correlation(x, y)
                    if min(len(set(x)), len(set(y))) > 1
                    else None
                ),
            )
        )
    result = vector_correlations(
        table("v array<double>", zip([*vectors, None, []], strict=True)), "v"
    )
    assert "Generate" not in get_executed_plan(result)
    assert_same_rows(result, expected)


def test_correlations_on_empty_input(table):
    empty_df = table("v array<double>", [])
    assert vector_correlations(empty_df, "v").count() == 0
    assert_same_rows(
        vector_correlations(empty_df, "v", 2),
        [(a, b, 0, None) for a in (0, 1) for b in (0, 1)],
    )


def test_lsh_recall_is_at_least_90_percent(spark, data_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(data_dir, "embeddings")
    }
    df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    result = find_lsh_neighbors(df, "vec_id", "embedding", 5, bucket_rows=128)
    neighbors = dict(collect_rows(result.neighbors))
    assert neighbors.keys() == vectors.keys() and all(
        len(set(ids) - {key}) == 5 for key, ids in neighbors.items()
    )
    radii = {key: kth_neighbour_distance(vectors, key, vectors) for key in vectors}
    hits = [
        np.linalg.norm(vectors[key] - vectors[other]) <= radii[key]
        for key in neighbors
        for other in neighbors[key]
    ]
    assert 0.9 <= np.mean(hits) < 1 and np.mean(hits) == pytest.approx(
        result.recall, abs=0.02
    )
    with pytest.raises(ValueError, match="recall of only"):
        find_lsh_neighbors(df, "vec_id", "embedding", 5, bucket_rows=32, max_tables=4)


def test_dense_cluster_is_split_into_bounded_buckets(table):
    rng = np.random.default_rng(1)
    matrix = np.vstack(
        [rng.normal(size=(1200, 16)), 3 + 1e-6 * rng.normal(size=(600, 16))]
    )
    points_df = table("id long, vector array<double>", enumerate(matrix.tolist()))
    buckets_df = assign_lsh_buckets(
        points_df.withColumns({"group": F.lit(0), "group_size": F.lit(1800)}),
        range(2),
        64,
        seed=1,
    )
    bucket_sizes = collect_pandas(buckets_df.groupBy("table", "bucket").count())[
        "count"
    ]
    assert bucket_sizes.sum() == 3600 and bucket_sizes.max() <= 64


def test_smote_handles_duplicates_and_tiny_classes_and_ignores_row_order(table):
    rng = np.random.default_rng(2)
    class_sizes = {0: 3000, 1: 40, 2: 2, 3: 1}
    rows = [
        (label, rng.normal(size=3).tolist())
        for label, size in class_sizes.items()
        for _ in range(size)
    ]
    rows = [(key, *row) for key, row in enumerate(rows + [(1, [9.0, 9.0, 0.0])] * 20)]
    synthetic = collect_pandas(
        smote_vectors(table(POINT_SCHEMA, rows), "id", "label", "vector")[0]
    )
    assert synthetic.groupby("label").sample_no.apply(sorted).to_dict() == {
        1: [*range(1, 2941)],
        2: [*range(1, 2999)],
    }
    assert (synthetic.base_id != synthetic.neighbor_id).all()
    assert all(
        list(vector) == [9.0, 9.0, 0.0]
        for vector in synthetic.vector[synthetic.base_id >= 3043]
    )
    base_counts = Counter(synthetic.base_id[synthetic.label == 1])
    assert (
        len(base_counts) == 60
        and max(base_counts.values()) < 80
        and synthetic.gap.mean() == pytest.approx(0.5, abs=0.02)
    )
    rerun_df, _ = smote_vectors(
        table(POINT_SCHEMA, rows[::-1]), "id", "label", "vector"
    )
    assert_same_rows(
        rerun_df.drop("vector"),
        synthetic.drop(columns="vector").itertuples(index=False),
    )


def test_class_balance_oversamples_by_interpolating_nearest_neighbors(
    spark, messy_dir, tmp_path
):
    rows = [
        row for row in read_rows(messy_dir, "embeddings") if row["label"] is not None
    ]
    vectors = {row["vec_id"]: np.array(row["embedding"] or [], float) for row in rows}
    labels = {row["vec_id"]: row["label"] for row in rows}
    finite_ids = [
        key
        for key, vector in vectors.items()
        if len(vector) and np.isfinite(vector).all()
    ]
    dim = statistics.mode(sorted(len(vectors[key]) for key in finite_ids))
    valid_ids = [key for key in finite_ids if len(vectors[key]) == dim]
    class_sizes = Counter(map(labels.get, valid_ids))

    result = collect_rows(embeddings.class_balance(spark, messy_dir, str(tmp_path)))
    added_counts = Counter(row[0] for row in result)
    assert result and added_counts == Counter(
        {
            label: max(class_sizes.values()) - size
            for label, size in class_sizes.items()
            if size > 1
        }
    )
    for label, _, base, neighbor, gap, vector in result:
        same_class_ids = [key for key in valid_ids if labels[key] == label]
        assert {base, neighbor} <= set(same_class_ids)
        assert np.linalg.norm(
            vectors[base] - vectors[neighbor]
        ) <= kth_neighbour_distance(vectors, base, same_class_ids)
        assert np.allclose(
            vector,
            vectors[base] + gap * (vectors[neighbor] - vectors[base]),
            rtol=1e-12,
        )
    counts_df = spark.read.json(str(tmp_path / "class_counts")).select(
        "label", "n_before", "n_after"
    )
    assert_same_rows(
        counts_df,
        [
            (label, size, size + added_counts[label])
            for label, size in class_sizes.items()
        ],
    )
