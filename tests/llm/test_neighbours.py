from itertools import product

import numpy as np
import pytest

from stowhouse.llm.neighbours import hilbert_keys, find_nearest_neighbours
from stowhouse.session import create_local_df

INF, NAN = float("inf"), float("nan")


def make_vectors_df(spark, rows):
    padded_rows = [(*row, "clash", "clash") for row in rows]
    return create_local_df(
        spark,
        padded_rows,
        "vec_id long, embedding array<float>, probe string, score string",
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("noise", "widest"), [(0.25, 60), (100, 600)], ids=["clustered", "unstructured"]
)
def test_recall_against_brute_force(spark, monkeypatch, noise, widest):
    monkeypatch.setattr("stowhouse.llm.neighbours.BLOCK_ROWS", 64)
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(100, 32)).repeat(40, axis=0)
        + noise * rng.normal(size=(4000, 32))
    ).astype(np.float32)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), sample_rows=100
    ).collect()

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(4000)
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, 4000, 10)
        for neighbour_id in np.argsort(-similarities[query_id])[:5]
    }
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.93 * len(ground_truth)
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12
        for row in actual
    )
    assert actual[0].window < widest


def test_ties_duplicates_and_invalid_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [0.0, 0.0]),
        (3, [1.0, None]),
        (4, [NAN, 1.0]),
        (5, [INF, 1.0]),
        (6, []),
        (None, [1.0, 0.0]),
    ]
    rows = [
        *invalid_rows,
        *((n, [1.0, 0.0]) for n in range(100, 900)),
        (100, [1.0, 0.0]),
        (7, [2.0]),
        (8, [0.0, 1.0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 2, 3, 4, 5, 6, 100, 850)"), k=3
    )
    assert sorted(tuple(row)[:4] for row in neighbours_df.collect()) == [
        (query_id, rank, neighbour_id, 1.0)
        for query_id, neighbour_ids in ((100, (7, 101, 102)), (850, (7, 100, 101)))
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_than_k_candidates(spark, n_rows):
    vectors_df = make_vectors_df(spark, [(n, [1.0, float(n)]) for n in range(n_rows)])
    assert find_nearest_neighbours(vectors_df, vectors_df).count() == n_rows * (
        n_rows - 1
    )
