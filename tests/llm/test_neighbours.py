"""Test Hilbert curve adjacency and compare nearest neighbour search with brute force."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfworth.llm.hilbert import hilbert_index
from shelfworth.llm.neighbours import CurveSearchConfig, find_nearest_neighbours


def table(spark, ids, vectors):
    ids = pa.array(ids, pa.int64())
    columns = {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(("id", "norm", "score"), ids))
    )


def recall(spark, vectors, search):
    df = table(spark, range(len(vectors)), list(vectors))
    actual = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), search).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    assert (
        len({(row.query_id, row.vec_id) for row in actual})
        == len(actual)
        == 20 * len(scores)
    )
    assert all(
        r.score == pytest.approx(scores[r.query_id // 20, r.vec_id]) for r in actual
    )
    exact_top_k = np.argsort(-scores, axis=1)[:, :20]
    return np.mean([row.vec_id in exact_top_k[row.query_id // 20] for row in actual])


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    indices = hilbert_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert np.all(np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1)


def test_narrow_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32))[rng.integers(200, size=8_000)]
    vectors += 0.15 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (
        recall(spark, vectors, CurveSearchConfig(curves=4, block_rows=64, window=1))
        > 0.95
    )


def test_calibrated_window_gives_high_recall_on_unclustered_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4_000, 48)) * rng.uniform(0.5, 2, (4_000, 1))
    assert (
        recall(spark, vectors, CurveSearchConfig(block_rows=128, sample_queries=50))
        > 0.93
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1, 0]),
        (3, [2, 5]),
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-1, 0]),
        (2, [0.5, 0]),
    ]
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1, 1, 1]]
    df = table(
        spark,
        *zip(*valid, (None, [9, 9]), *((20 * i, v) for i, v in enumerate(invalid, 1))),
    )
    actual = find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"))
    assert sorted(map(tuple, actual.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, 0.5),
    ]
