import numpy as np
import pytest

from tideflow.llm import whitening


def test_factor_and_rotations_give_the_eigenvectors():
    draw = np.random.default_rng(1)
    data = draw.standard_normal((200, 9)) * 10.0 ** -np.arange(9)
    data[:, 8] = data[:, 0] + data[:, 1]  # one direction less
    scatter = data.T @ data
    values, vectors = whitening.principal_components(scatter)
    want = np.linalg.eigvalsh(scatter)[::-1]
    assert len(values) == 8
    assert values == pytest.approx(want[:8], rel=1e-6)
    assert np.abs(vectors.T @ vectors - np.eye(8)).max() < 1e-10
    assert np.abs(scatter @ vectors - vectors * values).max() < 1e-10 * values[0]


def test_whitened_vectors_match_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    data = draw.standard_normal((300, 7)) @ draw.standard_normal((7, 7))
    rows = [(i, data[i % 250].tolist()) for i in range(300)]  # 50 repeated vectors
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5), 3).collect()
    whole = np.floor(256 * data[:250]).astype(int)
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 250)
    assert len(got) == 900 and {r.n for r in got} == {250}
    for r in got:
        own = whole[r.vec_id % 250]
        assert r.deviation == sum((250 * int(x) - int(s)) ** 2 for x, s in zip(own, whole.sum(axis=0)))
        want = (own - whole.mean(axis=0)) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1e30, 1.0]), (2, [float("nan"), 1.0]), (3, [1.0, None]), (4, []), (5, None), (None, [1.0, 1.0]), (6, [3.0]), (6, [3.0, 0.0]), (7, [float("inf")])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as n", "'x' as key", "2 as component")
    got = whitening.whiten(df).collect()
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in got if r.component == 1) == [(False, 0), (False, 1), (False, 4), (False, 6), (False, 6), (True, 0)]
    assert {r.n for r in got} == {5}
    assert whitening.whiten(df.where("vec_id = 6")).count() == 0  # equal vectors have no direction
    assert whitening.whiten(df.limit(0)).count() == 0
