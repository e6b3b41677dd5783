"""Whitening against the same steps in numpy. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from caisse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "mine", "mine") for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, components):
    """Vectors by whole steps, each different one once in the means and variances."""
    steps = np.floor(np.array(vectors) * 64).astype(int) + 1_000_000
    different = np.unique(steps, axis=0)
    count, sums = len(different), different.sum(0)
    centred = different - sums / count
    variances, directions = np.linalg.eigh(centred.T @ centred / count)
    variances, directions = variances[::-1], directions[:, ::-1][:, :components]
    return (count, ((count * steps - sums) ** 2).sum(1), (steps - sums / count) @ directions / np.sqrt(variances[:components]),
            variances[:components] / variances.sum())


def test_equals_numpy_with_repeated_and_unusable_vectors(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(1500, 5)) * [5, 3, 2, 1, 0.5]).tolist()
    good += good[:1] * 200
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = whiten(spark, table(spark, good + bad), 3).orderBy("vec_id", "component").collect()
    count, deviation, whitened, explained = expected(good, 3)
    assert [(r["vec_id"], r["component"]) for r in rows] == [(i, c) for i in range(len(good)) for c in (1, 2, 3)]
    assert {r["n"] for r in rows} == {count}
    assert [r["deviation"] for r in rows[::3]] == deviation.tolist()
    found = np.array([r["whitened"] for r in rows]).reshape(-1, 3)
    assert np.allclose(found * np.sign(found[0]), whitened * np.sign(whitened[0]), atol=1e-9)
    assert np.allclose([r["explained"] for r in rows[:3]], explained)
    assert max(r["identity_error"] for r in rows) < 1e-9


@pytest.mark.parametrize("vectors, whitened", [([], []), ([None, []], []), ([[1.0, 2.0]] * 3, [0.0] * 6)])
def test_nothing_to_tell_apart(spark, vectors, whitened):
    assert [r["whitened"] for r in whiten(spark, table(spark, vectors)).collect()] == whitened


def test_direction_without_variance_and_huge_entries(spark):
    rows = whiten(spark, table(spark, [[0.0, 7.0], [1.0, 7.0], [1e300, 7.0]])).orderBy("vec_id", "component").collect()
    assert [r["whitened"] for r in rows[1::2]] == [0.0] * 3
    assert all(np.isfinite(r["whitened"]) and r["identity_error"] < 1e-6 for r in rows)
