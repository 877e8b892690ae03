"""Whitening against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from cardlake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own column") for i, v in enumerate(vectors)], SCHEMA)


def plain(vectors):
    """Exact deviations, variances by size, and whitened vectors."""
    x = np.floor(1024 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64) + 100_000
    centred = x - x.sum(axis=0) / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    deviation = ((len(x) * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    return deviation, values[::-1], axes[:, ::-1], centred


def test_same_as_eigenvectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.05, 1, 12)).tolist()
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0], []]
    got = whiten(table(spark, [*vectors, *odd]).repartition(4)).toPandas().sort_values(["component", "vec_id"])
    deviation, values, axes, centred = plain(vectors)
    assert len(got) == 8 * len(vectors) and (got["n"] == len(vectors)).all()
    for k in range(8):
        part = got[got["component"] == k + 1]
        want = centred @ axes[:, k] / np.sqrt(values[k])
        sign = np.sign(part["whitened"].to_numpy() @ want)
        assert np.allclose(sign * part["whitened"], want, atol=1e-9)
        assert part["explained"].iloc[0] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert [int(d) for d in part["deviation"]] == deviation.tolist()
    assert (got["identity_error"] < 1e-9).all()


def test_equal_variances_and_directions_without_any(spark):
    corners = [[float(a), float(b), float(c), 0.5] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    got = whiten(table(spark, corners * 2)).toPandas()
    assert sorted(got["component"].unique()) == [1, 2, 3] and len(got) == 48
    assert np.allclose(got["explained"], 1 / 3) and (got["identity_error"] < 1e-9).all()


def test_few_or_no_vectors(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whiten(table(spark, vectors)).count() == 0
    assert {r["component"] for r in whiten(table(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()} == {1}


def test_sums_beyond_a_long(spark):
    vectors = [[3e8, 0.0], [-3e8, 1.0], [0.0, 7.0]]
    got = {r["vec_id"]: int(r["deviation"]) for r in whiten(table(spark, vectors)).collect()}
    assert got == dict(enumerate(plain(vectors)[0].tolist()))
