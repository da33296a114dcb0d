"""Whitening against plain exact arithmetic and a library's eigenvalues; all vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from retail_spark.llm import whitening

ODD = [None, [0.1, None, 0.3, 0.2], [float("nan"), 1.0, 1.0, 1.0], [math.inf, 0.0, 0.0, 0.0]]


def plain(vectors):
    """Exact deviations, and the covariance of the centred vectors."""
    size = max(map(len, vectors))
    x = [[math.floor(1024 * c) + 100_000 for c in v] + [100_000] * (size - len(v)) for v in vectors]
    sums = [sum(column) for column in zip(*x)]
    centred = np.array([[(len(x) * a - s) / len(x) for a, s in zip(row, sums)] for row in x])
    return [sum((len(x) * a - s) ** 2 for a, s in zip(row, sums)) for row in x], centred, centred.T @ centred / len(x)


def whitened(spark, rows, components=8, schema="id long, vector array<float>, whitened string"):
    df = spark.createDataFrame(rows, schema)
    model = whitening.fit_whitening(df, "vector", components)
    return model, whitening.whiten(df, "vector", model)


def test_whitening_equals_plain_arithmetic(spark):
    rng = random.Random(1)
    good = [[rng.gauss(0.2, 1 + 3 * (i % 3)) for i in range(12)] for _ in range(300)]
    good += [good[0], good[0], good[1][:7], []]
    rows = [(i, v, "old") for i, v in enumerate(good)] + [(1000 + i, v, None) for i, v in enumerate(ODD)]
    model, found = whitened(spark, rows)
    assert found.columns == ["id", "vector", "deviation", "whitened"]
    found = sorted(found.collect())
    stored = [np.float32(v).astype(float).tolist() for v in good]
    deviations, centred, cov = plain(stored)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert [r.id for r in found] == list(range(len(good))) and [int(r.deviation) for r in found] == deviations
    got = np.array([r.whitened for r in found])
    want = centred @ axes / np.sqrt(values)
    np.testing.assert_allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)
    np.testing.assert_allclose(model.explained, values / cov.trace(), rtol=1e-9)
    assert abs(got.T @ got / len(got) - np.eye(8)).max() < 1e-9 and model.identity_error < 1e-9


def test_numbers_that_leave_64_bits_stay_exact(spark):
    good = [[1e9, 3.0], [-2e12, 5.0], [7.5e13, -1e3], [0.0, 0.25]]
    _, found = whitened(spark, [(i, v, "") for i, v in enumerate(good)], schema="id long, vector array<double>, other string")
    assert [int(r.deviation) for r in sorted(found.collect())] == plain(good)[0]


@pytest.mark.parametrize("rows, coordinates", [
    ([], None), ([(1, None, "")], None), ([(1, [], "")], []), ([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [None, None])])
def test_tables_without_variance(spark, rows, coordinates):
    model, found = whitened(spark, rows)
    assert [r.whitened for r in found.collect()] == [coordinates] * (len(rows) if coordinates is not None else 0)
    assert model.identity_error is None


@pytest.mark.parametrize("values", [
    [5] * 4 + [1] * 26, [5, 5 - 1e-9, 5 - 2e-9, 4] + [0] * 26, [1e12] + [1] * 29, [3] * 30, list(range(30)), [2], [1e-9, 0], []])
def test_eigenpairs_equal_a_library(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.leading_eigenpairs(matrix, 8)
    scale = max(values, default=1)
    np.testing.assert_allclose(found, sorted(values, reverse=True)[:8], atol=1e-12 * scale)
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ axes, axes * found, atol=1e-12 * scale)
