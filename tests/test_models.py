"""Model fits checked against closed forms and direct NumPy computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rallyscope.models import lasso


def _logit(p):
    return math.log(p / (1 - p))


def _rows(spark, groups):
    """Rows of (zone, label) from {zone: (wins, trials)}."""
    data = []
    for zone, (wins, trials) in groups.items():
        data += [(zone, 1.0)] * wins + [(zone, 0.0)] * (trials - wins)
    return spark.createDataFrame(data, "zone string, label double")


def _moments_of(spark, x, y, folds):
    rows = spark.createDataFrame(
        [(int(f), (len(xi), np.flatnonzero(xi).tolist(), xi[xi != 0].tolist()), float(yi))
         for f, xi, yi in zip(folds, x, y)],
        "fold int, features struct<size:int,indices:array<int>,values:array<double>>, label double")
    return lasso.fold_moments(rows)


def test_one_predictor_lasso_is_a_soft_threshold(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(60, 8, size=(500, 1))
    y = 0.02 * x[:, 0] + rng.normal(0, 0.3, 500)
    moments = _moments_of(spark, x, y, np.ones(500))
    total = moments[1]
    sd = x[:, 0].std()
    c = np.mean((x[:, 0] - x[:, 0].mean()) * (y - y.mean())) / sd
    lambdas = np.array([abs(c) * 1.5, abs(c) * 0.5, abs(c) * 0.1])
    a, b = lasso.solve_path(total, lambdas)
    expected = np.sign(c) * np.maximum(abs(c) - lambdas, 0) / sd
    assert b[:, 0] == pytest.approx(expected, rel=1e-9, abs=1e-12)
    assert a == pytest.approx(y.mean() - x[:, 0].mean() * expected, rel=1e-9)
    assert lasso.lambda_path(total, 1)[0] == pytest.approx(abs(c), rel=1e-12)


def test_held_out_error_from_moments_matches_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    y = x @ np.array([1.0, -2.0, 0.0]) + rng.normal(size=300)
    folds = np.arange(300) % 3 + 1
    moments = _moments_of(spark, x, y, folds)
    beta = np.array([0.5, -1.0, 0.25])
    a = 0.3
    for f in (1, 2, 3):
        mask = folds == f
        direct = np.mean((y[mask] - a - x[mask] @ beta) ** 2)
        assert lasso.held_out_mse(moments[f], a, beta) == pytest.approx(direct, rel=1e-9)
    cv = lasso.cross_validate(moments)
    assert cv.lambda_1se >= cv.lambda_min
    assert len(cv.lambdas) == lasso.PATH_LENGTH
    assert cv.nonzero[0] == 0 and cv.nonzero[-1] >= 2


def test_moments_are_those_of_the_dense_rows(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 2, size=(200, 6)) * rng.integers(1, 4, size=(200, 6)).astype(float)
    x[:, 2] = 0.0
    y = rng.integers(0, 2, 200).astype(float)
    folds = np.arange(200) % 2
    for fold, m in _moments_of(spark, x, y, folds).items():
        own, won = x[folds == fold], y[folds == fold]
        assert (m.n, m.sy, m.syy) == (len(won), won.sum(), won @ won)
        assert m.sx.tolist() == own.sum(axis=0).tolist()
        assert m.sxy.tolist() == (own.T @ won).tolist()
        assert m.sxx.tolist() == (own.T @ own).tolist()
