"""Gaussian LASSO path with K-fold cross-validation from per-fold moments.

One aggregation computes, for every fold, the count, sums, cross products
and squared sums of the design rows and the response.  It adds up products of
the entries that a sparse row has, so the work of a row depends on its number
of factors, not on their levels.  Those
moments determine every fold's training fit (total minus the fold) and its
held-out squared error exactly, so the whole path for all folds is solved
on the driver from p x p matrices by covariance-form coordinate descent; no
row is ever collected and no fold refits touch the data again.

Columns are standardised with their 1/n standard deviation, the intercept
is free, the penalty is ``lambda * sum |beta|`` on ``RSS / (2n)``, and the
path has 100 log-spaced values from the smallest lambda that zeroes every
coefficient down to 1e-4 of it (1e-2 when there are more columns than rows).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_LENGTH = 100
# Convergence: largest squared coefficient step relative to the response variance.
CD_TOLERANCE = 1e-7
CD_MAX_SWEEPS = 100000


@dataclass
class Moments:
    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.sxx - o.sxx,
                       self.sxy - o.sxy, self.syy - o.syy)

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.sxx + o.sxx,
                       self.sxy + o.sxy, self.syy + o.syy)


def fold_moments(rows: DataFrame) -> dict[int, Moments]:
    """Per-fold moments of ``features`` and ``label``, taken over distinct rows and their counts.

    ``features`` are sparse: a struct of ``size``, ``indices`` and ``values``.  A
    constant and the label join each row's entries as columns -2 and -1, so sums and
    counts are products of two entries as well.
    """
    cells = rows.groupBy(F.col("fold").cast("int").alias("fold"), "features",
                         F.col("label").cast("double").alias("label")).count()

    def entry(at, value):
        return F.struct(at.cast("int").alias("at"), value.alias("value"))

    entries = F.concat(
        F.array(entry(F.lit(-2), F.lit(1.0)), entry(F.lit(-1), F.col("label"))),
        F.transform("features.indices", lambda at, i: entry(at, F.get("features.values", i))))
    pairs = (cells.select("fold", "count", F.col("features.size").alias("size"), entries.alias("entries"))
             .select("*", F.explode("entries").alias("a"))
             .select("fold", "count", "size", "a", F.explode("entries").alias("b"))
             .filter(F.col("a.at") <= F.col("b.at")))
    sums = pairs.groupBy("fold", F.col("a.at").alias("a"), F.col("b.at").alias("b")).agg(
        F.max("size").alias("size"), F.sum(F.col("count") * F.col("a.value") * F.col("b.value")).alias("total"))
    out: dict[int, Moments] = {}
    for fold, own in sums.toPandas().groupby("fold"):
        m = np.zeros((own["size"].iloc[0] + 2,) * 2)
        a, b = own["a"].to_numpy() + 2, own["b"].to_numpy() + 2
        m[a, b] = m[b, a] = own["total"].to_numpy()
        out[int(fold)] = Moments(m[0, 0], m[0, 2:], m[0, 1], m[2:, 2:], m[1, 2:], m[1, 1])
    return out


def _standardised(m: Moments):
    mx = m.sx / m.n
    my = m.sy / m.n
    cxx = m.sxx / m.n - np.outer(mx, mx)
    cxy = m.sxy / m.n - mx * my
    sd = np.sqrt(np.maximum(np.diag(cxx), 0.0))
    live = sd > 1e-12
    safe = np.where(live, sd, 1.0)
    g = cxx / np.outer(safe, safe)
    c = cxy / safe
    g[~live, :] = 0.0
    g[:, ~live] = 0.0
    c[~live] = 0.0
    return mx, my, sd, live, g, c


def lambda_path(m: Moments, p: int) -> np.ndarray:
    _, _, _, _, _, c = _standardised(m)
    top = float(np.max(np.abs(c))) if c.size else 0.0
    ratio = 1e-2 if m.n < p else 1e-4
    if top <= 0:
        return np.zeros(1)
    return top * ratio ** (np.arange(PATH_LENGTH) / (PATH_LENGTH - 1))


def solve_paths(moments: list[Moments], lambdas: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts (F x L) and coefficients (F x L x p) for several data sets.

    Coordinate descent runs on all data sets at once with warm starts along
    the path: full sweeps alternate with sweeps over the non-zero
    coefficients only, and a set has converged when no update moves the
    objective by more than ``CD_TOLERANCE`` times the response variance.
    """
    parts = [_standardised(m) for m in moments]
    mx = np.stack([q[0] for q in parts])
    my = np.array([q[1] for q in parts])
    sd = np.stack([q[2] for q in parts])
    live = np.stack([q[3] for q in parts])
    g = np.stack([q[4] for q in parts])
    c = np.stack([q[5] for q in parts])
    var_y = np.array([max(m.syy / m.n - (m.sy / m.n) ** 2, 1e-300) for m in moments])
    tol = CD_TOLERANCE * var_y
    n_sets, p = c.shape
    b = np.zeros((n_sets, p))
    resid = c.copy()                       # c - G b, kept up to date
    coefs = np.zeros((n_sets, len(lambdas), p))
    intercepts = np.zeros((n_sets, len(lambdas)))
    safe_sd = np.where(live, sd, 1.0)

    def sweep(columns, lam) -> bool:
        moved = False
        for j in columns:
            r = resid[:, j] + b[:, j]
            new = np.where(live[:, j], np.sign(r) * np.maximum(np.abs(r) - lam, 0.0), 0.0)
            delta = new - b[:, j]
            if np.any(delta != 0.0):
                resid[:] -= g[:, :, j] * delta[:, None]
                b[:, j] = new
                if np.any(delta * delta > tol):
                    moved = True
        return moved

    everything = range(p)
    for k, lam in enumerate(lambdas):
        for _ in range(CD_MAX_SWEEPS):
            if not sweep(everything, lam):
                break
            active = np.flatnonzero(np.any(b != 0.0, axis=0))
            for _ in range(CD_MAX_SWEEPS):
                if not sweep(active, lam):
                    break
        else:
            raise ArithmeticError(f"no LASSO solution at penalty {lam} after {CD_MAX_SWEEPS} sweeps")
        beta = np.where(live, b / safe_sd, 0.0)
        coefs[:, k, :] = beta
        intercepts[:, k] = my - np.einsum("fp,fp->f", mx, beta)
    return intercepts, coefs


def solve_path(m: Moments, lambdas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and coefficients (original scale) along the path."""
    a, b = solve_paths([m], lambdas)
    return a[0], b[0]


def held_out_mse(m: Moments, a: float, beta: np.ndarray) -> float:
    sse = (m.syy - 2 * a * m.sy - 2 * beta @ m.sxy + m.n * a * a + 2 * a * beta @ m.sx
           + beta @ m.sxx @ beta)
    return float(sse / m.n)


@dataclass
class CvResult:
    lambdas: np.ndarray
    cv_mean: np.ndarray
    cv_se: np.ndarray
    nonzero: np.ndarray
    lambda_min: float
    lambda_1se: float
    intercepts: np.ndarray
    coefs: np.ndarray


def cross_validate(folds: dict[int, Moments]) -> CvResult:
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    p = len(total.sx)
    lambdas = lambda_path(total, p)
    order = sorted(folds)
    sets = [total] + [total - folds[f] for f in order]
    a_all, b_all = solve_paths(sets, lambdas)
    intercepts, coefs = a_all[0], b_all[0]
    errors, weights = [], []
    for i, f in enumerate(order, start=1):
        held = folds[f]
        errors.append([held_out_mse(held, a_all[i, k], b_all[i, k])
                       for k in range(len(lambdas))])
        weights.append(held.n)
    err = np.array(errors)
    w = np.array(weights)
    cvm = (w[:, None] * err).sum(0) / w.sum()
    k = len(folds)
    cvsd = np.sqrt((w[:, None] * (err - cvm) ** 2).sum(0) / w.sum() / max(k - 1, 1))
    best = float(cvm.min())
    i_min = int(np.where(cvm <= best)[0][0])
    lambda_min = float(lambdas[cvm <= best].max())
    lambda_1se = float(lambdas[cvm <= best + cvsd[i_min]].max())
    nonzero = (np.abs(coefs) > 0).sum(1)
    return CvResult(lambdas, cvm, cvsd, nonzero, lambda_min, lambda_1se, intercepts, coefs)
