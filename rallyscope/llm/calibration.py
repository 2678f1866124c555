"""What the classifiers share: their labelled rows and probabilities from raw outputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Labelled documents that a classifier is fitted on at most, give or take a few.
LABELLED_DOCUMENTS = 100_000


def labelled(rows: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
             most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """The ``rows`` that have a label, with it.

    Ids with contradicting labels take the lower one.  More than ``most``
    labelled ids are thinned by a hash, so the labels can go to every executor
    and texts stay where they are.
    """
    one = labels.dropna(subset=[id_col, label_col]).groupBy(id_col).agg(
        F.min(label_col).alias(label_col))
    part = F.lit(most) / F.greatest(F.lit(one.count()), F.lit(1))
    thinned = one.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < part * (1 << 30))
    return rows.join(F.broadcast(thinned), id_col)


def logistic_line(label: np.ndarray, value: np.ndarray, rows: np.ndarray
                  ) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through counted (label, value) cells.

    Labels are drawn slightly together, so that separable classes give a
    finite slope.  The slope is never negative.
    """
    y, x, n = (np.asarray(a, float) for a in (label, value, rows))
    ones, zeros = n[y == 1].sum(), n[y == 0].sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    n, x = n / n.sum(), np.column_stack([x, np.ones(len(x))])
    line = np.array([0.1, 0.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ line))
        gradient = x.T @ (n * (target - p)) - [0.0, 1e-4 * line[1]]
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 1e-4])
        line = line + np.clip(np.linalg.solve(curve, gradient), -1, 1)
    return float(max(line[0], 1e-3)), float(line[1])
