"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over the statistics
of its texts.  Class covariances are shrunk towards the pooled one and the
scale of its diagonal; a document's score is the difference of the two log
densities, taken from Mahalanobis distances with Cholesky factors computed
once, and calibrated to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rallyscope.llm.calibration import labelled, logistic_line
from rallyscope.llm.statistics import NAMES, text_statistics
from rallyscope.llm.storage import (array_function, free_name, read_table, staged,
                                    text_function)

POOLING = 0.5
RIDGE = 0.1
KEEP_AT = 0.7
#: Log-density differences are calibrated in steps of 1 between these bounds.
CLIP = 60.0


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): mean, inverse Cholesky factor, log normaliser; calibration line."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        density = [o - 0.5 * np.square((x - m) @ w.T).sum(axis=1)
                   for m, w, o in zip(self.means, self.whiteners, self.offsets)]
        return np.clip(density[1] - density[0], -CLIP, CLIP)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.difference(x) + self.intercept)))


def with_statistics(docs: DataFrame, text_col: str = "text", result: str = "statistics"
                    ) -> DataFrame:
    """``docs`` with the text's statistics as an array column."""
    def prepare():
        return lambda texts: pa.array([text_statistics(t) for t in texts.to_pylist()],
                                      pa.list_(pa.float64()))
    return docs.withColumn(result, text_function(prepare, "array<double>")(F.col(text_col)))


def _matrix(arrays: pa.Array, width: int) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moments(rows: DataFrame, width: int) -> dict[int, np.ndarray]:
    """Per class: the count, sum and sum of products of (1, x), added up in Spark."""
    def sums(batches):
        total = np.zeros((2, width + 1, width + 1))
        for b in batches:
            x = np.column_stack([np.ones(b.num_rows), _matrix(b.column("x"), width)])
            y = b.column("y").to_numpy()
            for k in (0, 1):
                total[k] += x[y == k].T @ x[y == k]
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, 1]), pa.array(total.reshape(2, -1).tolist())], ["y", "m"])

    cells = rows.mapInArrow(sums, "y long, m array<double>").select("y", F.posexplode("m"))
    out = {k: np.zeros((width + 1) ** 2) for k in (0, 1)}
    for y, pos, value in cells.groupBy("y", "pos").agg(F.sum("col")).collect():
        out[y][pos] = value
    return {k: m.reshape(width + 1, width + 1) for k, m in out.items()}


def fit_quality(rows: DataFrame, label_col: str = "quality", statistics: str = "statistics",
                pooling: float = POOLING, ridge: float = RIDGE) -> QualityModel | None:
    """Fit on every row with a label of 0 or 1; None when a class has no rows."""
    width = len(NAMES)
    label = F.expr(f"try_cast(`{label_col}` AS bigint)")
    train = rows.select(label.alias("y"), F.col(statistics).alias("x")).filter("y IN (0, 1)")
    moments = _moments(train, width)
    count = np.array([moments[k][0, 0] for k in (0, 1)])
    if not count.all():
        return None
    means = np.array([moments[k][0, 1:] / count[k] for k in (0, 1)])
    spread = np.array([moments[k][1:, 1:] / count[k] - np.outer(means[k], means[k])
                       for k in (0, 1)])
    pooled = np.einsum("k,kij->ij", count / count.sum(), spread)
    floor = np.diag(np.diag(pooled) + 1e-3)
    whiteners, offsets = [], []
    for k in (0, 1):
        factor = np.linalg.cholesky((1 - pooling) * spread[k] + pooling * pooled + ridge * floor)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log(count[k] / count.sum()) - np.log(np.diag(factor)).sum())
    model = QualityModel(means, np.array(whiteners), np.array(offsets))
    steps = train.select("y", F.round(_apply(model.difference, "x")).alias("d"))
    return QualityModel(means, model.whiteners, model.offsets,
                        *logistic_line(*steps.groupBy("y", "d").count().toPandas().to_numpy().T))


def _apply(function, statistics: str) -> Column:
    def prepare():
        return lambda arrays: pa.array(function(_matrix(arrays, len(NAMES))))
    return array_function(prepare, "double")(F.col(statistics))


def with_quality(rows: DataFrame, model: QualityModel | None, statistics: str = "statistics",
                 result: str = "score") -> DataFrame:
    """``rows`` with the probability, 0 to 1, that a document is good.

    NULL, empty and blank texts are scored by the statistics of no words.
    Without a model every row gets 0.5.
    """
    return rows.withColumn(result, _apply(model.score, statistics) if model else F.lit(0.5))


def keep_good(docs: DataFrame, labels: DataFrame, keep_at: float = KEEP_AT) -> DataFrame:
    """The rows of ``docs`` that score at least ``keep_at``, with unchanged columns.

    The model learns from the rows of ``docs`` with a ``quality`` in
    ``labels``; where it cannot learn, every row is kept.
    """
    known = labelled(docs.select("doc_id", "text"), labels, "quality")
    model = fit_quality(with_statistics(known))
    if model is None:
        return docs

    def prepare():
        # Statistics and score in one step, so that each task needs one Python process.
        return lambda texts: pa.array(model.score(np.array(
            [text_statistics(t) for t in texts.to_pylist()]).reshape(-1, len(NAMES))))
    score = free_name(docs, "score")
    scored = docs.withColumn(score, text_function(prepare, "double")(F.col("text")))
    return scored.filter(F.col(score) >= keep_at).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt without the held-out quarter."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = staged(with_statistics(docs).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "statistics"),
        "statistics")
    labels = read_table(spark, root, "labels")
    model = fit_quality(labelled(rows.filter("NOT held_out"), labels, "quality"))
    return with_quality(rows, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
