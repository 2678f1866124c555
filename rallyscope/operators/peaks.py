"""Local maxima of smoothed curves.

A point is a peak when it equals the maximum of the ``span`` points centred
on it; the first and last ``span // 2`` points never qualify, and peaks in
the lowest ``threshold`` share of the curve's range are ignored.  NULL
points are removed first.  Values are compared rounded to 12 places.

The window is partitioned by curve and ordered by speed, so it touches only
grid points of one curve at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallyscope.operators.ranking import COMPARE_DIGITS


def mark_peaks(curves: DataFrame, keys: list[str], value: str = "point_prob",
               x: str = "serve_velocity", span: int = 5, threshold: float = 0.01,
               name: str = "is_peak") -> DataFrame:
    """Add a boolean ``name``: whether the row is a local peak of its curve.

    NULL points are ordered after all others, so the centred window of any
    point that can qualify only ever spans non-NULL points; NULL points are
    never peaks.  Every row is kept, so the flag can be used without a join.
    """
    half = span // 2
    v = F.round(F.col(value), COMPARE_DIGITS)
    ordered = Window.partitionBy(*keys).orderBy(F.col(value).isNull(), F.col(x))
    centred = ordered.rowsBetween(-half, half)
    whole = Window.partitionBy(*keys)
    marked = (curves.withColumn("_v", v)
              .withColumn("_pos", F.row_number().over(ordered))
              .withColumn("_n", F.count("_v").over(whole))
              .withColumn("_wmax", F.max("_v").over(centred))
              .withColumn("_lo", F.min("_v").over(whole))
              .withColumn("_hi", F.max("_v").over(whole)))
    peak = (F.col("_v").isNotNull()
            & (F.col("_pos") > half) & (F.col("_pos") <= F.col("_n") - half)
            & (F.col("_v") == F.col("_wmax"))
            & (F.col("_v") >= F.col("_lo") + F.lit(threshold) * (F.col("_hi") - F.col("_lo"))))
    return (marked.withColumn(name, F.coalesce(peak, F.lit(False)))
                  .drop("_v", "_pos", "_n", "_wmax", "_lo", "_hi"))


def local_peaks(curves: DataFrame, keys: list[str], value: str = "point_prob",
                x: str = "serve_velocity", span: int = 5,
                threshold: float = 0.01) -> DataFrame:
    """Rows of ``curves`` that are local peaks, with all their columns."""
    marked = mark_peaks(curves, keys, value, x, span, threshold, name="_peak")
    return marked.filter(F.col("_peak")).drop("_peak")
