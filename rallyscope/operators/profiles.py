"""Scoring and rate aggregation.

``speed_profile`` is the workhorse: it reduces fact-sized serve rows to one
row per (group, exact speed).  It is a plain hash aggregate, so Spark
combines map-side and a hot player only adds rows to the partial buffers of
each task, never to one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyscope.presets import CURRENT_WEIGHTS


def point_probability(outcome: str | Column = "pass_outcome",
                      weights: dict | None = None) -> Column:
    """Outcome text to point probability by exact match; anything else 0."""
    w = CURRENT_WEIGHTS if weights is None else weights
    col = F.col(outcome) if isinstance(outcome, str) else outcome
    expr = None
    for code, value in w.items():
        expr = (F.when(col == code, F.lit(float(value))) if expr is None
                else expr.when(col == code, F.lit(float(value))))
    return expr.otherwise(F.lit(0.0))


def score(df: DataFrame, weights: dict | None = None,
          outcome: str = "pass_outcome") -> DataFrame:
    """Add ``point_probability`` computed from the pass outcome."""
    return df.withColumn("point_probability", point_probability(outcome, weights))


def rate_aggregates(prob: str = "point_probability", count_name: str = "serves",
                    names=("avg_prob", "avg_err_perc", "avg_ace_perc")) -> list[Column]:
    """Count, mean probability, error share (p = 0) and ace share (p = 1)."""
    p = F.col(prob)
    return [
        F.count(F.lit(1)).alias(count_name),
        F.avg(p).alias(names[0]),
        F.avg(F.when(p == 0.0, 1.0).otherwise(0.0)).alias(names[1]),
        F.avg(F.when(p == 1.0, 1.0).otherwise(0.0)).alias(names[2]),
    ]


def speed_profile(scored: DataFrame, keys: list[str] | None = None,
                  speed: str = "serve_speed") -> DataFrame:
    """Rates per group and exact speed (no binning)."""
    group = (["server"] if keys is None else list(keys)) + [speed]
    return scored.groupBy(*group).agg(*rate_aggregates())


def guarded_share(flag: Column, guard: Column) -> Column:
    """Share of rows where ``flag`` holds; NULL when ``guard`` is NULL in any row.

    This is how a spreadsheet sum treats a missing cell: one blank makes the
    whole ratio unknown.
    """
    return F.when(F.count(guard) == F.count(F.lit(1)),
                  F.sum(F.when(flag, 1.0).otherwise(0.0)) / F.count(F.lit(1)))
