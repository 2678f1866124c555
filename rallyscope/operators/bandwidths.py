"""How well smoothed rates predict serves that they have not seen, per bandwidth.

A speed is predicted from the group's other speeds only, so a bandwidth can't
win by repeating what it is judged on.  Pairs of speeds are found by an equal
join: speeds are cut into blocks as wide as the widest kernel reaches, and each
speed also takes part in the two blocks beside its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyscope.operators.smoothing import KERNEL_SCALE, REACH_SIGMAS


def _sigma(bandwidth: Column) -> Column:
    return F.lit(KERNEL_SCALE) * bandwidth


def left_out_errors(profile: DataFrame, keys: list[str], bandwidths: list[int]) -> DataFrame:
    """Mean squared error of the smoothed rate per group and ``bandwidth``.

    ``profile`` has a row per group and ``serve_speed`` with its ``serves``, their
    mean ``avg_prob`` and ``spread``, the sum of their squared deviations from it.
    Only speeds that even the narrowest bandwidth can predict are judged, so all
    bandwidths face the same ``judged_serves``.  Groups without any have no row.
    """
    block = F.floor(F.col("serve_speed") / (REACH_SIGMAS * KERNEL_SCALE * max(bandwidths)))
    judged = profile.select(*keys, "serve_speed", "serves", "avg_prob", "spread", block.alias("_block"))
    others = profile.select(*keys, F.col("serve_speed").alias("_speed"), F.col("avg_prob").alias("_rate"),
                            F.explode(F.array(block - 1, block, block + 1)).alias("_block"))
    away = F.abs(F.col("serve_speed") - F.col("_speed"))
    tried = F.array(*(F.lit(h) for h in sorted(bandwidths)))
    pairs = judged.join(others, [*keys, "_block"]).filter(away > 0).select(
        *keys, "serve_speed", "serves", "avg_prob", "spread", "_rate", away.alias("_away"),
        F.explode(F.filter(tried, lambda h: away <= REACH_SIGMAS * _sigma(h))).alias("bandwidth"))
    weight = F.exp(F.lit(-0.5) * F.pow(F.col("_away") / _sigma(F.col("bandwidth")), 2))
    speed = [*keys, "serve_speed"]
    predicted = pairs.groupBy(*speed, "bandwidth").agg(
        *(F.first(c).alias(c) for c in ("serves", "avg_prob", "spread")),
        (F.sum(weight * F.col("_rate")) / F.sum(weight)).alias("_predicted"))
    narrowest = F.min("bandwidth").over(Window.partitionBy(*speed))
    error = F.col("spread") + F.col("serves") * F.pow(F.col("avg_prob") - F.col("_predicted"), 2)
    return predicted.withColumn("_narrowest", narrowest).filter(
        F.col("_narrowest") == min(bandwidths)).groupBy(*keys, "bandwidth").agg(
            F.sum("serves").alias("judged_serves"), (F.sum(error) / F.sum("serves")).alias("cv_error"))
