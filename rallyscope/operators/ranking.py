"""Ranking of curve points: top-k with ties, best and second best.

Windows here are always partitioned by the curve's group and run over grid
points, whose number per group is the number of distinct speeds, never the
number of serves.  ``rank <= k`` and ``row_number <= k`` filters let
Catalyst plan a ``WindowGroupLimit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallyscope.functions.labels import range_label, round_half_even

# Values are compared after rounding to this many places, so that two
# mathematically equal smoothed values never rank apart on binary noise.
COMPARE_DIGITS = 12


def _compare(c: str):
    return F.round(F.col(c), COMPARE_DIGITS)


def top_k_with_ties(curves: DataFrame, keys: list[str], value: str = "point_prob",
                    k: int = 2, rank_name: str = "rank") -> DataFrame:
    """Rows whose value ranks within ``k`` (descending, NULLs last, ties share)."""
    w = Window.partitionBy(*keys).orderBy(_compare(value).desc_nulls_last())
    return (curves.withColumn(rank_name, F.rank().over(w).cast("int"))
                  .filter(F.col(rank_name) <= k))


def alternate_slots(rows: DataFrame, keys: list[str], value: str = "point_prob",
                    x: str = "serve_velocity") -> DataFrame:
    """Number rows per group by value desc, x asc; odd is 'best', even 'second'."""
    w = Window.partitionBy(*keys).orderBy(_compare(value).desc_nulls_last(), F.col(x).asc())
    return (rows.withColumn("position", F.row_number().over(w).cast("int"))
                .withColumn("slot", F.when(F.col("position") % 2 == 1, F.lit("best"))
                                     .otherwise(F.lit("second"))))


def best_two(curves: DataFrame, keys: list[str], value: str = "point_prob",
             x: str = "serve_velocity", with_second: bool = True,
             carry: list[str] | None = None) -> DataFrame:
    """One row per group: the best and second-best grid points.

    Points rank by value (rounded for comparison) descending with NULLs last,
    ties going to the lower speed.  Speeds are reported rounded half to even
    to whole km/h, probabilities to three places, with a +/- 2 km/h range.
    """
    w = Window.partitionBy(*keys).orderBy(_compare(value).desc_nulls_last(), F.col(x).asc())
    kept = list(carry or [])
    ranked = (curves.select(*keys, x, value, *kept)
                    .withColumn("_pos", F.row_number().over(w))
                    .filter(F.col("_pos") <= (2 if with_second else 1)))

    def pick(pos: int, c: str):
        return F.max(F.when(F.col("_pos") == pos, F.col(c)))

    agg = [pick(1, x).alias("_v1"), pick(1, value).alias("_p1"),
           *[F.max(c).alias(c) for c in kept]]
    if with_second:
        agg += [pick(2, x).alias("_v2"), pick(2, value).alias("_p2"),
                F.max(F.col("_pos")).alias("_npos")]
    best = ranked.groupBy(*keys).agg(*agg)
    v1 = round_half_even("_v1", 0)
    cols = [*keys, *kept, v1.alias("optimal_serve_velocity"),
            round_half_even("_p1", 3).alias("optimal_point_prob"),
            range_label(v1).alias("optimal_velocity_range")]
    if with_second:
        has2 = F.col("_npos") >= 2
        v2 = F.when(has2, round_half_even("_v2", 0))
        cols += [v2.alias("second_optimal_serve_velocity"),
                 F.when(has2, round_half_even("_p2", 3)).alias("second_optimal_point_prob"),
                 range_label(v2).alias("second_optimal_velocity_range")]
    return best.select(*cols)


def most_frequent(df: DataFrame, keys: list[str], value: str,
                  count_name: str = "n") -> DataFrame:
    """Per group, every ``value`` whose row count equals the group's maximum.

    NULL is a value of its own.  The count is a map-side combined aggregate,
    so the window afterwards only sees one row per (group, value).
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*keys)
    return (counts.withColumn("_max", F.max(count_name).over(w))
                  .filter(F.col(count_name) == F.col("_max"))
                  .drop("_max"))
