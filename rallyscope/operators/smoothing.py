"""Gaussian kernel smoothing of rate profiles (Nadaraya-Watson).

For a group with ``n`` distinct speeds ``x_i`` and rates ``y_i`` the curve is
evaluated on an even grid of ``n`` points from the lowest to the highest
speed::

    sigma = 0.3706506 * h          (the kernel's quartiles sit at +/- h/4)
    g_j   = lo + j * ((hi - lo) / (n - 1)),  j = 0..n-1, the last exactly hi
    w_ij  = exp(-0.5 * ((x_i - g_j) / sigma) ** 2)   if |x_i - g_j| <= 4 sigma
    fit_j = sum_i w_ij y_i / sum_i w_ij              (NULL if no x_i is in reach)

Each distinct speed counts once, whatever its number of serves, because the
input is the table of per-speed means.

The smoother makes one pass over the profile and needs no join.  Because the
grid is even, the grid indices a point can reach form one interval that is
computed arithmetically; the point emits a weighted contribution to each of
them, plus a weightless marker for one grid index of its own, so that every
one of the ``n`` grid points exists even when nothing is in reach.  A final
aggregate on (group, j) sums the weights.  Work is proportional to the number
of (point, grid point) pairs within reach, the same as a band join, but the
profile is scanned once and the plan never shuffles fact rows twice.

A group may hold most of the table, so no task ever takes a whole group.  Its
points are spread over ``SLICES`` slices by a hash of the speed, and each slice
sends its size and bounds to the others (see ``_with_bounds``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# sigma = KERNEL_SCALE * bandwidth for the normal kernel.
KERNEL_SCALE = 0.3706506
# Points further than REACH_SIGMAS * sigma get zero weight.
REACH_SIGMAS = 4.0
# Slices of a group that different tasks can work on.
SLICES = 16

# Rate columns of a speed profile and the names of their smoothed curves.
CURVE_RATES = {"avg_prob": "point_prob", "avg_err_perc": "error_perc",
               "avg_ace_perc": "ace_perc"}


def _bandwidth(bandwidth: float | str) -> Column:
    return F.col(bandwidth) if isinstance(bandwidth, str) else F.lit(float(bandwidth))


def _with_bounds(profile: DataFrame, keys: list[str], x: str,
                 totals: list[str] | None = None) -> DataFrame:
    """Attach the group's lowest and highest x, its size and a grid index for each row.

    The indices number a group's rows from 0 in no particular order.  The
    columns in ``totals`` are replaced by their sums over the group.

    Windows cover one slice of a group at a time.  The first row of a slice
    also carries a summary of it to every slice of the group, where a second
    window adds the summaries up.
    """
    summed = list(totals or [])
    sliced = profile.withColumn("_slice", F.pmod(F.xxhash64(x), F.lit(SLICES)).cast("int"))
    part = Window.partitionBy(*keys, "_slice")
    summary = F.struct(F.min(x).over(part).alias("lo"), F.max(x).over(part).alias("hi"),
                       F.count(F.lit(1)).over(part).alias("n"), F.col("_slice").alias("slice"),
                       *[F.sum(c).over(part).alias(f"t{i}") for i, c in enumerate(summed)])
    sliced = sliced.withColumns({"_summary": summary,
                                 "_place": F.row_number().over(part.orderBy(x))})
    everywhere = F.when(F.col("_place") == 1, F.sequence(F.lit(0), F.lit(SLICES - 1)))
    sent = F.concat(
        F.array(F.struct(F.col("_slice").alias("to"), F.lit(False).alias("sums"))),
        F.coalesce(F.transform(everywhere, lambda t: F.struct(t.alias("to"), F.lit(True).alias("sums"))),
                   F.array().cast("array<struct<to:int,sums:boolean>>")))
    rows = sliced.withColumn("_sent", F.explode(sent)).select(
        *profile.columns, "_place", F.col("_sent.to").alias("_to"),
        F.when(F.col("_sent.sums"), F.col("_summary")).alias("_summary"))
    whole = Window.partitionBy(*keys, "_to")
    earlier = F.when(F.col("_summary.slice") < F.col("_to"), F.col("_summary.n"))
    rows = rows.withColumns({
        "_lo": F.min("_summary.lo").over(whole), "_hi": F.max("_summary.hi").over(whole),
        "_n": F.sum("_summary.n").over(whole).cast("int"),
        "_j": (F.coalesce(F.sum(earlier).over(whole), F.lit(0)) + F.col("_place") - 1).cast("int"),
        **{c: F.sum(f"_summary.t{i}").over(whole) for i, c in enumerate(summed)}})
    return rows.filter(F.col("_summary").isNull()).drop("_summary", "_place", "_to")


def _step() -> Column:
    return F.try_divide(F.col("_hi") - F.col("_lo"), F.col("_n") - 1)


def _grid_value(j: Column) -> Column:
    step = _step()
    return F.when(j == F.col("_n") - 1, F.col("_hi")).otherwise(F.col("_lo") + j * step)


def smoothing_grid(profile: DataFrame, keys: list[str], x: str = "serve_speed",
                   out: str = "serve_velocity") -> DataFrame:
    """Even grid of ``n`` points per group from its lowest to highest ``x``.

    Each of the group's ``n`` distinct speeds yields one grid index ``j``; a
    group with one speed gets the single point ``lo``.
    """
    bounded = _with_bounds(profile.select(*keys, x), keys, x)
    return bounded.select(*keys, F.col("_j").alias("j"), _grid_value(F.col("_j")).alias(out))


def kernel_smooth(profile: DataFrame, keys: list[str], rates: dict[str, str],
                  bandwidth: float | str, x: str = "serve_speed",
                  out: str = "serve_velocity", totals: list[str] | None = None) -> DataFrame:
    """Smooth each ``rates`` column (input name -> output name) per group.

    ``bandwidth`` is a number, or the name of a column of ``profile`` that
    is constant within each group (as for per-request slices).  ``totals``
    names further columns to sum over the group.  Returns one row per grid
    point: ``keys``, ``j``, ``out``, the totals and the smoothed rates.
    """
    ys = list(rates)
    kept = list(totals or [])
    cols = [*keys, x, *ys] + ([bandwidth] if isinstance(bandwidth, str) else []) + kept
    bounded = _with_bounds(profile.select(*cols), keys, x, kept)

    sigma = F.lit(KERNEL_SCALE) * _bandwidth(bandwidth)
    reach = F.lit(REACH_SIGMAS) * sigma
    step = _step()

    def index(place, beyond: int):
        """Grid index of a place, held to the grid before it becomes an integer."""
        near = F.try_divide(place - F.col("_lo"), step) + beyond
        held = F.greatest(F.lit(-1.0), F.least(near, F.col("_n").cast("double")))
        return F.when(near.isNotNull(), held)

    first = F.greatest(F.lit(0), F.ceil(index(F.col(x) - reach, -1)).cast("int"))
    last = F.least(F.col("_n") - 1, F.floor(index(F.col(x) + reach, 1)).cast("int"))
    single = F.col("_n") == 1
    reachable = F.when(single, F.array(F.lit(0))).otherwise(
        F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>")))
    tagged = F.concat(
        F.transform(reachable, lambda j: F.struct(j.alias("j"), F.lit(True).alias("c"))),
        F.array(F.struct(F.col("_j").alias("j"), F.lit(False).alias("c"))))
    pairs = bounded.select(*keys, x, *ys, *kept, "_lo", "_hi", "_n",
                           sigma.alias("_sigma"), reach.alias("_reach"),
                           F.explode(tagged).alias("_t"))
    g = _grid_value(F.col("_t.j"))
    pairs = pairs.select(*keys, F.col("_t.j").alias("j"), g.alias(out), x, *ys, *kept,
                         F.col("_t.c").alias("_c"), "_sigma", "_reach")
    in_reach = F.col("_c") & (F.abs(F.col(x) - F.col(out)) <= F.col("_reach"))
    weight = F.when(in_reach, F.exp(F.lit(-0.5) * F.pow((F.col(x) - F.col(out))
                                                        / F.col("_sigma"), 2)))
    sums = [F.sum(weight).alias("_wsum")]
    sums += [F.sum(weight * F.col(y)).alias(f"_wy_{i}") for i, y in enumerate(ys)]
    agg = pairs.groupBy(*keys, "j").agg(F.max(out).alias(out),
                                        *[F.max(c).alias(c) for c in kept], *sums)
    return agg.select(*keys, "j", out, *kept,
                      *[F.try_divide(F.col(f"_wy_{i}"), F.col("_wsum")).alias(name)
                        for i, name in enumerate(rates.values())])
