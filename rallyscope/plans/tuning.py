"""Settings and predictors chosen for each player from the player's own serves."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyscope.functions.parsing import not_in
from rallyscope.models.glm import FitResult, design_cells, fit_many, pattern_counts
from rallyscope.operators.bandwidths import left_out_errors
from rallyscope.operators.features import collect_levels, model_terms
from rallyscope.operators.ranking import COMPARE_DIGITS, best_two
from rallyscope.operators.smoothing import kernel_smooth
from rallyscope.plans.models import POINT_WIN_CATEGORICAL, POINT_WIN_TERMS, point_win_rows
from rallyscope.plans.serves import scored_serves
from rallyscope.presets import CURRENT, EXCLUDED_SERVERS
from rallyscope.session import ensure_checkpoint_dir

# Smoothing bandwidths to choose from, in km/h.
BANDWIDTHS = list(range(3, 31))

# Players fitted in the same passes, which bounds the sums that the driver adds up.
PLAYERS_AT_ONCE = 32
# AICs are compared after rounding to this many places.
AIC_DIGITS = 4


def bandwidth_selection(spark: SparkSession, root: str) -> DataFrame:
    """Each player's best bandwidth, and the speed that every bandwidth would recommend.

    The best one predicts serves at a speed best from the player's other speeds.
    Players whose speeds all lie too far apart for that keep the usual bandwidth.
    """
    p = F.col("point_probability")
    ensure_checkpoint_dir(spark)
    profile = scored_serves(spark, root).groupBy("server", "serve_speed").agg(
        F.count("*").alias("serves"), F.avg(p).alias("avg_prob"),
        (F.var_pop(p) * F.count("*")).alias("spread")).checkpoint()  # small, and read three times
    errors = left_out_errors(profile, ["server"], BANDWIDTHS)

    keys = ["server", "bandwidth"]
    tried = profile.select("server", "serve_speed", "avg_prob",
                           F.explode(F.array(*(F.lit(h) for h in BANDWIDTHS))).alias("bandwidth"))
    curves = kernel_smooth(tried.withColumn("_h", F.col("bandwidth").cast("double")), keys,
                           {"avg_prob": "point_prob"}, "_h")
    best = best_two(curves, keys, with_second=False)

    order = Window.partitionBy("server").orderBy(
        F.round("cv_error", COMPARE_DIGITS).asc_nulls_last(),
        (F.col("cv_error").isNull() & (F.col("bandwidth") != int(CURRENT.bandwidth))), "bandwidth")
    return best.join(errors, keys, "left").select(
        *keys, F.coalesce("judged_serves", F.lit(0)).cast("bigint").alias("judged_serves"), "cv_error",
        (F.row_number().over(order) == 1).alias("chosen"), "optimal_serve_velocity")


def select_predictors(fits: dict[tuple[str, ...], FitResult], predictors: list[str]) -> dict[str, float]:
    """Backward selection by AIC among fits of all subsets; each kept predictor's loss of AIC.

    Predictors that add no parameter to the others go first.  Of equally good
    candidates the last one goes.
    """
    kept = tuple(predictors)

    def without(name: str) -> FitResult:
        return fits[tuple(k for k in kept if k != name)]

    while True:
        now = fits[kept]
        idle = [k for k in kept if without(k).rank == now.rank]
        better = [k for k in kept if without(k).aic < now.aic]
        if idle:
            drop = idle[-1]
        elif better:
            drop = min(reversed(better), key=lambda k: round(without(k).aic, AIC_DIGITS))
        else:
            return {k: without(k).aic - now.aic for k in kept}
        kept = tuple(k for k in kept if k != drop)


def player_win_factors(spark: SparkSession, root: str) -> DataFrame:
    """Which serve attributes matter for winning the point, for each player.

    With five predictors there are 32 models per player.  All are fitted in the
    same passes over the counted serves, which takes fewer passes than fitting the
    candidates of one step after another.
    """
    rows = point_win_rows(spark, root).filter(
        F.col("server").isNotNull() & not_in("server", EXCLUDED_SERVERS))
    counts = pattern_counts(rows, POINT_WIN_TERMS, group=["server"])
    terms = model_terms(collect_levels(counts, POINT_WIN_CATEGORICAL), POINT_WIN_TERMS, {"serve_speed"})
    cells = design_cells(counts, terms, group=["server"])
    names, columns = [], {}
    for t in terms:
        columns[t.name] = list(range(len(names), len(names) + len(t.columns)))
        names += [n for n, _ in t.columns]
    subsets = [s for k in range(len(POINT_WIN_TERMS) + 1) for s in combinations(POINT_WIN_TERMS, k)]
    models = [sum((columns[t] for t in s), []) for s in subsets]

    players = [r["server"] for r in counts.select("server").distinct().orderBy("server").collect()]
    out = []
    for i in range(0, len(players), PLAYERS_AT_ONCE):
        some = players[i:i + PLAYERS_AT_ONCE]
        fits = fit_many(cells, names, models * len(some), group="server",
                        groups=[p for p in some for _ in models])
        for k, player in enumerate(some):
            own = dict(zip(subsets, fits[k * len(models):]))
            losses = select_predictors(own, POINT_WIN_TERMS)
            out += [(player, t, own[()].rows, t in losses, losses.get(t)) for t in POINT_WIN_TERMS]
    return spark.createDataFrame(out, "server int, predictor string, serves bigint, kept boolean, aic_loss double")
