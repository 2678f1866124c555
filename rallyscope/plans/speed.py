"""How fast should each player serve?  Profiles, smoothed curves, optima.

The chain is clean -> score -> per-speed profile -> Gaussian smoothing over
an even speed grid -> ranking.  Only the profile step reads fact-sized
input; it is a map-side combined aggregate, after which every table is
bounded by (groups x distinct speeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyscope.functions.labels import peak_label, series_label
from rallyscope.functions.parsing import not_in
from rallyscope.operators.peaks import local_peaks, mark_peaks
from rallyscope.operators.profiles import point_probability, score, speed_profile
from rallyscope.operators.ranking import alternate_slots, best_two, top_k_with_ties
from rallyscope.operators.reshape import RATE_SERIES, nest_curve, pack_curves, to_wide, unpack_curves
from rallyscope.operators.resampling import resampled_best_speeds
from rallyscope.operators.sampling import ordered_row_ids
from rallyscope.operators.smoothing import CURVE_RATES, kernel_smooth, smoothing_grid
from rallyscope.plans.legacy import clean_legacy_serves
from rallyscope.plans.serves import clean_serves
from rallyscope.presets import CURRENT, OLD_LOG, REPORT, Preset
from rallyscope.sources.tables import read_table


def profile_of(clean: DataFrame, keys: list[str], weights: dict) -> DataFrame:
    """Per (keys, exact speed) rates of already clean serves."""
    return speed_profile(score(clean, weights), keys)


def curves_of(profile: DataFrame, keys: list[str], bandwidth: float | str) -> DataFrame:
    """Smoothed point_prob, error_perc and ace_perc curves of a profile."""
    return kernel_smooth(profile, keys, CURVE_RATES, bandwidth).drop("j")


def player_speed_profile(spark: SparkSession, root: str,
                         preset: Preset = CURRENT) -> DataFrame:
    """Rates for each player at each exact serve speed."""
    return profile_of(clean_serves(spark, root), ["server"], preset.weights)


def smoothing_grid_query(spark: SparkSession, root: str) -> DataFrame:
    """Even grid of evaluation speeds per player."""
    return smoothing_grid(player_speed_profile(spark, root), ["server"])


def player_speed_curves(spark: SparkSession, root: str,
                        preset: Preset = CURRENT) -> DataFrame:
    """Kernel-smoothed rate curves per player (bandwidth from the preset)."""
    return curves_of(player_speed_profile(spark, root, preset), ["server"], preset.bandwidth)


def optimal_serve_speed(spark: SparkSession, root: str) -> DataFrame:
    """Best and second-best smoothed speed per player, with +/- 2 km/h ranges."""
    return best_two(player_speed_curves(spark, root), ["server"])


def top_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """The two highest earn-curve points per player, ties kept."""
    return (top_k_with_ties(player_speed_curves(spark, root), ["server"], k=2)
            .select("server", "serve_velocity", "point_prob", "rank"))


def ranked_curve_rows(spark: SparkSession, root: str) -> DataFrame:
    """Top curve points numbered per player; odd rows 'best', even 'second'."""
    return (alternate_slots(top_curve_points(spark, root), ["server"])
            .select("server", "serve_velocity", "position", "slot"))


def earn_curve_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Local maxima of each player's earn curve over five grid points."""
    curves = player_speed_curves(spark, root).select("server", "serve_velocity", "point_prob")
    return local_peaks(curves, ["server"])


def player_curves_long(spark: SparkSession, root: str) -> DataFrame:
    """All players' curves in long form (report weights, h = 5), peaks labelled.

    Peaks are flagged on the wide curves with a window, then the three rates
    are unpivoted, so the curves are computed once and never joined back.
    """
    curves = mark_peaks(player_speed_curves(spark, root, REPORT), ["server"], name="_peak")
    long = (curves.unpivot(["server", "serve_velocity", "_peak"], RATE_SERIES,
                           "perc_type", "percentage")
            .withColumn("series_label", series_label("perc_type")))
    is_peak = (F.col("perc_type") == "point_prob") & F.col("_peak")
    return long.select("server", "serve_velocity", "perc_type", "series_label", "percentage",
                       is_peak.alias("is_peak"),
                       F.when(is_peak, peak_label("percentage", "serve_velocity"))
                       .alias("peak_label"))


def curves_wide(spark: SparkSession, root: str) -> DataFrame:
    """Long-form curve rows turned back into one row per grid point."""
    long = player_curves_long(spark, root)
    return (to_wide(long, ["server", "serve_velocity"])
            .select("server", "serve_velocity", "point_prob", "error_perc", "ace_perc"))


def nested_curves(spark: SparkSession, root: str) -> DataFrame:
    """Each player's earn curve as parallel speed and value arrays."""
    return nest_curve(player_speed_curves(spark, root), ["server"])


def unnested_curves(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed curves packed into one row per player, then one row per grid point again."""
    columns = ["serve_velocity", *RATE_SERIES]
    packed = pack_curves(player_speed_curves(spark, root), ["server"], columns)
    return unpack_curves(packed, ["server"], columns)


def sorted_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows numbered 1..N by server, then speed, for export.

    The numbers come from a sort across all tasks, so neither the table nor a
    player with many speeds passes through a single one.
    """
    profile = player_speed_profile(spark, root).select("server", "serve_speed", "avg_prob")
    return ordered_row_ids(profile, ["server", "serve_speed"], "row_order").select(
        "row_order", "server", "serve_speed", "avg_prob")


def optimal_speed_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Best smoothed speed for every (player, serve type) pair.

    The smoother sums the pair's serves from its profile, so the log is read once.
    """
    keys = ["server", "serve_type"]
    profile = profile_of(clean_serves(spark, root), keys, CURRENT.weights)
    curves = kernel_smooth(profile, keys, CURVE_RATES, CURRENT.bandwidth, totals=["serves"])
    return best_two(curves, keys, with_second=False, carry=["serves"])


def main_type_profile(clean: DataFrame, weights: dict) -> DataFrame:
    """Per-speed profile of each player's most-used serve type(s), in one pass.

    Partial sums are kept per (player, type, speed); type totals and the
    per-player maximum come from windows over that small table, and the kept
    types are summed back per (player, speed).  The serve rows are read and
    shuffled once, and no window ever spans one player's serves.
    """
    p = point_probability("pass_outcome", weights)
    sums = (clean.groupBy("server", "serve_type", "serve_speed")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(p).alias("_p"),
                 F.count_if(p == 0.0).alias("_err"), F.count_if(p == 1.0).alias("_ace")))
    by_type = Window.partitionBy("server", "serve_type")
    by_player = Window.partitionBy("server")
    sums = sums.withColumn("_type_n", F.sum("_n").over(by_type))
    sums = sums.withColumn("_top", F.max("_type_n").over(by_player))
    kept = sums.filter(F.col("_type_n") == F.col("_top"))
    per = (kept.groupBy("server", "serve_speed")
           .agg(F.sum("_n").alias("serves"), F.sum("_p").alias("_p"),
                F.sum("_err").alias("_err"), F.sum("_ace").alias("_ace")))
    return per.select("server", "serve_speed", "serves",
                      (F.col("_p") / F.col("serves")).alias("avg_prob"),
                      (F.col("_err") / F.col("serves")).alias("avg_err_perc"),
                      (F.col("_ace") / F.col("serves")).alias("avg_ace_perc"))


def optimal_speed_main_type(spark: SparkSession, root: str) -> DataFrame:
    """Optimal speeds on each player's main serve type (report constants)."""
    clean = clean_serves(spark, root).filter(not_in("server", REPORT.excluded_servers))
    profile = main_type_profile(clean, REPORT.weights)
    return best_two(curves_of(profile, ["server"], REPORT.bandwidth), ["server"])


def roster_optimal_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Optimal speeds with the roster name and role of each player.

    The roster is a small dimension; Spark's size-checked broadcast picks
    the join strategy from its statistics.
    """
    players = (read_table(spark, root, "players")
               .select(F.col("roster_number").alias("server"), "display_name", "role"))
    best = optimal_serve_speed(spark, root)
    return (best.join(players, "server", "left")
            .select("server", "display_name", "role", "optimal_serve_velocity",
                    "optimal_point_prob", "optimal_velocity_range"))


def _best_of_log(clean: DataFrame, preset: Preset, name: str) -> DataFrame:
    """Serves, best speed and its probability per player, in columns starting with ``name``."""
    profile = profile_of(clean, ["server"], preset.weights)
    curves = kernel_smooth(profile, ["server"], CURVE_RATES, preset.bandwidth, totals=["serves"])
    best = best_two(curves, ["server"], with_second=False, carry=["serves"])
    return best.select("server", F.col("serves").alias(f"{name}_serves"),
                       F.col("optimal_serve_velocity").alias(f"{name}_velocity"),
                       F.col("optimal_point_prob").alias(f"{name}_point_prob"))


def optimal_speed_old_new(spark: SparkSession, root: str) -> DataFrame:
    """Each player's best speed in the old log beside that in the current one."""
    old = _best_of_log(clean_legacy_serves(spark, root), OLD_LOG, "old")
    new = _best_of_log(clean_serves(spark, root), CURRENT, "new")
    serves = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_serves", "new_serves")]
    return old.join(new, "server", "full").select(
        "server", *serves, "old_velocity", "new_velocity", "old_point_prob", "new_point_prob",
        (F.col("new_velocity") - F.col("old_velocity")).alias("velocity_change"))


# Resampled best speeds this close to the recommended one support it.
SUPPORT_KMH = 2
# Share of resamples that may lie beyond either end of the reported range.
TAIL_SHARE = 0.05


def optimal_speed_stability(spark: SparkSession, root: str) -> DataFrame:
    """How far each player's best speed holds when the serves are drawn anew 200 times."""
    scored = score(clean_serves(spark, root), CURRENT.weights)
    cells = scored.groupBy("server", "serve_speed", "point_probability").agg(
        F.count("*").alias("serves"))
    drawn = resampled_best_speeds(cells, CURRENT.bandwidth)
    player = Window.partitionBy("server")
    allowed = TAIL_SHARE * F.count("*").over(player)
    ends = drawn.select(
        "server", "velocity",
        (F.rank().over(player.orderBy("velocity")) - 1 <= allowed).alias("_low"),
        (F.rank().over(player.orderBy(F.desc("velocity"))) - 1 <= allowed).alias("_high"))
    best = _best_of_log(clean_serves(spark, root), CURRENT, "all")
    near = F.abs(F.col("velocity") - F.col("all_velocity")) <= SUPPORT_KMH
    return best.join(ends, "server", "left").groupBy(
        "server", F.col("all_serves").cast("bigint").alias("serves"),
        F.col("all_velocity").alias("optimal_serve_velocity")).agg(
            F.avg(near.cast("double")).alias("support"),
            F.max(F.when(F.col("_low"), F.col("velocity"))).alias("low_velocity"),
            F.min(F.when(F.col("_high"), F.col("velocity"))).alias("high_velocity"))
