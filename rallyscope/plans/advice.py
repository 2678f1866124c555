"""Does the recommended serve speed pay off?  A month-by-month test on later serves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyscope.operators.profiles import score
from rallyscope.operators.ranking import best_two
from rallyscope.operators.smoothing import kernel_smooth
from rallyscope.plans.serves import clean_serves
from rallyscope.presets import CURRENT
from rallyscope.session import ensure_checkpoint_dir
from rallyscope.sources.tables import read_table

# A serve this close to the advised speed followed the advice.
FOLLOWED_KMH = 2


def monthly_cells(spark: SparkSession, root: str) -> DataFrame:
    """Serves and their summed point probability per player, month of the match and speed."""
    months = read_table(spark, root, "matches").select(
        "match_id", F.trunc("match_date", "month").alias("month"))
    scored = score(clean_serves(spark, root), CURRENT.weights).join(months, "match_id")
    return scored.groupBy("server", "month", "serve_speed").agg(
        F.count("*").alias("serves"), F.sum("point_probability").alias("won"))


def advice_by_month(cells: DataFrame) -> DataFrame:
    """Each player's best speed as known before each month, from all earlier months alone.

    Months meet the small table of cells, never the serves themselves.
    """
    months = cells.select("server", "month").distinct()
    earlier = cells.withColumnRenamed("month", "_past").join(months, "server").filter("_past < month")
    profile = earlier.groupBy("server", "month", "serve_speed").agg(
        F.sum("serves").alias("serves"), (F.sum("won") / F.sum("serves")).alias("avg_prob"))
    keys = ["server", "month"]
    curves = kernel_smooth(profile, keys, {"avg_prob": "point_prob"}, CURRENT.bandwidth)
    best = best_two(curves, keys, with_second=False).select(
        *keys, F.col("optimal_serve_velocity").alias("advised_velocity"))
    return best.join(profile.groupBy(*keys).agg(F.sum("serves").alias("past_serves")), keys)


def speed_advice_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Serves near the speed advised before their month against the player's others."""
    cells = monthly_cells(spark, root)
    ensure_checkpoint_dir(spark)
    cells = cells.checkpoint()  # small, and read four times
    followed = F.abs(F.col("serve_speed") - F.col("advised_velocity")) <= FOLLOWED_KMH

    def total(value: str, chosen: Column) -> Column:
        return F.sum(F.when(chosen, F.col(value)).otherwise(0))

    sums = cells.join(advice_by_month(cells), ["server", "month"]).groupBy(
        "server", "month", F.col("past_serves").cast("bigint").alias("past_serves"), "advised_velocity").agg(
        total("serves", followed).cast("bigint").alias("followed"),
        total("serves", ~followed).cast("bigint").alias("other"),
        total("won", followed).alias("_won"), total("won", ~followed).alias("_other_won"))
    rated = sums.withColumns({"followed_prob": F.try_divide("_won", "followed"),
                              "other_prob": F.try_divide("_other_won", "other")})
    return rated.drop("_won", "_other_won").withColumn("gain", F.col("followed_prob") - F.col("other_prob"))
