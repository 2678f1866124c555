"""Dense row numbering and exact seeded sampling without a global window.

A ``row_number()`` over an unpartitioned window pulls every row into one task.
Numbering here sorts across all tasks instead and adds up the sizes of the
sorted parts.  The exact sample is a cut through a seeded hash: counting finds
the last chosen row, and one comparison per row does the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallyscope.session import scratch_path


def ordered_row_ids(df: DataFrame, order: list[str], name: str = "row_id") -> DataFrame:
    """Add ``name`` = 1..N following ascending ``order``.

    The sorted rows are written once to the shared folder, so the numbers hold
    even if a machine is lost; ``df`` is sampled and read once for the sort.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "ordered-rows")
    # The id of a sorted row: its part in the upper bits, its place there in the lower 33.
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path).withColumn(
        "_part", F.shiftright("_place", 33))
    # One row per part, so this window is small whatever the table.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (rows.join(parts, "_part").withColumn(name, F.col("_before") + place + 1)
                .drop("_part", "_place", "_before"))


def seeded_hash(keys: list[str], seed: int) -> Column:
    """A 60-bit hash of the seed and the key text, stable across runs."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


# Hash intervals counted at once, and rows among which the last one is looked up.
INTERVALS = 4096
FEW_ROWS = 10_000


def exact_sample_flag(df: DataFrame, keys: list[str], fraction: float, seed: int,
                      name: str = "in_sample") -> DataFrame:
    """Flag exactly ``floor(N * fraction)`` rows, chosen by a seeded hash.

    The chosen set depends only on the seed and the values of ``keys``, which
    tell all rows apart, never on partitioning or run order.
    """
    hashed = df.withColumn("_h", seeded_hash(keys, seed))
    need = math.floor(df.count() * float(fraction))
    if need == 0:
        return df.withColumn(name, F.lit(False))
    low, width, inside = 0, 1 << 60, None
    while inside is None or (inside > FEW_ROWS and width > 1):
        step = max(1, width // INTERVALS)
        near = hashed.filter((F.col("_h") >= low) & (F.col("_h") < low + width))
        counts = near.groupBy(F.expr(f"(_h - {low}L) DIV {step}L").alias("i")).count()
        for i, inside in sorted(counts.collect()):
            if need <= inside:
                break
            need -= inside
        low, width = low + i * step, step
    near = hashed.filter((F.col("_h") >= low) & (F.col("_h") < low + width))
    last = near.select("_h", *keys).orderBy("_h", *keys).limit(need).tail(1)[0]
    types = dict(df.dtypes)
    cut = F.struct(F.lit(last[0]).alias("_h"), *(F.lit(last[k]).cast(types[k]).alias(k) for k in keys))
    return hashed.withColumn(name, F.struct("_h", *keys) <= cut).drop("_h")
