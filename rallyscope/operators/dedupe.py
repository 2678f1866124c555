"""Keep the current version of each keyed row.

Scouts re-upload workbooks and correct rows after the fact, so a serve can
appear several times.  The current version is the one recorded last.  The
ranking window is partitioned by the key, and the ``rank == 1`` filter lets
Catalyst insert a ``WindowGroupLimit`` before the shuffle, so repeated rows
are thinned map-side.  Keys are unique serves, so no window partition is
ever large even when a player or a file holds a big share of the data.

Ranking sorts, and a task sorts all of its rows at once.  A large table is
therefore dealt out by key first, into more parts the more rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that a task sorts or hashes at a time, so its memory does not grow with the table.
ROWS_PER_TASK = 1_000_000

# A task that reads a file split of the usual 128 MB can meet this many times as many rows.
SHARES_PER_SPLIT = 8


def parts_needed(df: DataFrame, per_share: int = 1) -> int:
    """Parts, ``per_share`` for every ``ROWS_PER_TASK`` rows of ``df``; 0 if its tasks are small anyway.

    A task that writes more parts than Spark's ``bypassMergeThreshold`` holds and
    sorts its whole file split first.  Larger parts take less memory than that, so
    their number stays at the threshold until they would grow as large as a split.

    Counting Parquet rows reads no more than the files' footers.
    """
    spark = df.sparkSession
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = -(-df.count() // ROWS_PER_TASK)
    if shares <= min(shuffled, spark.sparkContext.defaultParallelism):
        return 0
    parts = per_share * max(shares, shuffled)
    unsorted = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return unsorted if unsorted < parts <= SHARES_PER_SPLIT * unsorted else parts


def latest_rows(df: DataFrame, key: str | list[str] = "serve_id",
                order: str = "recorded_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` value.

    Rows tied on (key, order) must be copies of each other; the choice
    among them is then irrelevant.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if parts := parts_needed(df):
        df = df.repartition(parts, *keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return (df.withColumn("_version", F.row_number().over(w))
              .filter(F.col("_version") == 1)
              .drop("_version"))
