"""Ranks of all rows of a table by a distributed least-significant-digit radix sort.

The sort key is a few whole numbers, cut into digits.  One pass per digit, the
last digit first, moves every row to its exact place by a stable counting sort:
tasks count their digits, prefix sums over those counts say where each task's
rows with each digit begin, and a row's place follows from that.  All partitions
get equally many rows, whatever the keys look like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from rallyscope.llm.storage import local_table, staged

DIGIT_BITS = 12
PARTITION_ROWS = 1 << 20


def _digits(key: Column, low: int, high: int) -> list[Column]:
    """The digits of a key between ``low`` and ``high``, last one first; none if all are equal."""
    if high - low < 1 << 63:
        value, bits = key - F.lit(low), (high - low).bit_length()
    else:  # with the sign bit turned, two's complement sorts as an unsigned number
        value, bits = key.bitwiseXOR(F.lit(-1 << 63)), 64
    return [F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")
            for at in range(0, bits, DIGIT_BITS)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number and how many of its earlier rows have the same digit."""
    part, seen = TaskContext.get().partitionId(), np.zeros(1 << DIGIT_BITS, np.int64)
    for batch in batches:
        digit = batch.column("digit").to_numpy()
        order = np.argsort(digit, kind="stable")
        counts = np.bincount(digit, minlength=len(seen))
        among = np.empty(len(digit), np.int64)
        among[order] = np.arange(len(digit)) + np.repeat(seen - np.cumsum(counts) + counts, counts)
        seen += counts
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(digit), part, np.int32)), pa.array(among)],
            [*batch.schema.names, "part", "among"])


def _placed(rows: DataFrame) -> DataFrame:
    """Rows of ``_counted`` with their place ``at`` among all rows, from 0."""
    counts = rows.groupBy("digit", "part").count()
    # One total per digit value, so the driver's share is bounded by the digit's width.
    before, bases = 0, []
    for digit, n in sorted(counts.groupBy("digit").agg(F.sum("count")).collect()):
        bases.append((digit, before))
        before += n
    earlier = F.sum("count").over(Window.partitionBy("digit").orderBy("part")) - F.col("count")
    starts = counts.select("digit", "part", earlier.alias("earlier")).join(
        local_table(rows.sparkSession, bases, "digit int, base long"), "digit")
    return rows.join(starts, ["digit", "part"]).withColumn(
        "at", F.col("base") + F.col("earlier") + F.col("among"))


def with_ranks(df: DataFrame, by: list[Column], result: str = "rank") -> DataFrame:
    """``df`` with each row's rank from 1 in the order of the whole-number columns ``by``.

    All keys ascend; a NULL key comes before all others.  Rows with equal keys get
    different ranks in no particular order.  A column that is named ``result``
    already is replaced.  An empty table stays empty.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c.lower() != result.lower()]
    keys = F.struct(*(k.cast("long").alias(f"k{i}") for i, k in enumerate(by)))
    rows = staged(df.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
                            keys.alias("keys")), "unsorted")
    ranges = rows.agg(F.count("*").alias("n"), *(
        f(f"keys.k{i}").alias(f"{f.__name__}{i}")
        for i in range(len(by)) for f in (F.min, F.max, F.count))).first()
    digits = []
    for i in reversed(range(len(by))):
        low, high, there = (ranges[f"{f}{i}"] for f in ("min", "max", "count"))
        if there:
            digits += [F.coalesce(d, F.lit(0)) for d in _digits(F.col(f"keys.k{i}"), low, high)]
        if 0 < there < ranges.n:
            digits.append(F.col(f"keys.k{i}").isNotNull().cast("int"))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     -(-ranges.n // PARTITION_ROWS))
    size = max(1, -(-ranges.n // partitions))
    schema = T.StructType([*rows.schema, T.StructField("digit", T.IntegerType()),
                           T.StructField("part", T.IntegerType()), T.StructField("among", T.LongType())])
    placed = None
    for digit in digits or [F.lit(0)]:
        if placed is not None:
            rows = placed.repartitionById(partitions, F.floor(F.col("at") / size).cast("int")
                                          ).sortWithinPartitions("at").select("row", "keys")
        counted = rows.withColumn("digit", digit).mapInArrow(_counted, schema)
        placed = _placed(staged(counted, "digits"))
    return placed.select("row.*", (F.col("at") + 1).alias(result))
