"""Byte-balanced shards by histogram sort.

Rows are ordered by a pseudo-random 64-bit key.  Partitions count, exactly,
the bytes and rows below a set of candidate keys; every boundary whose best
candidate is still too far from its target gets finer candidates around it,
and the counting repeats.  Only then do the rows move, once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rallyscope.llm.storage import free_name, local_table, read_table, staged

SHARDS = 16
#: A boundary may miss its target by this share of a shard's bytes.
TOLERANCE = 0.001
#: Rows are numbered in groups of about this many bytes.
GROUP_BYTES = 64 << 20
#: Finer candidates per unsettled boundary and pass.
CANDIDATES = 64
KEY_LOW, KEY_HIGH = -(1 << 63), 1 << 63


def _count_below(keys: DataFrame, candidates: list[int]) -> dict[int, tuple[int, int]]:
    """Exact (bytes, rows) with a key below each candidate."""
    bounds = np.array(candidates, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.zeros(len(bounds) + 1, np.int64)
        rows = np.zeros(len(bounds) + 1, np.int64)
        for b in batches:
            at = np.searchsorted(bounds, b.column(0).to_numpy(), side="right")
            np.add.at(size, at, b.column(1).to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["bin", "size", "n"])

    counted = keys.select("key", "size").mapInArrow(count, "bin long, size long, n long")
    sums = {r[0]: r[1:] for r in counted.groupBy("bin").sum("size", "n").collect()}
    below, size, rows = {}, 0, 0
    for i, c in enumerate(candidates):
        more = sums.get(i, (0, 0))
        size, rows = size + more[0], rows + more[1]
        below[c] = (size, rows)
    return below


def find_boundaries(keys: DataFrame, shards: int, tolerance: float,
                    total: int, rows: int, first: list[int]
                    ) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """The ``shards - 1`` keys that split the bytes evenly, and all exact counts."""
    below = {KEY_LOW: (0, 0), KEY_HIGH: (total, rows)}
    candidates = first
    while True:
        below |= _count_below(keys, candidates) if candidates else {}
        known = sorted(below)
        heights = [below[k][0] for k in known]
        chosen, candidates = [], set()
        for j in range(1, shards):
            target = total * j / shards
            i = min(bisect_right(heights, target), len(known) - 1)
            low, high = known[i - 1], known[i]
            best = min((low, high), key=lambda k: abs(below[k][0] - target))
            chosen.append(best)
            alone = below[high][1] - below[low][1] <= 1 or high - low <= 1
            if not alone and abs(below[best][0] - target) > tolerance * total / shards:
                step = max(1, (high - low) // CANDIDATES)
                candidates |= {k for k in range(low + step, high, step)}
        if not candidates:
            return chosen, below
        candidates = sorted(candidates)


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shards: int = SHARDS, tolerance: float = TOLERANCE,
                    group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1; shards hold nearly equal sums
    of it.  Slots number a shard's rows from 0 without gaps.  A column of
    ``docs`` with one of these names is replaced.  A NULL text counts as
    empty; a NULL id is an id like any other.  Rows equal in id and text have
    the same key and so share a shard.  No documents give no rows.
    """
    key, group, base = (free_name(docs, n) for n in ("_key", "_group", "_base"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = (docs.withColumn(key, F.xxhash64(id_col, text_col))
             .withColumn("size", F.octet_length(text).cast("long") + 1))
    keys = staged(keyed.select(F.col(key).alias("key"), "size"), "shard-keys")
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()

    # Groups are equal ranges of the key's leading bits; the first candidates are their ends.
    bits = max(8, (total // group_bytes).bit_length())
    width = 1 << (64 - bits)
    cuts, below = find_boundaries(keys, shards, tolerance, total, rows,
                                  list(range(KEY_LOW + width, KEY_HIGH, width)))
    starts = [below[k][1] for k in [KEY_LOW, *cuts]]
    plan = []
    for start in range(KEY_LOW, KEY_HIGH, width):
        shard = bisect_right(cuts, start)
        inside = [c for c in cuts if start < c < start + width]
        plan.append((start // width, shard, inside, [below[start][1] - starts[shard]]
                     + [0] * len(inside)))
    spark = docs.sparkSession
    groups = local_table(spark, plan, f"{group} long, first_shard int, cuts array<long>, "
                                     "bases array<long>")
    groups = groups.select(group, F.struct("first_shard", "cuts", "bases").alias(base))
    past = F.size(F.filter(f"{base}.cuts", lambda c: F.col(key) >= c))
    placed = (keyed.withColumn(group, F.shiftright(key, 64 - bits)).join(groups, group)
              .withColumn("shard", F.col(f"{base}.first_shard") + past))
    slot = (F.expr(f"row_number() OVER (PARTITION BY `{group}`, shard ORDER BY `{key}`)") - 1
            + F.element_at(f"{base}.bases", past + 1))
    out = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return placed.withColumn("slot", slot).select(*(F.col(f"`{c}`") for c in out),
                                                  "size", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, balanced by bytes."""
    placed = shard_documents(read_table(spark, root, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
