"""Sharding: every row once, shards even in bytes, slots without gaps."""

import random

import pytest

from rallyscope.llm.sharding import KEY_HIGH, KEY_LOW, find_boundaries, shard_documents

SCHEMA = "doc_id long, text string, Size string, _key long"


def make_rows(n, seed=3):
    rng = random.Random(seed)
    rows = [(i, "é" * rng.randint(0, 200), "kept away", i) for i in range(n)]
    copies = [(n + i, "one text of many copies", None, None) for i in range(n // 2)]
    odd = [(-1, None, None, None), (None, "no id", None, None), (None, None, None, None),
           (0, "x" * 30_000, None, None)]
    return rows + copies + odd + odd


@pytest.mark.parametrize("group_bytes", [2_000, 64 << 20])
def test_shards_are_even_and_whole(spark, group_bytes):
    rows = make_rows(3000)
    out = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), shards=4,
                          group_bytes=group_bytes).collect()
    key = lambda r: (str(r[0]), str(r[1]))
    assert sorted(((r.doc_id, r.text, r._key) for r in out), key=key) == sorted(
        ((r[0], r[1], r[3]) for r in rows), key=key)
    assert all(r.size == len((r.text or "").encode()) + 1 for r in out)
    total, largest = sum(r.size for r in out), max(r.size for r in out)
    for shard in range(4):
        mine = [r for r in out if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        # The longest text comes twice, as equal rows, which share a shard.
        assert abs(sum(r.size for r in mine) - total / 4) <= 2 * largest + total * 0.001


def test_boundaries_meet_the_tolerance(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "repeat('a', int(id % 50)) AS text")
    sums = [r[1] for r in shard_documents(docs, shards=8).groupBy("shard").sum("size").collect()]
    assert len(sums) == 8
    assert max(sums) - min(sums) <= 2 * (0.001 * sum(sums) / 8 + 51)


def test_boundaries_hold_the_exact_bytes_below_them(spark):
    """Random keys, a key that a third of all rows share, and keys at both ends."""
    rng = random.Random(8)
    rows = [(rng.randrange(KEY_LOW, KEY_HIGH), rng.randint(1, 90)) for _ in range(1000)]
    rows += [(12345, 40)] * 500 + [(KEY_LOW, 7), (KEY_HIGH - 1, 9)]
    keys = spark.createDataFrame(rows, "key long, size long").repartition(6)
    total = sum(size for _, size in rows)
    cuts, below = find_boundaries(keys, 5, 0.01, total, len(rows), [0])
    for k, counts in below.items():
        if k < KEY_HIGH:
            sizes = [size for key, size in rows if key < k]
            assert counts == (sum(sizes), len(sizes))
    assert cuts == sorted(cuts) and len(cuts) == 4
    every = sorted({key for key, _ in rows})
    bytes_below = [sum(size for key, size in rows if key < k) for k in every] + [total]
    for j, cut in enumerate(cuts, start=1):
        nearest = min(abs(b - total * j / 5) for b in bytes_below)
        assert abs(below[cut][0] - total * j / 5) <= max(nearest, 0.01 * total / 5)


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sorted(r.doc_id for r in shard_documents(docs).collect()) == [1, 2]
    assert shard_documents(docs.limit(0)).count() == 0
