"""Importance resampling and the radix sort behind it, against plain loops and sorts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from rallyscope.llm import importance
from rallyscope.llm.importance import resample
from rallyscope.llm.radix import with_ranks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(rows, target, percent, least, buckets=10000, seed=2024):
    bucket = lambda w: crc32(w.encode()) % buckets
    s = Counter(bucket(w) for _, t in rows for w in words(t))
    t = Counter(bucket(w) for x in target for w in words(x))
    every_s, every_t = sum(s.values()), sum(t.values())
    out = []
    for doc, text in rows:
        w = words(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (every_s + buckets)
                                            / ((s[b] + 1) * (every_t + buckets)))) for b in map(bucket, w)]
        weight = sum(gains) // len(w) if w else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc, len(w), weight, score, None])
    part = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for i, r in enumerate(part[:len(part) * percent // 100]):
        r[4] = i + 1
    return sorted(map(str, map(tuple, out)))


def made_rows():
    rng = random.Random(3)
    some = ["alpha", "Beta", "gamma2", "éclair", "x", "delta_eps", "O'Neil", "漢字"]
    rows = [(i * 7 - 50, " ".join(rng.choices(some, k=rng.randint(0, 60)))) for i in range(300)]
    return rows + [(5000, None), (5001, ""), (5002, " .,- "), (None, "alpha " * 30), (5003, "long " * 9000),
                   (5003, "long " * 9000)]


def test_equals_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(importance, "CHUNK_BYTES", 1000)
    rows, target = made_rows(), ["gamma2 gamma2 ÉCLAIR éclair", None, "alpha"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    docs = docs.withColumn("Rank", docs.text).withColumn("id", F.lit(1)).withColumn("score", docs.text)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(docs, items, percent=30, min_words=10)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(str(tuple(r)) for r in got.collect()) == plain(rows, target, 30, 10)


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame(made_rows()[:40], "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    assert resample(docs.limit(0), none).count() == 0
    assert sorted(str(tuple(r)) for r in resample(docs, none).collect()) == plain(made_rows()[:40], [], 10, 20)


@pytest.mark.parametrize("keys", [
    [(0, 5), (0, 5), (0, 4)],
    [(random.Random(i).randint(-9, 9), random.Random(-i).randint(-1 << 63, (1 << 63) - 1)) for i in range(2000)],
    [(7, i % 5000 - 2500) for i in range(9999)],
    [(None if i % 3 else i, None) for i in range(50)],
    [(-1 << 63, 0), ((1 << 63) - 1, 0), (0, 0), (None, 0)],
])
def test_ranks_follow_the_keys(spark, keys):
    df = spark.createDataFrame([(a, b, "row") for a, b in keys], "digit long, b long, part string")
    got = sorted(with_ranks(df.repartition(3), [F.col("digit"), F.col("b")]).collect(), key=lambda r: r.rank)
    assert [r.rank for r in got] == list(range(1, len(keys) + 1))
    order = lambda k: tuple((x is not None, x or 0) for x in k)
    assert [(r.digit, r.b) for r in got] == sorted(keys, key=order)
