"""Jaccard join: equal to comparing every pair, on random edits and odd rows."""

import random

import numpy as np
import pytest

from rallyscope.llm.components import connected_components
from rallyscope.llm.jaccard import region_keys, similar_documents


def plain_shingles(text, words):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = [x for x in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if x]
    if not w:
        return set()
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))}


def plain_groups(rows, words, percent):
    sets = [plain_shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least.setdefault(root(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(least[root(i)])) for i, (doc, _) in enumerate(rows))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [rng.choice("pqrst") * 3] * rng.randint(0, 1)
    return " ".join(words)


def make_rows(seed):
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice("ijklmn") + str(rng.randint(0, 9))
                               for _ in range(n))
    passage, texts = prose(30), []
    for _ in range(25):
        base = prose(rng.choice([3, 6, 12, 30, 80, 200, 1024]))
        texts += [edited(rng, base, rng.randint(0, max(1, len(base) // 60))) for _ in range(6)]
        texts.append(base + " " + passage)
    chain = prose(120)
    for _ in range(40):
        chain = edited(rng, chain, 1)
        texts.append(chain)
    texts += [None, "", " \t\n", "ONE two", "one  TWO", "one two three", "Été x", "été x",
              "a\x0bb\x1cc d", "a b\x1cc d"]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 60)])
def test_equals_comparing_every_pair(spark, words, percent):
    rows = make_rows(words)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs = docs.withColumn("node", docs.doc_id).withColumn("size", docs.text)
    got = similar_documents(docs, words=words, percent=percent).collect()
    assert sorted(map(tuple, got)) == plain_groups(rows, words, percent)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, "z"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in similar_documents(docs).collect())))
    assert got == sorted(map(str, [(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (7, 0, 7)]))
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_similar_sets_share_a_region(percent):
    rng = np.random.default_rng(1)
    for _ in range(3000):
        n = int(rng.integers(1, 400))
        common = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        differ = n * (100 - percent) // percent
        extra = rng.integers(0, 1 << 63, differ, dtype=np.uint64)
        cut = int(rng.integers(0, differ + 1))
        a, b = (np.unique(np.concatenate([common, x])) for x in (extra[:cut], extra[cut:]))
        if differ:
            keys = [region_keys(x, percent) for x in (a, b)]
            shared = np.intersect1d(*keys)
            # At least one region is on the own level of one of the two.
            assert any(((shared ^ k[0]) & np.uint64(1) == 0).any() for k in keys)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {i: 100 for i in (100, 101, 103)}
    assert {r.node: r.component for r in rows} == want and len(rows) == len(want)


def test_large_sets_share_a_region_at_high_limits():
    for seed in range(20):
        both = np.random.default_rng(seed).integers(0, 1 << 64, 5010, dtype=np.uint64)
        a, b = np.sort(both[:4990]), np.sort(both[20:])  # 4970 of 5010 in common
        assert np.isin(region_keys(a, 99), region_keys(b, 99)).any()
