"""Collocations equal those of plain counting, also where fingerprints collide."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from rallyscope.llm import phrases
from rallyscope.llm.phrases import collocations


def plain(rows, max_words=3, least=10, percent=50, top=2000):
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            count.update((lang, tuple(w[i:i + n])) for n in range(1, max_words + 1)
                         for i in range(len(w) - n + 1))
    out = []
    frequent = {k: a for k, a in count.items() if a >= least and len(k[1]) > 1}
    longer = Counter()
    for (lang, p), a in frequent.items():
        for n in range(2, len(p)):
            for i in range(len(p) - n + 1):
                longer[lang, p[i:i + n]] = max(longer[lang, p[i:i + n]], a)
    for (lang, p), a in frequent.items():
        cuts = [(1000000 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        if 100 * longer[lang, p] < percent * a:
            out.append((lang, " ".join(p), a, count[lang, p[:k]], count[lang, p[k:]], total[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    rank, ranked = Counter(), []
    for lang, phrase, a, l, r, n, score in out:
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase, a, l, r, n, score))
    return ranked


def made_rows(seed=1):
    rng = random.Random(seed)
    some = ["a", "B", "cc", "é", "New", "york", "city", "x-y", "漢", "d\x1ce"]
    signs = [" ", " ", " ", "  ", "\t", ". ", "\n", ", ", "\r\n", " ! "]
    text = lambda n: "".join(rng.choice(some) + rng.choice(signs) for _ in range(n))
    rows = [(text(rng.randint(0, 40)), rng.choice(["en", "fr", None, "und", ""])) for _ in range(200)]
    rows += [("new york city", "en")] * 300  # made-up copies
    return rows + [(None, "en"), ("", None), (" \t\n", "de"), ("one " * 5000, "de"), (text(4000), "en")]


def collected(df):
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("max_words, least, top", [(3, 10, 2000), (2, 3, 5), (4, 8, 40)])
def test_equals_plain_counting(spark, max_words, least, top):
    rows = made_rows(max_words)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    docs = docs.withColumn("phrase", docs.text).withColumn("doc", docs.lang)
    got = collocations(docs, max_words=max_words, least=least, top=top)
    assert collected(got) == plain(rows, max_words, least, top=top)


def test_colliding_fingerprints_are_told_apart(monkeypatch):
    weak = lambda x: np.zeros_like(x)
    found = phrases.Words(["a b a b c c c"], ["en"])
    monkeypatch.setattr(found, "hashes", lambda a, b: weak(found.starts[:len(a)].astype(np.uint64)))
    everything = np.full(1 << phrases.FILTER_BITS - 3, 255, np.uint8)
    monkeypatch.setattr(phrases, "_slices", lambda _: [(found, np.array([7]))])
    rows = [r for batch in phrases._occurrences([everything])(iter([])) for r in batch.to_pylist()]
    words = [r for r in rows if r["words"] == 1]
    assert len({r["print"] for r in words}) == 1 and sorted(r["n"] for r in words) == [2, 2, 3]


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
