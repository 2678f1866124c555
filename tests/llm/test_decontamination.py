"""Benchmark passages: equal to a word-by-word search on random and odd rows."""

import random
import re

import pytest

from rallyscope.llm.decontamination import StringSearch, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items, size):
    w = plain_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        p = plain_words(item_text)
        for i in range(max(1, len(p) - size + 1) if p else 0):
            run = p[i:i + size]
            for j in range(len(w) - len(run) + 1):
                if w[j:j + len(run)] == run:
                    hit.update(range(j, j + len(run)))
                    found.add(item)
    return len(w), hit, sorted(found)


@pytest.mark.parametrize("per_pass", [3, 100_000])
def test_equals_word_by_word_search(spark, per_pass):
    rng = random.Random(5)
    vocabulary = ["a", "the", "Été", "of", "x1", "Beta", "naïve", "中文", "longerword"]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "-", ".\n", "_"])
                              for _ in range(n))
    items = [(str(i), prose(rng.randint(5, 12))) for i in range(12)]
    items += [("short", "Solo"), ("two", "the OF"), ("none", " .. "), ("empty", ""), ("1", items[1][1])]
    texts = [prose(rng.randint(0, 300)) + (rng.choice(items)[1] if i % 2 else "") + prose(20)
             for i in range(60)]
    texts += [None, "", "...", "solo", items[0][1], "x " * 3000 + items[2][1], texts[1], texts[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "passages long, text string")
    docs = docs.withColumn("n", docs.passages).withColumn("part", docs.passages)
    bench = spark.createDataFrame(items + [(None, "the"), ("null", None)],
                                  "item_id string, text string")
    got = {r.n: r.passages for r in find_passages(docs, bench, window=6, per_pass=per_pass).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, hit, found = plain_search(text, items, 6)
        words_hit = {w for r in got[i]["ranges"] for w in range(r["first"], r["end"])}
        assert (got[i]["n_words"], words_hit, got[i]["items"]) == (n, hit, found)
        assert sum(r["end"] - r["first"] for r in got[i]["ranges"]) == len(hit)


def test_string_search_finds_overlapping_occurrences():
    search = StringSearch([b"abcabcabcabc", b"bcabcabcabcabd"])
    text = b"abc" * 400 + b"abd"
    want = [(i, s) for i in range(len(text)) for s in (0, 1)
            if text.startswith(search.strings[s], i)]
    assert sorted(search.occurrences(text)) == want


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    row = find_passages(docs, none).first()
    assert (row.passages["n_words"], row.passages["ranges"], row.passages["items"]) == (3, [], [])
    assert find_passages(docs.limit(0), none).count() == 0
