"""Toxicity: segment search against its definition, accuracy on unseen texts."""

import random

import numpy as np

from rallyscope.llm.hashing import SpanHashes
from rallyscope.llm.toxicity import (best_segments, find_passages, fit_toxicity, with_toxicity,
                                     word_slots)

# Made-up insults, each with endings that the training texts show only in part.
INSULTS = ["blorg", "snarfle", "quibzot"]
ENDINGS = ["", "s", "en", "ing", "ly"]
PLAIN = [a + b for a in ("ta", "re", "mi", "so", "lu", "pa") for b in ("nt", "ster", "d", "ng", "x")]


def recursive_segments(scores, first=0):
    """The best run (shortest, earliest), then the same to its left and right."""
    runs = [(round(sum(scores[i:j]), 9), -(j - i), -i, i, j)
            for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    if not runs or max(runs)[0] <= 0:
        return []
    total, _, _, i, j = max(runs)
    return (recursive_segments(scores[:i], first) + [(first + i, first + j, total)]
            + recursive_segments(scores[j:], first + j))


def test_segments_equal_their_recursive_definition():
    rng = random.Random(4)
    text, scores, want = [], [], []
    for row in range(150):
        s = [rng.choice([-2, -1.5, -1, -0.5, 0.7, 1.3, 3]) for _ in range(rng.randint(0, 14))]
        want += [(row, a + len(text), b + len(text), v) for a, b, v in recursive_segments(s)]
        text += [row] * len(s)
        scores += s
    got = best_segments(np.array(text), np.array(scores))
    assert [(t, a, b) for t, a, b, _ in got] == [(t, a, b) for t, a, b, _ in want]
    assert np.allclose([v for *_, v in got], [v for *_, v in want])


def sample(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(PLAIN) for _ in range(rng.randint(10, 200))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randint(0, len(words)), rng.choice(INSULTS) + rng.choice(ENDINGS))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_unseen_texts_and_odd_rows(spark):
    schema = "doc_id long, text string, toxic int"
    odd = [(None, "tant", None), (-1, None, 0), (-2, "", 0), (-3, "?!", None), (-4, "tant " * 200_000, 0)]
    model = fit_toxicity(spark.createDataFrame(sample(1, 600) + odd, schema))
    test = spark.createDataFrame(sample(2, 200) + odd + odd[:1], schema)
    out = with_toxicity(test, model).collect()
    assert len(out) == 206 and all(0 <= r.score <= 1 for r in out)
    known = [r for r in out if r.toxic is not None]
    assert np.mean([(r.score >= 0.5) == r.toxic for r in known]) >= 0.97
    docs = spark.createDataFrame([(1, "tant mint " * 30 + "blorg snarfles quibzot " + "sod " * 30)],
                                 "doc_id long, text string")
    passages = find_passages(docs, model).first().toxicity["passages"]
    assert [(p["first"], p["end"]) for p in passages] == [(60, 63)]


def test_one_class_or_no_rows_give_no_model(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, 0)], "doc_id long, text string, toxic int")
    for rows in (docs, docs.limit(0)):
        assert fit_toxicity(rows) is None
    assert [r.score for r in with_toxicity(docs, None).collect()] == [0.0, 0.0]


def test_slots_and_hashes_depend_on_the_span_alone():
    text, word, beginning = word_slots(["The cat", None, "a cat, THE cat"])
    assert text.tolist() == [0, 0, 2, 2, 2, 2]
    assert word[0] == word[4] and word[1] == word[3] == word[5] and len(set(word)) == 3
    hashes = SpanHashes(b"abcabc" * 3)
    assert len(set(hashes(np.array([0, 3, 6]), np.array([3, 6, 9])).tolist())) == 1
