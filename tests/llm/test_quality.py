"""Quality: held-out accuracy on built texts, and defined results for odd rows."""

import random

import numpy as np

from rallyscope.llm.quality import fit_quality, keep_good, with_quality, with_statistics
from rallyscope.llm.statistics import NAMES, text_statistics

VOCABULARY = [a + b for a in ("ta", "re", "mi", "so", "lu") for b in ("n", "ster", "d", "ng", "")]


def prose(rng, n):
    words = [rng.choice(VOCABULARY) for _ in range(n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8)
                    for i, w in enumerate(words))


def junk(rng, n):
    """Invented low-quality text: repeated words, shouting or stray marks."""
    kind, words = rng.randint(0, 2), prose(rng, n).split()
    if kind == 0:
        return " ".join(w for w in words[: n // 8 + 1] for _ in range(8))
    return " ".join(w.upper() + "!!" if kind == 1 else w + "###" for w in words)


def rows_of(n, seed):
    rng = random.Random(seed)
    return [(i, (junk if i % 5 == 0 else prose)(rng, rng.randint(20, 300)), int(i % 5 != 0))
            for i in range(n)]


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, quality int"
    odd = [(None, "x", None), (-1, None, None), (-2, "", None), (-3, "a " * 200_000, None)]
    train = with_statistics(spark.createDataFrame(rows_of(400, 1) + odd, schema))
    model = fit_quality(train)
    test = spark.createDataFrame(rows_of(300, 2) + odd, schema)
    out = with_quality(with_statistics(test), model).collect()
    assert len(out) == 304 and all(0 <= r.score <= 1 for r in out)
    known = [r for r in out if r.quality is not None]
    assert np.mean([(r.score >= 0.7) == r.quality for r in known]) >= 0.98


def test_keeps_good_rows_and_all_columns(spark):
    rows = rows_of(300, 3)
    docs = spark.createDataFrame([(i, t, "s", i) for i, t, _ in rows] + [(1, rows[1][1], None, 1)],
                                 "doc_id long, text string, score string, statistics long")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5, None), (None, 1)],
                                   "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    good = sorted([i for i, _, q in rows if q] + [1])
    assert len(set(ids) ^ set(good)) <= 3 and ids.count(1) == 2


def test_without_labels_nothing_is_dropped(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = with_statistics(docs)
    assert fit_quality(rows.join(none, "doc_id")) is None
    assert [r.score for r in with_quality(rows, None).collect()] == [0.5, 0.5]
    assert keep_good(docs, none).count() == 2


def test_statistics_are_finite():
    for text in (None, "", " \n ", "!", "é" * 9, "A\n\nA\nA", "| | |"):
        values = text_statistics(text)
        assert len(values) == len(NAMES) and np.isfinite(values).all()
