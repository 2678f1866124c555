"""Language identification: unseen texts, odd rows, corrected counts."""

import random

import numpy as np
import pandas as pd

from rallyscope.llm.language import _build, fit_languages, grams, with_language

SOUNDS = {"aa": ["ka", "ti", "mu", "ro"], "bb": ["sch", "ung", "en", "ei"],
          "cc": ["ñoz", "ção", "él", "ar"], "zh": ["中", "文", "字", "语"]}


def sample(seed, n, words=40):
    rng = random.Random(seed)
    return [(i, " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(3)) for _ in range(words)),
             lang) for i, lang in ((i, sorted(SOUNDS)[i % 4]) for i in range(n))]


def test_unseen_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    odd = [(-1, None, "aa"), (-2, "", None), (-3, "12 ?! ½ ² Ⅷ _", "aa"), (-4, "katimu", None)]
    model = fit_languages(spark.createDataFrame(sample(1, 200) + odd, schema))
    test = spark.createDataFrame(sample(2, 120) + odd + [(-5, "КОТ", None), (-6, "kati " * 300_000, "aa")],
                                 schema).withColumnRenamed("lang", "language_")
    rows = {r.doc_id: r for r in with_language(test, model).collect()}
    assert len(rows) == 126
    assert all(rows[i].language["lang"] == lang for i, _, lang in sample(2, 120))
    assert [rows[-i].language["lang"] for i in (1, 2, 3, 4)] == ["und", "und", "und", "aa"]
    assert rows[-5].language["lang"] in SOUNDS and rows[-6].language["lang"] == "aa"
    assert all(0 <= r.language["score"] <= 1 for r in rows.values())


def test_thinned_training_still_learns_every_language(spark):
    rows = spark.createDataFrame(sample(3, 800), "doc_id long, text string, lang string")
    model = fit_languages(rows, texts=50)
    names, _ = model.decide([t for _, t, _ in sample(4, 80)])
    assert names == [lang for *_, lang in sample(4, 80)]


def test_counts_are_corrected_for_accidental_hits():
    rng = np.random.default_rng(0)
    own = rng.integers(1, 1 << 31, 6000)
    model = _build(["x", "y"], pd.DataFrame({"language": np.repeat([0, 1], 3000), "gram": own}), "x")
    texts = ["".join(chr(c) for c in rng.integers(0x4E00, 0x9FFF, 30_000))]
    total, counts = model.counts(texts)
    assert total[0] > 80_000 and (model.accident > 0).all()
    assert (counts[0] <= 4 * np.sqrt(total[0] * model.accident)).all()


def test_more_than_64_languages_share_one_filter():
    texts = [f" {chr(97 + i // 26)}{chr(97 + i % 26)}q" for i in range(70)]
    rows = [(i, g) for i, t in enumerate(texts) for g in grams([t])[0]]
    model = _build([f"l{i:02}" for i in range(70)], pd.DataFrame(rows, columns=["language", "gram"]), "l00")
    assert model.decide(texts)[0] == [f"l{i:02}" for i in range(70)]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert fit_languages(docs) is None
    assert with_language(docs, None).first().language["lang"] == "und"
    assert fit_languages(docs.limit(0)) is None
