"""The whole pipeline on a small corpus: what goes, what stays, and how it is packed."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rallyscope.llm.packing import default_tokenizer


def test_stages_take_effect_one_after_the_other(spark, scratch_dir):
    rng = random.Random(8)
    vocabulary = [a + b + c for a in ("ta", "re", "mi") for b in ("so", "lu", "ne") for c in ("nt", "d", "")]
    prose = lambda n: " ".join(rng.choice(vocabulary) + "," * (i % 11 == 10) for i in range(n)).capitalize()
    item = prose(14)
    # Made-up texts: good ones, shouted junk, a near copy, a benchmark passage, a fake password.
    good = [prose(rng.randint(40, 120)) for _ in range(160)]
    junk = [" ".join(w.upper() + "!!" for w in prose(60).split()) for _ in range(40)]
    docs = [(i, t) for i, t in enumerate(good + junk)]
    docs += [(500, good[0] + " and"), (501, prose(30) + " " + item + " " + prose(30)),
             (502, prose(30) + " password=abcdef123 " + prose(30)), (503, None)]
    labels = [(i, int(i < 160)) for i in range(200)]
    root = f"{scratch_dir}/corpus-tables"
    spark.createDataFrame([(*d, "en") for d in docs], "doc_id long, text string, lang string"
                          ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string"
                          ).write.parquet(f"{root}/benchmark.parquet")

    pieces = sorted(corpus_pipeline.run(spark, root).collect(), key=lambda r: (r.sequence_id, r.offset))
    kept = {r.doc_id for r in pieces}
    assert kept - {503} == set(range(160)) | {502}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = np.frombuffer(b"".join(r.ids for r in pieces if r.doc_id == 502), "<u4")
    assert "*" * 18 in tokenizer.decode(ids[:-1].tolist()) and ids[-1] == 0
