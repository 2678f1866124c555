"""Packing: every id of every document in exactly one piece, full sequences."""


import numpy as np
import pytest
from tokenizers import Tokenizer

from rallyscope.llm.packing import assemble_sequences, default_tokenizer, pack_documents

SCHEMA = "doc_id long, text string, ids string, base int"
ROWS = [
    (1, "The quick brown fox, it's 42 years old.", "x", 1),
    (2, None, None, None),
    (3, "", "x", 1),
    (4, "word " * 700, "x", 1),
    (4, "word " * 700, "x", 1),
    (None, "no id, <|endoftext|>one<|endoftext|> <|endoftext|", "x", 1),
    (5, "é ß 中文 \n\n  end" + " " * 1500 + "x", "x", 1),
    (6, "a<|endoftext|>" + " " * 1500 + "<|endoftext|>b", "x", 1),
]


@pytest.fixture(scope="module")
def reference():
    t = Tokenizer.from_file(default_tokenizer())
    return lambda text: t.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.mark.parametrize("length", [16, 1024])
def test_round_trip(spark, reference, length):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    rows = pack_documents(docs, default_tokenizer(), length=length).collect()
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    stream = b"".join(r.ids for r in rows)
    at = 0
    texts = []
    for r in rows:
        assert len(r.ids) == 4 * r.length
        assert r.sequence_id * length + r.offset == at
        assert r.offset + r.length <= length
        if r.start == 0:
            texts.append((r.doc_id, np.frombuffer(
                stream[4 * at:4 * (at + r.doc_tokens)], "<u4").tolist()))
        at += r.length
    want = [(r[0], reference(r[1])) for r in ROWS]
    key = lambda x: (str(x[0]), x[1])
    assert sorted(texts, key=key) == sorted(want, key=key)


def test_assembled_sequences_are_full(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    pieces = pack_documents(docs, default_tokenizer(), length=64)
    rows = sorted(assemble_sequences(pieces).collect(), key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in rows] == list(range(len(rows)))
    assert all(len(r.ids) == 64 * 4 for r in rows[:-1])
    for r in rows:
        assert sum(b.length for b in r.boundaries) * 4 == len(r.ids)
        assert r.boundaries[0].offset == 0


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack_documents(docs, default_tokenizer()).count() == 0
