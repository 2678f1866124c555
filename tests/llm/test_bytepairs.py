"""Byte-pair encoding: ids equal those of an independent encoder, and decode to the text."""

import hashlib
import random

import pytest
import tiktoken

from rallyscope.llm import bytepairs
from rallyscope.llm.packing import SPLIT_PATTERN

#: Made-up texts: blanks of all kinds, contractions, digits that are no decimals, marks, long runs.
ODD = [None, "", " ", "\n\n  x\t ", "it's we'll I'D don't", "½ ² Ⅷ 12 345", "á é über ñandú",
       "<|endoftext|>", "汉字 кириллица 🙂🙂🙂", "a" * 3000, "ab" * 1500 + "!", "\x1c\x1f\x85\xa0　 y",
       "x " * 9000, "-" * 700, "aaaaaaabababaaab" * 20, " \r\n \r\n"]


@pytest.fixture(scope="module")
def reference():
    ranks = bytepairs.read_ranks(bytepairs.default_ranks())
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n):
    rng = random.Random(5)
    alphabet = "aaeeiostnr  lcd\n'.,019éßñ漢🙂_-ABZ"
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 300))) for _ in range(n)]


def test_ids_and_bytes_of_every_text(spark, reference):
    texts = ODD + random_texts(300)
    rows = list(enumerate(texts)) + [(3, ODD[3]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs = docs.withColumn("IDS", docs.doc_id).withColumn("piece", docs.text)
    got = bytepairs.round_trip(docs, bytepairs.default_ranks()).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.tokens.ids == reference.encode_ordinary(r.text or ""), r.text[:50]
        assert bytes(r.tokens.decoded) == (r.text or "").encode()


def test_separate_steps(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    ranks = bytepairs.default_ranks()
    coded = bytepairs.encode_texts(docs, ranks)
    back = bytepairs.decode_ids(coded, ranks).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in back] == [b"one two", b""]
    assert bytepairs.decode_ids(bytepairs.encode_texts(docs.limit(0), ranks), ranks).count() == 0
    absent = spark.createDataFrame([([60000],), (None,)], "ids array<int>")
    with pytest.raises(Exception, match="not in the vocabulary"):
        bytepairs.decode_ids(absent, ranks).collect()


def test_tokens_are_forgotten_and_learned_again(monkeypatch, reference):
    monkeypatch.setattr(bytepairs, "KNOWN_PIECES", 10)
    monkeypatch.setattr(bytepairs, "QUERY_PIECES", 7)
    monkeypatch.setattr(bytepairs, "QUERY_TOKENS", 11)
    ranks = bytepairs.read_ranks(bytepairs.default_ranks())
    encoder, decoder = bytepairs.Encoder(ranks, SPLIT_PATTERN), bytepairs.Decoder(ranks)
    for text in random_texts(20):
        ids = encoder([text, None, text])
        assert ids.to_pylist() == [reference.encode_ordinary(text), [], reference.encode_ordinary(text)]
        assert decoder(ids).to_pylist() == [text.encode(), b"", text.encode()]


def test_query_has_a_row_per_document(spark, tiny_root, reference):
    rows = {r.doc_id: r for r in bytepairs.document_tokens(spark, tiny_root).collect()}
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc_id, text in docs:
        ids = reference.encode_ordinary(text or "")
        r = rows[doc_id]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
