"""Nearest neighbours: recall against brute force, exact scores, odd vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rallyscope.llm import neighbours
from rallyscope.llm.neighbours import (NODE_FIELDS, Places, _answers, _questions, _sent, buckets_of,
                                       nearest_neighbours)

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(ids, x, queries, k):
    out = {}
    for q in np.flatnonzero(queries):
        score = x @ x[q]
        order = np.lexsort((ids, -score))
        out[int(ids[q])] = [(int(ids[i]), float(score[i])) for i in order if i != q][:k]
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 24))
    x[:900] = x[0] + 0.05 * rng.normal(size=(900, 24))  # a third are near copies
    x = (x * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    ids = np.arange(3000) * 3
    rows = [(int(i), v.tolist(), None) for i, v in zip(ids, x)]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 60 = 0", k=10).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    want = brute_force(ids, x.astype(float), ids % 60 == 0, 10)
    assert got.keys() == want.keys()
    hits = [len({v for v, _ in got[q].values()} & {v for v, _ in want[q]}) / 10 for q in want]
    assert np.mean(hits) >= 0.9
    for q, found in got.items():
        assert sorted(found) == list(range(1, 11))
        for v, score in found.values():
            assert abs(score - float(x[q // 3].astype(float) @ x[v // 3].astype(float))) < 1e-9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]),
            (5, [None, 1.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (9, [])]
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = [tuple(r) for r in nearest_neighbours(docs, "id <= 9").orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 0.5), (1, 1, 0, 1.0), (1, 2, 2, 0.5),
                   (2, 1, 0, 0.5), (2, 2, 1, 0.5)]


def test_no_vectors_and_a_single_one(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], None)], SCHEMA)
    assert nearest_neighbours(one, "id >= 0").count() == 0
    assert nearest_neighbours(one.limit(0), "id >= 0").count() == 0


def test_all_listers_of_a_popular_vector_are_scored():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 8)).astype(np.float16)
    ids = np.arange(500)
    for places in (Places(7), Places(7, {499: 3})):
        nodes = pa.Table.from_pylist([
            {"bucket": int(buckets_of(ids[i:i + 1], 7)[0]), "id": i, "vector": x[i].tobytes(),
             "ids": np.array([499] if i < 499 else [], np.int64).tobytes(), "scores": b""} for i in range(500)],
            schema=NODE_FIELDS)
        query = {"bucket": 0, "id": 1000, "vector": x[0].tobytes(), "ids": np.array([499]).tobytes(),
                 "scores": np.zeros(1, np.float32).tobytes(), "done": b""}
        asked = _questions(places, 64)(pa.Table.from_pylist([query]))
        sent, found = _sent(places, 0)(nodes), []
        assert asked.num_rows == places.blocks_of(np.array([499]))[0]
        for at in asked.column("bucket").to_pylist():
            here = [t.filter(pc.equal(t.column("bucket"), at)) for t in (asked, sent)]
            found += [np.frombuffer(b, np.int64) for b in _answers(7)(*here).column("ids").to_pylist()]
        assert set(np.concatenate(found).tolist()) == set(range(500))


def test_large_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWD", 100)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16))
    x[:700] = x[0]
    x[700:1200] = x[0] + 0.05 * rng.normal(size=(500, 16))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    ids = rng.permutation(1500)
    rows = [(int(i), v.tolist(), None) for i, v in zip(ids, x)]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0").collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    copies = sorted(ids[:700].tolist())
    want = brute_force(ids, x.astype(float), ids % 10 == 0, 20)
    assert got.keys() == want.keys()
    for q in set(copies) & got.keys():
        if max(x[ids == q][0].astype(float) @ x[700:].T.astype(float)) < 1:
            assert list(got[q].values()) == [i for i in copies if i != q][:20]
    others = [q for q in want if q not in set(copies)]
    assert np.mean([len(set(got[q].values()) & {v for v, _ in want[q]}) / 20 for q in others]) >= 0.99
