"""Approximate nearest neighbours by NN-descent and greedy graph search.

Each vector keeps a list of its best neighbours so far.  In every round all
vectors are sent to those in their lists, where the senders are compared with
each other: neighbours of a neighbour are likely neighbours.  Queries then walk
the finished graph, always on from the closest vectors they have met.

Vectors live in buckets by a hash of their id, each small enough for one task;
what is sent travels in one row per vector and bucket.  A vector that very many
others list meets them in several buckets.  Exact copies share one place in the
graph, as otherwise all of them would list the same few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rallyscope.llm.storage import read_table, staged

NEIGHBOURS = 20
#: Length of the lists that form the graph, and rounds of descent.
LIST = 32
ROUNDS = 4
#: First lists come from groups of vectors on the same side of random planes.
LEAF = 256
LEAF_SETS = 3
BUCKET = 512
#: Candidates passed on per vector and bucket, senders compared with each other at once.
PASSED_ON = 12
HEARD = 64
#: Listers of one vector that share a bucket, and the share of lists read to count them.
CROWD = 1 << 14
COUNTED = 16
#: From how many vectors a query goes on in each step, and how many it remembers.
STEPS, BEAM = (2 * LIST, 128, 256), 512

NODE = "bucket int, id long, vector binary, ids binary, scores binary"
OFFER = "bucket int, id long, ids binary, scores binary"


def buckets_of(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each id, by multiplicative hashing."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)


def _shuffled(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of ids, in another order for each seed."""
    mixed = (ids.astype(np.uint64) + np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) >> np.uint64(20)


class Places:
    """The buckets in which vectors meet those that list them: one, or several where ``crowded``
    gives the number for an id."""

    def __init__(self, buckets: int, crowded: dict[int, int] | None = None):
        self.buckets = buckets
        self.ids = np.array(sorted(crowded or {}), np.int64)
        self.blocks = np.array([min(buckets, crowded[i]) for i in self.ids.tolist()], np.int64)

    def blocks_of(self, ids: np.ndarray) -> np.ndarray:
        blocks = np.ones(len(ids), np.int64)
        if len(self.ids):
            at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
            blocks = np.where(self.ids[at] == ids, self.blocks[at], blocks)
        return blocks

    def of_listers(self, listers: np.ndarray, ids: np.ndarray, seed: int) -> np.ndarray:
        """Where each lister meets the others of the id it lists."""
        block = (_shuffled(listers, seed) % self.blocks_of(ids).astype(np.uint64)).astype(np.int64)
        return (buckets_of(ids, self.buckets) + block) % self.buckets

    def all_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(id, bucket) for all buckets of all ids."""
        blocks = self.blocks_of(ids)
        block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        ids = np.repeat(ids, blocks)
        return ids, (buckets_of(ids, self.buckets) + block) % self.buckets


def find_places(graph: DataFrame, rows: int, buckets: int) -> Places:
    """Count, over a part of all lists, which vectors are listed very often."""
    if rows <= CROWD:
        return Places(buckets)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = np.frombuffer(b"".join(b.column("ids").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.unique(ids, return_counts=True)],
                                             ["id", "n"])
    part = graph.filter(F.pmod(F.xxhash64("id"), F.lit(COUNTED)) == 0).select("ids")
    counts = part.mapInArrow(listed, "id long, n long").groupBy("id").agg(
        F.ceil(F.sum("n") * COUNTED / CROWD).alias("blocks"))
    return Places(buckets, {r.id: r.blocks for r in counts.filter("blocks > 1").collect()})


def _rows(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return _rows(column, np.float16).astype(np.float32)


def _best(owner: np.ndarray, other: np.ndarray, score: np.ndarray, most: int
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per owner the ``most`` highest-scoring different others, best first."""
    keep = owner != other
    owner, other, score = owner[keep], other[keep], score[keep]
    order = np.lexsort((-score, other, owner))
    owner, other, score = owner[order], other[order], score[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (other[1:] != other[:-1]))[:len(owner)]
    owner, other, score = owner[new], other[new], score[new]
    order = np.lexsort((other, -score, owner))
    owner, other, score = owner[order], other[order], score[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return owner[rank < most], other[rank < most], score[rank < most]


def _offers(owner: np.ndarray, other: np.ndarray, score: np.ndarray, buckets: int, most: int
            ) -> pa.Table:
    owner, other, score = _best(owner, other, score, most)
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
    ends = np.append(first[1:], len(owner))
    ids, scores = other.astype(np.int64), score.astype(np.float32)
    return pa.table({
        "bucket": pa.array(buckets_of(owner[first], buckets), pa.int32()),
        "id": pa.array(owner[first], pa.int64()),
        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
        "scores": pa.array([scores[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())})


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, other, score) of all lists in a table."""
    lists = table.column("ids").to_pylist()
    owner = np.repeat(table.column("id").to_numpy(), [len(x) // 8 for x in lists])
    return (owner, np.frombuffer(b"".join(lists), np.int64),
            np.frombuffer(b"".join(table.column("scores").to_pylist()), np.float32))


def _leaf_offers(buckets: int) -> Callable[[pa.Table], pa.Table]:
    def run(leaf: pa.Table) -> pa.Table:
        ids, x = leaf.column("id").to_numpy(), _vectors(leaf.column("vector"))
        score = x @ x.T
        np.fill_diagonal(score, -np.inf)
        most = min(LIST, len(ids) - 1)
        near = np.argsort(-score, axis=1)[:, :most]
        return _offers(np.repeat(ids, most), ids[near].ravel(),
                       np.take_along_axis(score, near, 1).ravel(), buckets, LIST)
    return run


def _sent(places: Places, seed: int) -> Callable[[pa.Table], pa.Table]:
    """One row per vector and bucket in which it has neighbours: ``ids`` are those."""
    def run(nodes: pa.Table) -> pa.Table:
        owner, other, _ = _flat(nodes)
        # Each vector also hears itself, and so meets those that list it.
        owner, other = (np.append(x, nodes.column("id").to_numpy()) for x in (owner, other))
        at = places.of_listers(owner, other, seed)
        order = np.lexsort((at, owner))
        owner, other, at = owner[order], other[order], at[order]
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1]))[:len(owner)])
        ends = np.append(first[1:], len(owner))
        ids = nodes.column("id").to_numpy()
        sort = np.argsort(ids)
        row = sort[np.searchsorted(ids[sort], owner[first])]
        worst = [np.frombuffer(s, np.float32) for s in nodes.column("scores").to_pylist()]
        floor = np.array([s.min() if len(s) >= LIST else -np.inf for s in worst], np.float32)
        return pa.table({
            "bucket": pa.array(at[first], pa.int32()), "id": pa.array(owner[first]),
            "vector": nodes.column("vector").combine_chunks().take(pa.array(row)),
            "ids": pa.array([other[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            "scores": pa.array([floor[r].tobytes() for r in row], pa.binary())})
    return run


def _met(buckets: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the vectors that were sent to the same neighbour.

    Where many are, each is compared with some of the others, with different
    ones for each seed.
    """
    def run(sent: pa.Table) -> pa.Table:
        lists = sent.column("ids").to_pylist()
        sender = np.repeat(np.arange(len(lists)), [len(x) // 8 for x in lists])
        target = np.frombuffer(b"".join(lists), np.int64)
        ids, x = sent.column("id").to_numpy(), _vectors(sent.column("vector"))
        floor = _rows(sent.column("scores"), np.float32)[:, 0]
        order = np.lexsort((_shuffled(ids[sender] ^ target, seed), target))
        sender, target = sender[order], target[order]
        starts = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        sizes = np.diff(np.append(starts, len(target)))
        groups = np.split(sender, np.concatenate([
            np.linspace(a, a + n, -(-n // HEARD), endpoint=False).astype(np.int64)
            for a, n in zip(starts.tolist(), sizes.tolist())])[1:]) if len(starts) else []
        found = []
        for group in groups:
            if len(group) < 2:
                continue
            score = x[group] @ x[group].T
            np.fill_diagonal(score, -np.inf)
            most = min(6, len(group) - 1)
            near = np.argpartition(-score, most - 1, axis=1)[:, :most]
            value = np.take_along_axis(score, near, 1)
            i, j = np.nonzero(value > floor[group][:, None])
            found.append((ids[group[i]], ids[group[near[i, j]]], value[i, j]))
        own = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.float32)]
        return _offers(*(np.concatenate(c) for c in zip(own, *found)), buckets, PASSED_ON)
    return run


def _merged(nodes: pa.Table, offers: pa.Table) -> pa.Table:
    if not nodes.num_rows or not offers.num_rows:
        return nodes
    owner, other, score = (np.concatenate(c) for c in zip(_flat(nodes), _flat(offers)))
    owner, other, score = _best(owner, other, score, LIST)
    ids = nodes.column("id").to_numpy()
    low, high = np.searchsorted(owner, ids), np.searchsorted(owner, ids, side="right")
    return nodes.set_column(3, "ids", pa.array(
        [other[a:b].astype(np.int64).tobytes() for a, b in zip(low, high)], pa.binary())).set_column(
        4, "scores", pa.array([score[a:b].astype(np.float32).tobytes() for a, b in zip(low, high)],
                              pa.binary()))


def build_graph(nodes: DataFrame, rows: int, width: int, buckets: int) -> DataFrame:
    """Neighbour lists for ``nodes`` (schema ``NODE`` with empty lists)."""
    def merge(graph: DataFrame, offers: DataFrame) -> DataFrame:
        both = graph.groupBy("bucket").cogroup(offers.groupBy("bucket"))
        return staged(both.applyInArrow(_merged, NODE), "graph")

    graph = nodes
    planes = max(0, int(np.ceil(np.log2(max(rows, 1) / LEAF))))
    for seed in range(LEAF_SETS):
        normals = np.random.default_rng(seed).normal(size=(width, planes)).astype(np.float32)
        leaves = _in_leaves(nodes.select("id", "vector"), normals)
        # Leaves with too many vectors, mostly near copies, are cut by a hash.
        sizes = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / (4 * LEAF)).alias("cuts"))
        cut = F.pmod(F.xxhash64("id", F.lit(seed)), "cuts")
        leaves = leaves.join(sizes, "leaf").withColumn("cut", cut).select("leaf", "cut", "id", "vector")
        offers = leaves.groupBy("leaf", "cut").applyInArrow(_leaf_offers(buckets), OFFER)
        graph = merge(graph, offers)
    for seed in range(ROUNDS):
        sent = graph.groupBy("bucket").applyInArrow(_sent(find_places(graph, rows, buckets), seed), NODE)
        graph = merge(graph, sent.groupBy("bucket").applyInArrow(_met(buckets, seed), OFFER))
    return graph


def _in_leaves(vectors: DataFrame, normals: np.ndarray) -> DataFrame:
    """``vectors`` with the number that their sides of all planes make."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                side = _vectors(pa.chunked_array([b.column("vector")])) @ normals > 0
                leaf = side @ (1 << np.arange(normals.shape[1], dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf.astype(np.int64)), b.column("id"), b.column("vector")],
                    ["leaf", "id", "vector"])
    return vectors.mapInArrow(run, "leaf long, id long, vector binary")


def _questions(places: Places, width: int) -> Callable[[pa.Table], pa.Table]:
    """Each query's next vectors to go on from, one row per bucket that holds some."""
    def run(queries: pa.Table) -> pa.Table:
        rows = []
        for q in queries.to_pylist():
            ids, done = (np.frombuffer(q[k], np.int64) for k in ("ids", "done"))
            ids = ids[~np.isin(ids, done)][:width]
            scores = np.frombuffer(q["scores"], np.float32)
            floor = scores[BEAM - 1:BEAM] if len(scores) >= BEAM else np.array([-np.inf], np.float32)
            ids, at = places.all_of(ids)
            rows += [{"bucket": int(k), "id": q["id"], "vector": q["vector"],
                      "ids": ids[at == k].tobytes(), "scores": floor.tobytes()} for k in np.unique(at)]
        return pa.Table.from_pylist(rows, schema=NODE_FIELDS)
    return run


def _answers(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score the vectors a query goes on from and all that list them."""
    def run(questions: pa.Table, sent: pa.Table) -> pa.Table:
        if not questions.num_rows or not sent.num_rows:
            return OFFER_FIELDS.empty_table()
        lists = sent.column("ids").to_pylist()
        sender = np.repeat(np.arange(len(lists)), [len(x) // 8 for x in lists])
        target = np.frombuffer(b"".join(lists), np.int64)
        order = np.argsort(target, kind="stable")
        sender, target = sender[order], target[order]
        ids, x = sent.column("id").to_numpy(), _vectors(sent.column("vector"))
        asked, rows = _vectors(questions.column("vector")), []
        for q, vector in zip(questions.to_pylist(), asked):
            on = np.frombuffer(q["ids"], np.int64)
            low, high = np.searchsorted(target, on), np.searchsorted(target, on, side="right")
            near = np.unique(np.concatenate([sender[a:b] for a, b in zip(low, high)]))
            score = x[near] @ vector
            good = np.flatnonzero((score > np.frombuffer(q["scores"], np.float32)[0]) & (ids[near] != q["id"]))
            # A query remembers no more than this of all answers.
            good = good[np.lexsort((ids[near[good]], -score[good]))[:BEAM]]
            rows.append({"bucket": int(buckets_of(np.array([q["id"]]), buckets)[0]), "id": q["id"],
                         "ids": ids[near[good]].tobytes(), "scores": score[good].tobytes()})
        return pa.Table.from_pylist(rows, schema=OFFER_FIELDS)
    return run


def _gone_on(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add the answers to what each query remembers."""
    def run(queries: pa.Table, answers: pa.Table) -> pa.Table:
        told: dict[int, list[dict]] = {}
        for a in answers.to_pylist():
            told.setdefault(a["id"], []).append(a)
        rows = queries.to_pylist()
        for q in rows:
            ids, done = (np.frombuffer(q[k], np.int64) for k in ("ids", "done"))
            q["done"] = np.append(done, ids[~np.isin(ids, done)][:width]).tobytes()
            all_ids = b"".join([q["ids"], *(a["ids"] for a in told.get(q["id"], []))])
            scores = b"".join([q["scores"], *(a["scores"] for a in told.get(q["id"], []))])
            other = np.frombuffer(all_ids, np.int64)
            _, other, score = _best(np.full(len(other), q["id"]), other,
                                    np.frombuffer(scores, np.float32), BEAM)
            q["ids"], q["scores"] = other.tobytes(), score.tobytes()
        return pa.Table.from_pylist(rows, schema=QUERY_FIELDS)
    return run


QUERY = NODE + ", done binary"
KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
NODE_FIELDS, OFFER_FIELDS, QUERY_FIELDS = (
    pa.schema([(name, KINDS[kind]) for name, kind in map(str.split, ddl.split(", "))])
    for ddl in (NODE, OFFER, QUERY))


def search_graph(graph: DataFrame, queries: DataFrame, starts: list[int], rows: int, buckets: int
                 ) -> DataFrame:
    """What the queries, rows of ``graph``, remember after their walk (schema ``QUERY``).

    A query begins at its own neighbours and at ``starts``.
    """
    places = find_places(graph, rows, buckets)
    sent = staged(graph.groupBy("bucket").applyInArrow(_sent(places, 0), NODE), "graph-edges")
    queries = queries.withColumn("ids", F.concat("ids", F.lit(np.array(starts, np.int64).tobytes())))
    # What these score for the query is yet to be found.
    unknown = F.expr(f"unhex(repeat('{np.float32(-1e30).tobytes().hex()}', length(ids) DIV 8))")
    state = queries.withColumn("scores", unknown).withColumn("done", F.lit(b""))
    for width in STEPS:
        questions = state.groupBy("bucket").applyInArrow(_questions(places, width), NODE)
        answers = questions.groupBy("bucket").cogroup(sent.groupBy("bucket")).applyInArrow(
            _answers(buckets), OFFER)
        state = staged(state.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
            _gone_on(width), QUERY), "walk")
    return state


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(``id``, ``x``) of the vectors that can be compared: those of the commonest
    length, finite, not zero, without NULL components."""
    x = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), x.alias("x")).filter(
        F.col("id").isNotNull() & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (
            F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0))
    lengths = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").head()
    return rows.filter(F.size("x") == (lengths.n if lengths else 0))


def without_copies(rows: DataFrame, most: int) -> DataFrame:
    """Each different ``x`` of ``rows`` once, with its hash, its smallest ``id`` and, as
    ``copies``, its ``most`` smallest ids in order."""
    same = Window.partitionBy("hash", "x").orderBy("id")
    first = rows.withColumn("hash", F.xxhash64("x")).withColumn("n", F.row_number().over(same))
    return first.filter(F.col("n") <= most).groupBy("hash", "x").agg(
        F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("copies"))


def nearest_neighbours(vectors: DataFrame, queries: str, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``queries`` selects.

    ``queries`` is a condition on ``id``.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the inner product of the original vectors in
    double precision; ties go to the smaller id.  A vector is not its own
    neighbour.  The search is approximate, the scores are not.

    Vectors that are NULL, zero, of an unusual length or with a NULL or
    non-finite component take no part, and neither do rows without an id.  Of
    rows that repeat an id one is used.
    """
    every = staged(usable(vectors, id_col, vector_col).dropDuplicates(["id"]), "vectors")
    rows = staged(without_copies(every, k + 1), "different-vectors")
    asked = every.filter(queries).select(F.col("id").alias("query_id"), "x", F.xxhash64("x").alias("hash"))
    asked = staged(asked.join(rows, ["hash", "x"]).select("query_id", "id"), "queries")
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    size, longest, width = rows.agg(F.count("*"), F.max(length), F.max(F.size("x"))).first()
    buckets = max(1, -(-size // BUCKET))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x = b.column("x").flatten().to_numpy().reshape(b.num_rows, -1).astype(np.float64) / longest
            # One more component makes all vectors equally long, so that long
            # ones do not crowd the graph; queries leave it out.
            x = np.column_stack([x, np.sqrt(np.maximum(0, 1 - np.square(x).sum(axis=1)))])
            ids = b.column("id").to_numpy()
            none = pa.array([b""] * len(ids), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets_of(ids, buckets), pa.int32()), pa.array(ids),
                 pa.array([v.tobytes() for v in x.astype(np.float16)], pa.binary()), none, none],
                ["bucket", "id", "vector", "ids", "scores"])

    graph = build_graph(staged(rows.mapInArrow(encode, NODE), "nodes"), size, (width or 0) + 1, buckets)
    bare = F.concat(F.substring("vector", 1, 2 * (width or 0)), F.lit(b"\0\0"))
    # Long vectors have large products with distant ones too.
    longest_ids = [r.id for r in rows.orderBy(length.desc(), "id").select("id").limit(LIST).collect()]
    walking = graph.join(asked.select("id").distinct(), "id", "left_semi").select(graph.columns)
    found = search_graph(graph, walking.withColumn("vector", bare), longest_ids, size, buckets)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = b.column("id").to_numpy()
            # A vector's own copies are among its neighbours.
            ids = [np.append(i, np.frombuffer(x, np.int64)[:2 * k])
                   for i, x in zip(own, b.column("ids").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(own, [len(x) for x in ids])),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *ids]))], ["id", "other"])

    pairs = found.select("id", "ids").mapInArrow(listed, "id long, other long")
    pairs = pairs.join(rows.select("id", F.col("x").alias("q")), "id")
    pairs = pairs.join(rows.select(F.col("id").alias("other"), "x", "copies"), "other")
    product = F.zip_with("q", "x", lambda a, b: a.cast("double") * b.cast("double"))
    scored = pairs.select("id", "copies", F.aggregate(product, F.lit(0.0), lambda s, v: s + v).alias("score"))
    order = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    best = scored.select("id", "score", F.explode("copies").alias("vec_id")).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k + 1)
    best = best.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda v: v["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(best, "id").select("query_id", F.posexplode(others).alias("at", "v")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "v.vec_id", "v.score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), "id % 20 = 0")
