"""Byte-level BPE, encoded and decoded by DuckDB queries inside each task.

Texts are split into pieces by a pattern.  The different pieces of a task go to
a recursive query: a row for each token of a piece joins the merge table, and
every turn contracts the leftmost pair of lowest rank in each piece, until none
is left.  Decoding joins ids with the vocabulary and puts a document's bytes
together in order.  Spark only cuts the work into tasks; no row moves.
"""

from __future__ import annotations

import base64
import heapq
import os

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from rallyscope.llm.packing import SPLIT_PATTERN
from rallyscope.llm.storage import array_function, read_table, text_function

#: Pieces per query, and how many a task remembers before it starts anew.
QUERY_PIECES, KNOWN_PIECES = 50_000, 500_000
#: A turn reads all tokens of a piece, so longer pieces (bytes) are merged from a heap.
LONG_PIECE = 400
#: Tokens decoded by one query.
QUERY_TOKENS = 1 << 20

#: ``g`` is a piece's number times 1024 plus the place in the piece; a merge's rank is its id.
MERGE_SQL = """
WITH RECURSIVE state AS (
  SELECT g, token, false AS done FROM spelled
  UNION ALL
  (WITH pairs AS (
     SELECT g, token, lag(g) OVER o AS before, CASE WHEN lead(g) OVER o // 1024 = g // 1024
       THEN token::BIGINT * 1048576 + lead(token) OVER o END AS pair
     FROM state WHERE NOT done WINDOW o AS (ORDER BY g)),
   ranked AS (SELECT g, token, before, id FROM pairs LEFT JOIN merges USING (pair)),
   first AS (SELECT g // 1024 AS piece, min(id::BIGINT * 1024 + g % 1024) AS merge
             FROM ranked GROUP BY piece)
   SELECT g, CASE WHEN g % 1024 = merge % 1024 THEN (merge // 1024)::INT ELSE token END, merge IS NULL
   FROM ranked JOIN first ON g // 1024 = piece
   WHERE merge IS NULL OR before IS DISTINCT FROM piece * 1024 + merge % 1024))
SELECT g // 1024 AS piece, token FROM state WHERE done ORDER BY g
"""

SPELL_SQL = """
SELECT text, unhex(string_agg(hex(bytes), '' ORDER BY place)) AS bytes
FROM ids JOIN vocabulary USING (token) GROUP BY text
"""


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file's tokens and their ids, which are also their merge ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _database() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})


def merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece: the next pair comes from a heap."""
    ends = {i: i + 1 for i in range(len(piece))}
    starts = {i + 1: i for i in range(len(piece))}
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        end = ends.get(ends.get(start))
        rank = ranks.get(piece[start:end]) if end else None
        if rank is not None:
            heapq.heappush(heap, (rank, start, end))

    for i in range(len(piece)):
        offer(i)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends.get(start)
        if middle is None or ends.get(middle) != end:
            continue  # one of the two has changed since
        del ends[middle]
        ends[start], starts[end] = end, start
        offer(start)
        if start in starts:
            offer(starts[start])
    return [ranks[piece[a:ends[a]]] for a in sorted(ends)]


class Encoder:
    """Ids of whole texts; pieces seen before are looked up."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pieces = ranks, regex.compile(pattern).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        splits = [(ranks[t[:i]] << 20 | ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.db = _database()
        self.db.register("given", pa.table({
            "pair": pa.array([p for p, _ in splits], pa.int64()),
            "id": pa.array([i for _, i in splits], pa.int32())}))
        self.db.execute("CREATE TABLE merges AS FROM given")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, new: list[str]) -> None:
        """Append the ids of pieces not known yet."""
        raw = [p.encode("utf-8", "surrogatepass") for p in new]
        rows: list = [None] * len(raw)
        spelled = []
        for i, piece in enumerate(raw):
            if piece in self.ranks:
                rows[i] = [self.ranks[piece]]
            elif len(piece) > LONG_PIECE:
                rows[i] = merged_long(piece, self.ranks)
            else:
                spelled.append(i)
        for at in range(0, len(spelled), QUERY_PIECES):
            part = spelled[at:at + QUERY_PIECES]
            sizes = np.array([len(raw[i]) for i in part])
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            tokens = self.bytes[np.frombuffer(b"".join(raw[i] for i in part), np.uint8)]
            self.db.register("spelled", pa.table(
                {"g": np.repeat(np.arange(len(part)) << 10, sizes) + place, "token": tokens}))
            merged = self.db.sql(MERGE_SQL).to_arrow_table()
            counts = np.bincount(merged["piece"].to_numpy(), minlength=len(part))
            for i, ids in zip(part, np.split(merged["token"].to_numpy(), np.cumsum(counts)[:-1])):
                rows[i] = ids
        sizes = np.array([len(r) for r in rows], np.int64)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, *rows]).astype(np.int32, copy=False)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

    def __call__(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        split = [self.pieces(t or "") for t in texts]
        new = [p for p in dict.fromkeys(p for pieces in split for p in pieces)
               if p not in self.known]
        if new:
            self._learn(new)
        totals = [0]
        streams = []
        for pieces in split:
            at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
            first, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            streams.append(self.ids[np.repeat(first, sizes) + place])
            totals.append(totals[-1] + len(streams[-1]))
        ids = np.concatenate([np.zeros(0, np.int32), *streams])
        return pa.ListArray.from_arrays(pa.array(totals, pa.int32()), pa.array(ids, pa.int32()))


class Decoder:
    """Bytes of whole id sequences."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = _database()
        self.db.register("given", pa.table({
            "token": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks, pa.binary())}))
        self.db.execute("CREATE TABLE vocabulary AS FROM given")
        self.size = max(ranks.values()) + 1

    def __call__(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError("an id is not in the vocabulary")
        counts = rows.value_lengths().fill_null(0).to_numpy()
        text = np.repeat(np.arange(len(rows)), counts)
        out: list[list[bytes]] = [[] for _ in range(len(rows))]
        for at in range(0, len(ids), QUERY_TOKENS):
            part = slice(at, at + QUERY_TOKENS)
            self.db.register("ids", pa.table({
                "text": text[part], "place": np.arange(len(ids[part])), "token": ids[part]}))
            for i, piece in self.db.sql(SPELL_SQL).fetchall():
                out[i].append(piece)
        return pa.array([b"".join(x) for x in out], pa.binary())


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text", result: str = "ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``result`` (array<int>).

    ``ranks`` is the path of a vocabulary file: a token in base64 and its rank on
    each line.  Texts hold no special tokens; their strings are ordinary text.  A
    NULL or empty text has no ids.  A column that is named ``result`` already is
    replaced; all others, and repeated rows, stay as they are.
    """
    table = read_ranks(ranks)

    def prepare():
        encoder = Encoder(table, pattern)
        return lambda texts: encoder(texts.to_pylist())

    return docs.withColumn(result, text_function(prepare, "array<int>")(F.col(text_col)))


def decode_ids(docs: DataFrame, ranks: str, ids_col: str = "ids", result: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's ids stand for in ``result`` (binary).

    NULL or no ids give no bytes; an id outside the vocabulary is an error.  A
    column that is named ``result`` already is replaced.
    """
    table = read_ranks(ranks)
    return docs.withColumn(result, array_function(lambda: Decoder(table), "binary")(F.col(ids_col)))


def round_trip(docs: DataFrame, ranks: str, text_col: str = "text", result: str = "tokens",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``result``: struct of ``ids`` and the bytes ``decoded`` from them.

    As ``encode_texts`` followed by ``decode_ids``, in one pass over the texts.
    """
    table = read_ranks(ranks)

    def prepare():
        encoder, decoder = Encoder(table, pattern), Decoder(table)

        def apply(texts: pa.Array) -> pa.Array:
            ids = encoder(texts.to_pylist())
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])
        return apply

    tokens = text_function(prepare, "ids array<int>, decoded binary")
    return docs.withColumn(result, tokens(F.col(text_col)))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    both = round_trip(docs, default_ranks())
    return both.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
