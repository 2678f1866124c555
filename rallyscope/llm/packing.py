"""Packing by concatenate and cut: one endless token stream, fixed windows.

Every document is tokenised and closed with an end token; the documents of the
corpus, one after the other, form a single stream that is cut every
``length`` tokens.  Where a document starts in that stream follows from two
prefix sums: a running total inside its partition, taken while tokenising, and
the total of all earlier partitions.  No document moves between machines.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from rallyscope.llm.storage import (local_table, read_table, release_memory, slice_bounds,
                                    staged)

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
BYTES_PER_ID = 4
SLICE_BYTES = 16 << 20

#: How byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _fast_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary's ids.

    Ids of a byte-level vocabulary follow its merge order, so they double as
    merge ranks.  Special tokens in a text have their own ids.
    """
    model = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    byte = _byte_of_symbol()
    ranks = {bytes(byte[c] for c in token): i
             for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=1)
def _plain_encoder(tokenizer_json: str) -> Tokenizer:
    """The vocabulary's own encoder, built only where a text needs it, as it is large."""
    return Tokenizer.from_str(tokenizer_json)


#: Longer blank runs exceed the fast splitter's backtracking limit.  A run that
#: long covers four neighbours of a sample of every 250th character.
LONG_BLANKS, SAMPLED_BLANKS = re.compile(r"\s{1000}"), re.compile(r"\s{4}")


def encode(text: str, tokenizer_json: str) -> np.ndarray:
    """Token ids of one whole text."""
    if SAMPLED_BLANKS.search(text[::250]) and LONG_BLANKS.search(text):
        return np.array(_plain_encoder(tokenizer_json).encode(text, add_special_tokens=False).ids, "<u4")
    return _fast_encoder(tokenizer_json).encode_to_numpy(text, allowed_special="all")


def _token_rows(tokenizer_json: str, end_token: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        end = np.array([end_token], "<u4")
        for batch in (b.slice(i, j - i) for b in batches
                      for i, j in slice_bounds(b.column("text"), SLICE_BYTES)):
            ids = [np.concatenate([encode(t or "", tokenizer_json), end])
                   for t in batch.column("text").to_pylist()]
            counts = np.array([len(x) for x in ids], np.int64)
            starts = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(starts), pa.array(counts),
                 pa.array([x.tobytes() for x in ids], pa.binary())], schema=schema)
        release_memory()
    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", length: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN) -> DataFrame:
    """Cut the corpus into sequences of ``length`` tokens, one row per piece.

    ``tokenizer`` is the path of a byte-level vocabulary in JSON.  Returns
    ``id_col``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (the piece's ids, 32 bits each, little-endian), ``doc_tokens``
    (the document's tokens, end token included), ``sequence_id`` and
    ``offset`` (where the piece starts in its sequence).  All sequences are
    full but the last one.

    Special tokens that a text holds keep their own ids.  A NULL or empty text
    has only its end token.  Repeated rows and rows with
    a NULL id are packed like any others; other columns of ``docs``, whatever
    their names, are ignored.  No documents give no rows.
    """
    with open(tokenizer, encoding="utf-8") as f:
        tokenizer_json = f.read()
    spark = docs.sparkSession
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("id", slim.schema["id"].dataType), T.StructField("part", T.IntegerType()),
        T.StructField("part_start", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("tokens", T.BinaryType())])
    rows = slim.mapInArrow(_token_rows(tokenizer_json, end_token, to_arrow_schema(schema)),
                           schema)
    tokens = staged(rows, "tokens")

    # One total per input partition: as many numbers as the scan had tasks.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    before, offsets = 0, []
    for r in totals:
        offsets.append((r.part, before))
        before += r.n
    bases = local_table(spark, offsets, "part int, base long")
    first = F.col("base") + F.col("part_start")
    placed = tokens.join(bases, "part").withColumn("first", first)
    return placed.select("id", "doc_tokens", F.explode(_pieces(length)).alias("p")).select(
        F.col("id").alias(id_col), "p.start", "p.length", "p.ids", "doc_tokens",
        "p.sequence_id", "p.offset")


def _pieces(length: int) -> Column:
    """The pieces of a document that occupies ``doc_tokens`` from ``first`` on."""
    first, end = F.col("first"), F.col("first") + F.col("doc_tokens")
    size = F.lit(length).cast("long")

    def window(k: Column) -> Column:
        a = F.greatest(first, k * size)
        n = F.least(end, (k + 1) * size) - a
        return F.struct(
            (a - first).alias("start"), n.alias("length"),
            F.substring("tokens", ((a - first) * BYTES_PER_ID + 1).cast("int"),
                        (n * BYTES_PER_ID).cast("int")).alias("ids"),
            k.alias("sequence_id"), (a - k * size).alias("offset"))

    return F.transform(F.sequence(F.floor(first / size), F.floor((end - 1) / size)), window)


def assemble_sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per sequence: its ids in order and where each document's piece lies.

    A group is one sequence, so it has at most as many pieces as tokens.
    """
    piece = F.struct("offset", "length", F.col(id_col).alias("id"), "start", "ids")
    whole = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("p"))
    return whole.select(
        "sequence_id",
        F.aggregate("p", F.lit(b""), lambda acc, x: F.concat(acc, x["ids"])).alias("ids"),
        F.transform("p", lambda x: F.struct(
            x["id"].alias(id_col), x["offset"].alias("offset"), x["length"].alias("length"),
            x["start"].alias("start"))).alias("boundaries"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
