"""Resampling a corpus so that it resembles a target set.

Every word falls into one of a fixed number of buckets.  How much likelier a
bucket is in the target than in the corpus gives its gain; a document's weight is
the mean gain of its words.  Seeded Gumbel noise on top of the weights turns
"take the highest scores" into a draw without replacement in proportion to
importance.  The ranks come from a distributed radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rallyscope.llm.radix import with_ranks
from rallyscope.llm.storage import read_table, staged, text_function

BUCKETS = 10_000
SEED = 2024
#: Texts are cut into words piece by piece, about so many bytes at a time.
CHUNK_BYTES = 1 << 20

#: Letters, digits and all bytes outside ASCII belong to words; A-Z in lower case.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))


def word_buckets(text: str | None, buckets: int) -> Iterator[np.ndarray]:
    """The buckets of a text's words in order, some words at a time."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + CHUNK_BYTES) if start + CHUNK_BYTES < len(raw) else -1
        end = len(raw) if end < 0 else end
        words = raw[start:end].split()
        yield np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
        start = end


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in word_buckets(text.as_py(), buckets):
                    counts += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    rows = texts.select(text_col).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(gains: np.ndarray):
    """Per text: its number of words and their mean gain, rounded down."""
    def prepare():
        def apply(texts: pa.Array) -> pa.Array:
            counts, weights = [], []
            for text in texts.to_pylist():
                n = total = 0
                for found in word_buckets(text, len(gains)):
                    n, total = n + len(found), total + int(gains[found].sum())
                counts.append(n)
                weights.append(total // n if n else 0)
            return pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(weights, pa.int64())], ["n", "weight"])
        return apply
    return text_function(prepare, "n long, weight long")


def gumbel_noise(id_col: str, seed: int) -> Column:
    """A thousand times a standard Gumbel value that depends on the id and the seed alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(float(1 << 32)))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more they resemble ``target``.

    Returns a row per row of ``docs``: ``id_col`` (a whole number), ``n_features``
    (its words), ``weight``, ``score`` and ``rank`` from 1 by falling score, ties to
    the smaller id; NULL if not drawn.  Only documents of at least ``min_words``
    words take part in the draw.

    A NULL or empty text has no words and weight 0.  Without target texts all
    target shares are equal.  A NULL id is drawn like any other and comes first
    among ties; rows that repeat an id share its noise.  Other columns of ``docs``
    are ignored.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(slim, "text", buckets),
                         bucket_counts(target, target_text_col, buckets))
    weighed = slim.select("id", _weighed(gains)(F.col("text")).alias("w"))
    scored = staged(weighed.select(
        "id", F.col("w.n").alias("n_features"), "w.weight",
        (F.col("w.weight") + gumbel_noise("id", seed)).alias("score")), "weights")
    taking_part = scored.filter(F.col("n_features") >= min_words)
    drawn = taking_part.count() * percent // 100
    ranked = with_ranks(taking_part, [-F.col("score"), F.col("id")]).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.filter(F.col("n_features") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).withColumnRenamed("id", id_col)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn towards the language of the benchmark."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
