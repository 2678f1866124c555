"""Language identification with n-gram filters that answer for all languages at once.

Every slot of a Bloom filter holds a bit mask with one bit per language, so one
probe tells which languages contain an n-gram.  The masks of a text's n-grams
are counted per bit; each count is corrected for the share of n-grams that the
filter attributes to that language by accident, and the highest one wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rallyscope.llm.storage import read_table, slice_bounds, staged, text_function

SLICE_BYTES = 1 << 20
#: An n-gram is this many bytes of lower-case text in which all but letters are blanks.
GRAM_BYTES = 4
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Texts that are learnt from, per language; languages with more are thinned by a hash.
TRAINING_TEXTS = 20_000
#: A language contains an n-gram that makes up this share of its n-grams ...
LEAST_SHARE = 1e-5
#: ... and that is this common in it, against the language where it is commonest.
LEAST_RATIO = 0.3
UNKNOWN = "und"

#: Letters, and signs such as fractions that count as word characters.
LIKELY_LETTER = re.compile(r"[^\W\d_]")
LETTER_BYTES = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
BLANK = np.uint32(int.from_bytes(b" " * GRAM_BYTES, "little"))


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For all n-grams of all texts, in order: the n-gram and its text's index."""
    rows = [b" " + (t or "").lower().encode("utf-8", "surrogatepass").translate(LETTER_BYTES)
            for t in texts]
    whole = b"".join(r + b" " * GRAM_BYTES for r in rows)
    size = max(0, len(whole) - GRAM_BYTES + 1)
    gram = np.array(np.ndarray((size,), "<u4", whole, 0, (1,))) if size else np.zeros(0, "<u4")
    text = np.repeat(np.arange(len(rows)), [len(r) + GRAM_BYTES for r in rows])[:size]
    used = gram != BLANK
    return gram[used], text[used]


@dataclass(frozen=True)
class LanguageModel:
    """Names by bit; per probe, the masks by slot; chance of an accidental hit by bit."""

    languages: list[str]
    masks: np.ndarray  # probe, slot, block of 64 languages
    accident: np.ndarray
    fallback: str

    def slots(self, gram: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - (self.masks.shape[1].bit_length() - 1))
        wide = gram.astype(np.uint64) + np.uint64(1)
        return [((wide * np.uint64(p)) >> shift).astype(np.int64) for p in PROBES]

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """N-grams per text, and per text and language the corrected number it contains."""
        gram, text = grams(texts)
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        total = np.diff(ends).astype(float)
        slots = self.slots(gram)
        hits = np.zeros((len(texts), len(self.languages)))
        for block in range(self.masks.shape[2]):
            mask = np.bitwise_and.reduce([m[s, block] for m, s in zip(self.masks, slots)])
            for bit in range(min(64, len(self.languages) - 64 * block)):
                sums = np.append(0, np.cumsum((mask >> np.uint64(bit)) & np.uint64(1)))
                hits[:, 64 * block + bit] = np.diff(sums[ends].astype(float))
        true = (hits - total[:, None] * self.accident) / (1 - self.accident)
        return total, np.maximum(true, 0)

    def decide(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        _, counts = self.counts(texts)
        best, whole = counts.argmax(axis=1), counts.sum(axis=1)
        names, scores = [], []
        for t, b, c, n in zip(texts, best.tolist(), counts, whole.tolist()):
            known = any(m[0].isalpha() for m in LIKELY_LETTER.finditer(t or ""))
            names.append(UNKNOWN if not known else self.languages[b] if n else self.fallback)
            scores.append(float(c[b] / n) if known and n else 0.0)
        return names, scores


def _count_grams(rows: DataFrame) -> DataFrame:
    """How often each n-gram occurs in each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for b in batches:
            language = b.column("language").to_numpy()
            for i, j in slice_bounds(b.column("text"), SLICE_BYTES):
                gram, text = grams(b.column("text").slice(i, j - i).to_pylist())
                own, n = np.unique(language[i:j][text] << 32 | gram, return_counts=True)
                keys, place = np.unique(np.append(keys, own), return_inverse=True)
                sums = np.bincount(place, np.append(sums, n), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["key", "n"])

    return rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def fit_languages(rows: DataFrame, label_col: str = "lang", text_col: str = "text",
                  texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Build the filters from texts with a language; None without any.

    From a language with more than ``texts`` of them, about that many are used.
    """
    train = rows.select(F.col(label_col).cast("string").alias("name"),
                        F.col(text_col).alias("text")).dropna()
    sizes = {r.name: r["count"] for r in train.groupBy("name").count().collect()}
    if not sizes:
        return None
    names = sorted(sizes)
    share = F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, texts / sizes[n]))))
    number = F.create_map(*(F.lit(x) for i, n in enumerate(names) for x in (n, i)))
    thinned = train.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("name")] * (1 << 30))
    counts = staged(_count_grams(thinned.select(number[F.col("name")].cast("long").alias("language"),
                                                "text")), "ngrams")
    language, gram = F.shiftright("key", 32), F.col("key").bitwiseAND(0xFFFFFFFF)
    totals = {r[0]: r[1] for r in counts.groupBy(language).agg(F.sum("n")).collect()}
    total = F.create_map(*(F.lit(x) for i in range(len(names)) for x in (i, float(totals.get(i, 1)))))
    shares = counts.select(language.cast("int").alias("language"), gram.alias("gram"),
                           (F.col("n") / total[language.cast("int")]).alias("share"))
    # At most 1 / LEAST_SHARE n-grams of a language pass, however large the corpus.
    top = F.expr("max(share) OVER (PARTITION BY gram)")
    kept = (shares.filter(F.col("share") >= LEAST_SHARE).withColumn("top", top)
            .filter(F.col("share") >= LEAST_RATIO * F.col("top")).select("language", "gram"))
    return _build(names, kept.toPandas(), max(sizes, key=lambda n: (sizes[n], n)))


def _build(names: list[str], kept, fallback: str) -> LanguageModel:
    language, gram = kept.language.to_numpy(), kept.gram.to_numpy().astype(np.uint32)
    most = np.bincount(language, minlength=len(names)).max() if len(language) else 1
    slots = 1 << max(10, int(4 * most).bit_length())
    masks = np.zeros((len(PROBES), slots, (len(names) + 63) // 64), np.uint64)
    model = LanguageModel(names, masks, np.zeros(len(names)), fallback)
    bits = np.uint64(1) << (language % 64).astype(np.uint64)
    for mask, at in zip(masks, model.slots(gram)):
        np.bitwise_or.at(mask, (at, language // 64), bits)
    filled = [[(m[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for m in masks]
              for i in range(len(names))]
    return LanguageModel(names, masks, np.prod(filled, axis=1), fallback)


def with_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                  result: str = "language") -> DataFrame:
    """``docs`` with a struct column: ``lang``, one of the learnt languages, and ``score``.

    The score, 0 to 1, is the language's part of all attributions.  Texts
    that are NULL or have no letter get ``und`` and 0, as do all texts
    without a model; letters that no language knows get the commonest one.
    """
    def prepare():
        def decide(texts: pa.Array) -> pa.Array:
            if model is None:
                return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts))
            names, scores = model.decide(texts.to_pylist())
            return pa.StructArray.from_arrays([pa.array(names), pa.array(scores)],
                                              ["lang", "score"])
        return decide
    decide = text_function(prepare, "lang string, score double", SLICE_BYTES)
    return docs.withColumn(result, decide(F.col(text_col)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt without the held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit_languages(docs.filter("NOT held_out"))
    return with_language(docs.drop("lang"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")
