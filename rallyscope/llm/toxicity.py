"""Toxic passages as maximum-scoring segments of token log-odds.

A word scores by how much likelier it makes a document toxic.  Word counts are
smoothed with a Dirichlet prior that follows from the word's beginning, so a
rare inflection of an insult scores like the insult.  Ordinary words score
below zero; a linear scan finds every run of words whose sum cannot be raised
by moving its ends.  How high such a run gets by chance in a text of a given
length follows an extreme-value law, which makes long and short texts
comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rallyscope.llm.calibration import labelled, logistic_line
from rallyscope.llm.hashing import SpanHashes
from rallyscope.llm.storage import (free_name, read_table, slice_bounds, staged,
                                    text_function)

SLICE_BYTES = 1 << 20
#: Words and word beginnings share a table of this many slots, whatever the corpus.
SLOTS = 1 << 21
BEGINNING = 4
PRIOR_DOCUMENTS = 5.0
#: What every word pays, so that ordinary text sums to less than zero.
TOLL = 1.0
FLOOR = -1.5
#: Passages expected less often than this by chance are reported.
SIGNIFICANT = 0.01

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def word_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words of all texts: the text's index, the word's slot, its beginning's slot."""
    rows = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    raw = b" " + b" ".join(rows) + b" "
    inside = WORD_BYTES[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([1] + [len(r) + 1 for r in rows])
    text = np.searchsorted(begins, starts, side="right") - 1
    hashes = SpanHashes(raw)
    slots = np.uint64(SLOTS - 1)
    word = hashes(starts, ends) & slots
    beginning = (hashes(starts, np.minimum(ends, starts + BEGINNING)) >> np.uint64(32)) & slots
    return text, word.astype(np.int64), beginning.astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores by slot (NaN: never seen), scores of word beginnings, and how
    scores turn into expectations and probabilities."""

    words: np.ndarray
    beginnings: np.ndarray
    decay: float
    log_chance: float = 0.0
    slope: float = 0.5
    intercept: float = -2.0

    def word_scores(self, word: np.ndarray, beginning: np.ndarray) -> np.ndarray:
        own = self.words[word]
        return np.where(np.isnan(own), self.beginnings[beginning], own).astype(np.float64)


def _count_words(rows: DataFrame) -> DataFrame:
    """Clean and toxic documents per slot; beginnings have the slots after the words'."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2 * SLOTS), np.int64)
        start_of = np.zeros(2 * SLOTS, np.int64)
        for b in batches:
            labels = b.column("y").to_numpy()
            for i, j in slice_bounds(b.column("text"), SLICE_BYTES):
                text, word, beginning = word_slots(b.column("text").slice(i, j - i).to_pylist())
                start_of[word] = beginning
                slot = np.concatenate([word, beginning + SLOTS])
                once = np.unique(np.concatenate([text, text]) * (2 * SLOTS) + slot)
                label = labels[i:j][once // (2 * SLOTS)]
                for k in (0, 1):
                    seen[k] += np.bincount(once[label == k] % (2 * SLOTS), minlength=2 * SLOTS)
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[used]) for x in (np.arange(2 * SLOTS), *seen, start_of)],
            ["slot", "clean", "toxic", "beginning"])

    parts = rows.mapInArrow(count, "slot long, clean long, toxic long, beginning long")
    return parts.groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                     F.max("beginning").alias("beginning"))


def _decay(value: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(root * value)) = 1, by bisection."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        above = (share * np.exp(middle * value)).sum() > 1
        low, high = (low, middle) if above else (middle, high)
    return low


def fit_words(rows: DataFrame, label_col: str = "toxic", text_col: str = "text"
              ) -> ToxicityModel | None:
    """Word scores from every row with a label of 0 or 1; None when a class has no rows."""
    label = F.expr(f"try_cast(`{label_col}` AS bigint)")
    train = rows.select(label.alias("y"), F.col(text_col).alias("text")).filter("y IN (0, 1)")
    sizes = {r.y: r["count"] for r in train.groupBy("y").count().collect()}
    if len(sizes) < 2:
        return None
    prior = sizes[1] / (sizes[0] + sizes[1])
    counts = staged(_count_words(train), "word-counts")
    toxic = counts.filter("toxic > 0").toPandas()
    clean = counts.filter(F.col("slot") < SLOTS)
    known = clean.groupBy(F.expr("slot DIV 32").alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot % 32))")).alias("bits"),
        F.sum("clean").alias("clean")).toPandas()

    def score(seen: np.ndarray, of: np.ndarray, expected: np.ndarray | float) -> np.ndarray:
        share = (seen + PRIOR_DOCUMENTS * expected) / (of + PRIOR_DOCUMENTS)
        odds = np.log(share / (1 - share)) - np.log(prior / (1 - prior))
        return np.clip(odds - TOLL, FLOOR, None)

    total = (toxic.toxic + toxic.clean).to_numpy()
    is_word = (toxic.slot < SLOTS).to_numpy()
    begin, word = toxic[~is_word], toxic[is_word]
    beginnings, expected = np.full(SLOTS, FLOOR), np.full(SLOTS, prior)
    slots = begin.slot.to_numpy() - SLOTS
    beginnings[slots] = score(begin.toxic.to_numpy(), total[~is_word], prior)
    expected[slots] = (begin.toxic.to_numpy() + PRIOR_DOCUMENTS * prior) / (
        total[~is_word] + PRIOR_DOCUMENTS)
    words = np.full(SLOTS, np.nan)
    bits = (known.bits.to_numpy()[:, None] >> np.arange(32)) & 1
    words[(known.part.to_numpy()[:, None] * 32 + np.arange(32))[bits == 1]] = FLOOR
    words[word.slot] = score(word.toxic.to_numpy(), total[is_word],
                             expected[word.beginning.to_numpy()])
    # Clean words that no toxic document has all score the floor.
    rest = max(known.clean.sum() - word.clean.sum(), 1)
    weight = np.append(word.clean.to_numpy(), rest) / (word.clean.sum() + rest)
    return ToxicityModel(words.astype(np.float32), beginnings.astype(np.float32),
                         _decay(np.append(words[word.slot], FLOOR), weight))


def best_segments(text: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, int, float]]:
    """All maximal segments: (text, first word, word after the last, score).

    ``text`` tells each word's text, in order; words are counted through all
    texts.  A segment cannot gain by growing or shrinking, and segments do not
    overlap.  Every word is joined to and dropped from a segment at most once.
    """
    total = np.cumsum(scores)
    done: list[tuple[int, int, int, float]] = []
    stack: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    current = -1
    for i in np.flatnonzero(scores > 0).tolist():
        if text[i] != current:
            done += [(current, a, b, after - before) for a, b, before, after in stack]
            stack, current = [], int(text[i])
        segment = (i, i + 1, float(total[i] - scores[i]), float(total[i]))
        while stack:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= segment[2]:
                k -= 1
            if k < 0 or stack[k][3] >= segment[3]:
                break
            segment = (stack[k][0], segment[1], stack[k][2], segment[3])
            del stack[k:]
        stack.append(segment)
    return done + [(current, a, b, after - before) for a, b, before, after in stack]


PASSAGES = ("words long, best double, evidence double, "
            "passages array<struct<first:long,end:long,score:double,expected:double>>")
PASSAGE_TYPE = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()),
                                   ("score", pa.float64()), ("expected", pa.float64())]))


def _search(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    text, word, beginning = word_slots(texts.to_pylist())
    scores = model.word_scores(word, beginning)
    # A word repeated in a row is one statement, not many.
    scores[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])] = 0.0
    words = np.bincount(text, minlength=len(texts))
    first_word = np.cumsum(words) - words
    top = np.zeros((len(texts), 2))
    passages: list[list[dict]] = [[] for _ in range(len(texts))]
    for row, first, end, score in best_segments(text, scores):
        if score > top[row, 1]:
            top[row] = max(score, top[row, 0]), min(score, top[row, 0])
        expected = float(np.exp(model.log_chance - model.decay * score) * words[row])
        if expected < SIGNIFICANT:
            passages[row].append({"first": first - int(first_word[row]), "score": score,
                                  "end": end - int(first_word[row]), "expected": expected})
    evidence = model.decay * top.sum(axis=1) - 2 * np.log(words + 1)
    return pa.StructArray.from_arrays(
        [pa.array(words), pa.array(top[:, 0]), pa.array(evidence),
         pa.array(passages, PASSAGE_TYPE)], ["words", "best", "evidence", "passages"])


def find_passages(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                  result: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column of what the search finds in each text.

    ``passages`` holds every maximal segment expected fewer than
    ``SIGNIFICANT`` times by chance: its words ``first`` to ``end``
    (exclusive), score and expectation.  ``evidence`` joins the two highest
    segments, whether significant or not, allowing for the text's ``words``.
    NULL and empty texts have no words, passages or evidence.
    """
    def prepare():
        return lambda texts: _search(model, texts)
    return docs.withColumn(result, text_function(prepare, PASSAGES, SLICE_BYTES)(F.col(text_col)))


def fit_toxicity(rows: DataFrame, label_col: str = "toxic", text_col: str = "text"
                 ) -> ToxicityModel | None:
    """Word scores from three quarters of the labelled texts, calibration from the rest.

    Copies of a text fall on the same side.  None when a class has no rows.
    """
    part = F.pmod(F.xxhash64(text_col), F.lit(4))
    model = fit_words(rows.filter(part > 0), label_col, text_col)
    if model is None:
        return None
    label = F.expr(f"try_cast(`{label_col}` AS bigint)")
    found = find_passages(rows.filter(part == 0).select(label.alias("y"), F.col(text_col)),
                          model, text_col).filter("y IN (0, 1) AND toxicity.words > 0")
    step = F.round(F.greatest(F.least("toxicity.evidence", F.lit(40.0)), F.lit(-40.0)))
    # The highest score in a clean text of n words averages log(chance * n) plus Euler's constant.
    level = F.lit(model.decay) * F.col("toxicity.best") - F.log("toxicity.words")
    cells = found.groupBy("y", step.alias("x")).agg(
        F.count("*").alias("n"), F.sum(level).alias("level")).toPandas()
    clean = cells[cells.y == 0]
    if not len(clean) or len(clean) == len(cells):
        return model
    slope, intercept = logistic_line(cells.y, cells.x, cells.n)
    return replace(model, log_chance=float(clean.level.sum() / clean.n.sum() - np.euler_gamma),
                   slope=slope, intercept=intercept)


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text",
                  result: str = "score") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that a text is toxic.

    Texts without words score as clean ones do; without a model all score 0.
    """
    if model is None:
        return docs.withColumn(result, F.lit(0.0))
    found = free_name(docs, "toxicity")
    line = F.lit(model.slope) * F.col(f"{found}.evidence") + F.lit(model.intercept)
    score = F.when(F.col(f"{found}.words") > 0, 1 / (1 + F.exp(-line))).otherwise(0.0)
    return find_passages(docs, model, text_col, found).withColumn(result, score).drop(found)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt without the held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, root, "labels")
    model = fit_toxicity(labelled(docs.filter("NOT held_out"), labels, "toxic"))
    return with_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
