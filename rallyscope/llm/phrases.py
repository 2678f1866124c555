"""Collocations: phrases that are much more frequent than their parts suggest.

Texts are only compared by fingerprints.  Prefix sums of a polynomial give the
fingerprint of every run of words at once; a shuffle adds up how often each
occurs.  Longer runs are counted only where the runs inside them are frequent,
which a bitmap of fixed size answers in each task.  The frequent fingerprints are
then gathered once more, each with a pointer to one occurrence.  Runs with equal
fingerprints but different texts are told apart there by a second fingerprint, and
the text at the pointer is checked against both when the phrase is written out.
So only frequent phrases ever become strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rallyscope.llm.hashing import BASE, OTHER_BYTE_VALUES, SpanHashes, mixed
from rallyscope.llm.storage import array_function, read_table, release_memory, slice_bounds, staged

SLICE_BYTES = 900_000
#: Bits of the bitmap that tells frequent fingerprints, and those in one of its rows.
FILTER_BITS, ROW_BITS = 26, 15
UNKNOWN = "und"

#: A-Z in lower case, a line feed for each sign that ends a phrase, a blank for a tab.
PHRASE_BYTES = np.array([b | 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\x0b\x0c\r" else
                         32 if b == 9 else b for b in range(256)], np.uint8)


class Words:
    """The words of some texts in one buffer, with a line feed before each text."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        raw = PHRASE_BYTES[np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)]
        blank = raw == 32
        kept = np.append(True, ~(blank[1:] & (blank | (raw == 10))[:-1]))
        lengths = np.array([len(e) + 1 for e in encoded])
        #: Where each text begins, and ends as the last.
        self.bounds = np.append(0, np.cumsum(kept)[np.cumsum(lengths)] - 1)
        raw = raw[kept]
        between = (raw == 32) | (raw == 10)
        self.raw = raw.tobytes()
        self.starts = np.flatnonzero(~between[1:] & between[:-1]) + 1
        self.ends = np.flatnonzero(between[1:] & ~between[:-1]) + 1
        self.piece = np.cumsum(raw == 10)[self.starts]
        self.text = np.searchsorted(self.bounds, self.starts, side="right") - 1
        self.hashes, self.others = SpanHashes(self.raw), None
        names = b"".join(x.encode() for x in langs)
        ends = np.cumsum([len(x.encode()) for x in langs])
        self.lang = SpanHashes(names)(np.append(0, ends[:-1]), ends) if langs else np.zeros(0, np.uint64)

    def runs(self, words: int) -> np.ndarray:
        """The first words of all runs of so many words that no sign cuts."""
        first = np.arange(max(0, len(self.starts) - words + 1))
        return first[self.piece[first] == self.piece[first + words - 1]]

    def prints(self, first: np.ndarray, words: int, other: bool = False) -> np.ndarray:
        """Fingerprints of runs within their languages."""
        if other and self.others is None:
            self.others = SpanHashes(self.raw, OTHER_BYTE_VALUES)
        hashes = self.others if other else self.hashes
        of_text = hashes(self.starts[first], self.ends[first + words - 1])
        return mixed(of_text * np.uint64(BASE) + self.lang[self.text[first]])


def _is_in(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints >> np.uint64(64 - FILTER_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for the leading bits of each fingerprint; as large for any number of them."""
    at = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    rows = frequent.groupBy(F.shiftright(at, ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << ROW_BITS) - 1))).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS - ROW_BITS, 1 << ROW_BITS - 3), np.uint8)
    for row, bits in rows.collect():
        bitmap[row] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    for batch in batches:
        for start, end in slice_bounds(batch.column("text"), SLICE_BYTES):
            part = batch.slice(start, end - start)
            yield (Words(part.column("text").to_pylist(), part.column("lang").to_pylist()),
                   part.column("doc").to_numpy())
    release_memory()


def _signed(prints: np.ndarray) -> pa.Array:
    return pa.array(prints.view(np.int64))


def _counts(words: int, inside: np.ndarray | None):
    """Rows (print, n) of runs whose two shorter runs may be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_, _ in _slices(batches):
            first = slice_.runs(words)
            if inside is not None:
                likely = np.zeros(len(slice_.starts) + 1, bool)
                shorter = slice_.runs(words - 1)
                likely[shorter] = _is_in(inside, slice_.prints(shorter, words - 1))
                first = first[likely[first] & likely[first + 1]]
            prints, n = np.unique(slice_.prints(first, words), return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(prints), pa.array(n)], ["print", "n"])
    return run


OCCURRENCES = "words int, print long, other long, n long, doc long, place long"


def _occurrences(frequent: list[np.ndarray]):
    """Rows for runs that may be frequent: both fingerprints, a count, and where one occurs.

    The run of no words stands for all words of a language.
    """
    def row(words: int, *columns: np.ndarray) -> pa.RecordBatch:
        prints, others, n, doc, place = columns
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(n), words, np.int32)), _signed(prints), _signed(others),
             pa.array(n), pa.array(doc), pa.array(place)],
            ["words", "print", "other", "n", "doc", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, docs in _slices(batches):
            langs, text, lang = np.unique(found.lang, return_index=True, return_inverse=True)
            total = np.bincount(lang[found.text], minlength=len(langs)) if len(text) else langs
            yield row(0, langs, langs, total.astype(np.int64), docs[text], np.zeros(len(text), np.int64))
            for words, bitmap in enumerate(frequent, 1):
                first = found.runs(words)
                prints = found.prints(first, words)
                likely = _is_in(bitmap, prints)
                first, prints = first[likely], prints[likely]
                others = found.prints(first, words, other=True)
                order = np.lexsort((others, prints))
                first, prints, others = first[order], prints[order], others[order]
                new = np.flatnonzero(np.append(True, (prints[1:] != prints[:-1]) | (others[1:] != others[:-1]))
                                     ) if len(first) else first
                n = np.diff(np.append(new, len(first)))
                text = found.text[first[new]]
                yield row(words, prints[new], others[new], n, docs[text],
                          found.starts[first[new]] - found.bounds[text])
    return run


def _written_out():
    """The phrases at a text's pointers, each checked against its fingerprints."""
    def apply(rows: pa.StructArray) -> pa.Array:
        out = []
        for r in rows.to_pylist():
            found = Words([r["text"]], [r["lang"]])
            phrases = []
            for p in r["pointers"]:
                if not p["words"]:
                    phrases.append("")
                    continue
                first = np.searchsorted(found.starts, [p["place"]])
                for other in (False, True):
                    print_ = found.prints(first, p["words"], other).view(np.int64)[0]
                    if print_ != p["other" if other else "print"]:
                        raise ValueError("a pointer leads to another text")
                phrases.append(found.raw[found.starts[first[0]]:found.ends[first[0] + p["words"] - 1]]
                               .decode("utf-8", "surrogatepass"))
            out.append(phrases)
        return pa.array(out, pa.list_(pa.string()))
    return array_function(lambda: apply, "array<string>")


def frequent_phrases(docs: DataFrame, max_words: int, least: int, text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``least`` times in a language.

    Returns ``lang``, ``words``, ``phrase`` and ``n``, its occurrences.  The phrase
    of no words counts all words of its language.
    """
    lang = F.coalesce(F.col(lang_col), F.lit(UNKNOWN))
    texts = docs.select(lang.alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("lang", "text").alias("doc"), "lang", "text")

    bitmaps: list[np.ndarray] = []
    for words in range(1, max_words + 1):
        counts = texts.mapInArrow(_counts(words, bitmaps[-1] if bitmaps else None), "print long, n long")
        frequent = counts.groupBy("print").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        bitmaps.append(_bitmap(staged(frequent.select("print"), "fingerprints")))

    occurring = texts.mapInArrow(_occurrences(bitmaps), OCCURRENCES)
    pointers = staged(occurring.groupBy("words", "print", "other").agg(
        F.sum("n").alias("n"), F.min_by("place", "doc").alias("place"), F.min("doc").alias("doc"))
        .filter((F.col("words") == 0) | (F.col("n") >= least)), "pointers")

    # Most pointers lead to a few documents, as the smallest key of all occurrences was taken.
    there = pointers.groupBy("doc").agg(F.collect_list(
        F.struct("words", "print", "other", "place", "n")).alias("pointers"))
    one = texts.groupBy("doc").agg(F.first("lang").alias("lang"), F.first("text").alias("text"))
    phrases = one.join(there, "doc").select(
        "lang", "pointers", _written_out()(F.struct("text", "lang", "pointers")).alias("phrases"))
    return staged(phrases.select("lang", F.explode(F.arrays_zip("pointers", "phrases")).alias("p")).select(
        "lang", "p.pointers.words", F.col("p.phrases").alias("phrase"), "p.pointers.n"), "phrases")


def _part(start: int, words: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, words), " ")


def _cut(phrases: DataFrame, words: int, k: int) -> DataFrame:
    """Scores of all phrases of so many words when cut after the first ``k``."""
    part = lambda n, name: phrases.filter(F.col("words") == n).select(
        "lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    whole = phrases.filter(F.col("words") == words).select(
        "lang", "phrase", "words", F.col("n").alias("a"), _part(1, k).alias("l_part"),
        _part(k + 1, words - k).alias("r_part"))
    both = whole.join(part(k, "l"), ["lang", "l_part"]).join(part(words - k, "r"), ["lang", "r_part"])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    return both.select("lang", "phrase", "words", "a", F.struct(
        score.alias("score"), F.lit(k).alias("k"), "l", "r").alias("cut"))


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, covered_percent: int = 50,
                 top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words that stick together in each language.

    A phrase that occurs ``a`` times is cut into a first part, found ``l`` times, and
    a rest, found ``r`` times; its score is a million times a * a / (l * r), rounded
    down, at the cut where that is lowest.  Phrases need ``least`` occurrences.  One
    that lies inside a longer phrase for at least ``covered_percent`` of its
    occurrences is left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.

    NULL and empty texts hold no words; documents without a language form the
    language ``und``.  Repeated rows count each time.  Other columns are ignored.
    """
    phrases = frequent_phrases(docs, max_words, least, text_col, lang_col)
    cuts = [_cut(phrases, words, k) for words in range(2, max_words + 1) for k in range(1, words)]
    scored = reduce(DataFrame.unionByName, cuts).groupBy("lang", "phrase", "words", "a").agg(
        F.min("cut").alias("cut"))

    inner = [phrases.filter(F.col("words") == words).select(
        "lang", "n", F.explode(F.array(*(_part(s, size) for s in range(1, words - size + 2)))).alias("phrase"))
        for words in range(3, max_words + 1) for size in range(2, words)]
    if inner:
        most = reduce(DataFrame.unionByName, inner).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
        scored = scored.join(most, ["lang", "phrase"], "left").filter(
            F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = phrases.filter(F.col("words") == 0).select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two or three words in each language of the documents."""
    return collocations(read_table(spark, root, "documents").select("lang", "text"))
