"""Benchmark passages in a corpus, found by Wu-Manber multi-pattern search.

Texts and benchmark items are reduced to lower-case words joined by single
blanks, so ten consecutive words are one byte string.  All those strings are
sought at once: a table tells, for the few bytes under the cursor, how far the
next possible occurrence lies; only where that distance is zero does a bucket
of strings get compared.  Many cursors run side by side over one batch of
documents, which turns each step into a handful of array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rallyscope.llm.storage import free_name, read_table, staged, text_function

WINDOW_WORDS = 10
#: Distinct windows searched in one pass over the corpus; more take more passes.
WINDOWS_PER_PASS = 500_000
#: Strings shorter than this are sought apart, as one short string shortens every jump.
SHORT_BYTES = 32
CURSOR_BYTES = 512

# Words are runs of ASCII digits and letters and of anything beyond ASCII.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                   else 32 for b in range(256))


def words(text: str | bytes | None) -> list[bytes]:
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(WORD_BYTES).split()


def item_windows(text: str | None, size: int = WINDOW_WORDS) -> set[bytes]:
    """Every run of ``size`` words, or all words of a shorter text, as byte strings."""
    w = words(text)
    runs = range(max(1, len(w) - size + 1)) if w else ()
    return {b" " + b" ".join(w[i:i + size]) + b" " for i in runs}


class StringSearch:
    """Wu-Manber tables for one set of byte strings."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.reach = m = min(map(len, strings))
        self.block = b = min(8, m)
        bits = max(12, min(22, (len(strings) * m).bit_length() + 2))
        self.slot = np.uint64(64 - bits)
        heads = np.frombuffer(b"".join(s[:m] for s in strings), np.uint8).reshape(-1, m)
        self.jump = np.full(1 << bits, m - b + 1, np.int64)
        for start in range(m - b + 1):
            at = self._hash(self._pad(heads[:, start:start + b]))
            np.minimum.at(self.jump, at, m - b - start)
        order = np.argsort(at, kind="stable")
        self.order, self.ends = order, at[order]
        self.first = self._pad(heads[:, :b])

    def _pad(self, blocks: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(blocks), 8), np.uint8)
        wide[:, :self.block] = blocks
        return wide.view("<u8").ravel()

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> self.slot).astype(np.int64)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """(start, index of the string) of every occurrence in ``text``."""
        n, m, b = len(text), self.reach, self.block
        if n < m:
            return
        padded = text + bytes(8)
        blocks = np.ndarray((n,), "<u8", padded, 0, (1,))
        mask = np.uint64((1 << 8 * b) - 1)
        # A position is where the last block of a string's head would start.
        at = np.arange(m - b, n - b + 1, CURSOR_BYTES)
        stop = np.minimum(at + CURSOR_BYTES, n - b + 1)
        found = []
        while len(at):
            slots = self._hash(blocks[at] & mask)
            jump = self.jump[slots]
            hit = jump == 0
            if hit.any():
                found.append((at[hit], slots[hit]))
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not found:
            return
        at, slots = (np.concatenate(x) for x in zip(*found))
        low = np.searchsorted(self.ends, slots)
        size = np.searchsorted(self.ends, slots, side="right") - low
        starts = np.repeat(at - (m - b), size)
        rank = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        candidate = self.order[np.repeat(low, size) + rank]
        same = (blocks[starts] & mask) == self.first[candidate]
        for start, i in zip(starts[same].tolist(), candidate[same].tolist()):
            if text.startswith(self.strings[i], start):
                yield start, i


def _search_texts(windows: dict[bytes, list[str]]):
    """For an array of texts: word count, merged word ranges hit, items found."""
    strings = list(windows)
    parts = [p for p in ([s for s in strings if len(s) >= SHORT_BYTES],
                         [s for s in strings if len(s) < SHORT_BYTES]) if p]
    searches = [StringSearch(p) for p in parts]

    def apply(texts: pa.Array) -> pa.Array:
        rows = [words(t) for t in texts.cast(pa.binary()).to_pylist()]
        joined = [b" " + b" ".join(w) + b" " for w in rows]
        begins = np.cumsum([0] + [len(j) + 1 for j in joined])
        whole = b"\n".join(joined)
        ranges = [[] for _ in rows]
        items = [set() for _ in rows]
        for search in searches:
            for start, i in search.occurrences(whole):
                row = int(np.searchsorted(begins, start, side="right")) - 1
                string = search.strings[i]
                ranges[row].append((start - int(begins[row]), string.count(b" ") - 1))
                items[row].update(windows[string])
        return pa.StructArray.from_arrays(
            [pa.array([len(w) for w in rows], pa.int64()),
             pa.array([_word_ranges(j, r) for j, r in zip(joined, ranges)], RANGES),
             pa.array([sorted(s) for s in items], pa.list_(pa.string()))],
            ["n_words", "ranges", "items"])
    return apply


RANGES = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def _word_ranges(joined: bytes, hits: list[tuple[int, int]]) -> list[dict]:
    """Merge (byte start, words) occurrences into disjoint ranges of words."""
    if not hits:
        return []
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    merged: list[dict] = []
    for start, n in sorted(set(hits)):
        first = int(np.searchsorted(blanks, start))
        if merged and first <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], first + n)
        else:
            merged.append({"first": first, "end": first + n})
    return merged


FOUND = "n_words long, ranges array<struct<first:long,end:long>>, items array<string>"


def window_sets(benchmark: DataFrame, id_col: str, text_col: str, size: int,
                per_pass: int) -> Iterator[dict[bytes, list[str]]]:
    """The benchmark's windows with their items, in sets of bounded size."""
    windows: dict[bytes, list[str]] = {}
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    for item, text in rows.dropna().distinct().toLocalIterator():
        for w in item_windows(text, size):
            windows.setdefault(w, []).append(item)
        if len(windows) >= per_pass:
            yield windows
            windows = {}
    if windows:
        yield windows


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  result: str = "passages", window: int = WINDOW_WORDS,
                  per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """``docs`` with a struct column ``result`` telling what benchmark text each row holds.

    Its fields: ``n_words``; ``ranges``, the disjoint word ranges (``first``,
    ``end``) inside occurrences of ``window`` consecutive words of an item;
    ``items``, the sorted ids of those items as text.  An item with fewer
    words counts as one window.  A column already called ``result`` is
    replaced.

    A NULL or empty text has no words.  Items without words, text or id are
    passed over; repeated items count once.  With no items nothing is found.
    The windows are sent to every executor, ``per_pass`` at a time.  What a pass
    finds is written before the next one starts, so that no task holds the windows
    of two passes, however large the benchmark.
    """
    found = docs
    parts = []
    for windows in window_sets(benchmark, item_id_col, item_text_col, window, per_pass):
        if parts:
            found = staged(found, "passages")
            held.unpersist()
        parts.append(free_name(found, "part"))
        held = docs.sparkSession.sparkContext.broadcast(windows)
        search = text_function(lambda held=held: _search_texts(held.value), FOUND)
        found = found.withColumn(parts[-1], search(F.col(text_col)))
    if not parts:
        parts.append(free_name(found, "part"))
        count = text_function(lambda: _search_texts({}), FOUND)
        found = found.withColumn(parts[-1], count(F.col(text_col)))
    if len(parts) == 1:
        merged = F.col(parts[0])
    else:
        merged = F.struct(
            F.col(f"{parts[0]}.n_words").alias("n_words"),
            merge_ranges(F.concat(*(f"{p}.ranges" for p in parts))).alias("ranges"),
            F.array_sort(F.array_distinct(F.concat(*(f"{p}.items" for p in parts)))).alias("items"))
    return found.withColumn(result, merged).drop(*parts)


def merge_ranges(ranges):
    """Disjoint ranges covering the same words as ``ranges``, in order."""
    none = F.expr("cast(array() AS array<struct<first:long,end:long>>)")

    def add(done, r):
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["end"], r["end"]).alias("end"))
        joins = (F.size(done) > 0) & (r["first"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(r)))

    return F.aggregate(F.array_sort(ranges), none, add)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark"))
    hit = F.aggregate("passages.ranges", F.lit(0).cast("long"),
                      lambda n, r: n + r["end"] - r["first"])
    return found.select(
        "doc_id", "passages.n_words", hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.ranges") > 0).alias("contaminated"))
