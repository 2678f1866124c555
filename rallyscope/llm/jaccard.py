"""Exact Jaccard join of documents on word shingles, down to linked groups.

Jaccard distance obeys the triangle inequality, and all regions and pivots
below rest on it.

* **Regions.**  All shingles are dealt into parts.  Two sets at a distance of
  at most the limit differ in fewer shingles than there are parts, so they are
  equal within at least one part: the pair meets in the region named by that
  part and its content.  Documents are copied into a region for each of their
  parts, at two levels of size, so that sets of different sizes meet too.
  Texts that merely share a passage hardly ever meet.
* **Pivots.**  In a region, documents are compared with a few pivots first, and
  those linked with one another form groups.  This takes a few turns with other
  regions and pivots, as similar documents need not all be linked directly.
* **Groups.**  At last all pairs in a region that are still in different groups
  are compared.  So no link between groups is missed, while a region full of
  near copies costs a fixed number of comparisons per document.
* **Windows.**  A document's profile has a bit for each of 512 fixed pivot sets,
  telling whether it shares an odd number of shingles with it.  Profiles cannot
  lie further apart than the documents, so most pairs outside the window are
  dismissed at once, and nearly all others by a finer profile, before any
  shingles travel to a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rallyscope.llm.components import connected_components
from rallyscope.llm.hashing import SpanHashes, mixed
from rallyscope.llm.storage import read_table, release_memory, staged, text_function

SLICE_BYTES = 1 << 20
#: Pivots of a region in each turn, and of how many regions one is used.
PIVOTS, REGION_SHARE = (4, 24), 8
#: Bound on the chance that a set has too few parts with content for regions of its own.
RARE = 1e-4
#: So many of a set's regions tell whether a pair has met before; no region has the last key.
FIRST_REGIONS, LAST_REGION = 8, (1 << 63) - 1
#: About as many pairs of a region are compared at once.
MEETINGS = 1 << 17
#: Pivot sets of a profile, one bit each; a finer one has more, as the document has more shingles.
PIVOT_SETS, FINE_PIVOT_SETS = 512, 2048

BLANKS = bytes(32 if b == 32 or 9 <= b <= 13 else b | 32 if 65 <= b <= 90 else b
               for b in range(256))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``words`` words.

    A text with fewer words has one run, the whole; one without words has none.
    """
    rows = [b" ".join((t or "").encode("utf-8", "surrogatepass").translate(BLANKS).split())
            for t in texts]
    raw = b" " + b"".join(r + b" " for r in rows)
    blanks = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
    hashes = SpanHashes(raw)
    sets, at, word = [], 0, 0
    for r in rows:
        n = r.count(b" ") + 1 if r else 0
        run = min(n, words)
        first = np.arange(word, word + n - run + 1) if n else np.zeros(0, np.int64)
        sets.append(np.unique(hashes(blanks[first] + 1, blanks[first + run])))
        # An empty row still has its own closing blank.
        word += max(n, 1)
    return sets


@lru_cache(maxsize=64)
def size_levels(percent: int) -> list[tuple[int, int, int]]:
    """(smallest size, parts, empty parts allowed) of each level of set sizes.

    A set within the limit of one on level i lies on level i or i + 1, and the
    two differ in fewer shingles than level i has parts.
    """
    levels, low = [], 1
    while low < 1 << 40:
        high = low * 100 // percent
        differ = high * (100 - percent) // percent
        parts = _parts(low, differ) if differ else 0
        levels.append((low, parts, parts - differ - 1))
        low = high + 1
    return levels


def _parts(size: int, differ: int) -> int:
    """Parts enough that more than ``differ`` of them hardly ever lack content.

    The chance that ``size`` shingles fill at most ``differ`` of n parts is below
    (n over differ) * (differ / n) ** size.  Small sets get fewer parts than that
    asks for, as parts of a single shingle would let unlike texts meet.
    """
    parts = differ + 2
    while parts < size * 3 // 4:
        ways = math.lgamma(parts + 1) - math.lgamma(differ + 1) - math.lgamma(parts - differ + 1)
        if ways + size * math.log(differ / parts) < math.log(RARE):
            break
        parts += 1 + differ // 64
    return parts


def region_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The regions of one set: one for each part with content, on two levels.

    More parts than shingles that may differ leave an equal part with content,
    unless many parts are empty; sets with that many empty ones also share a
    region of their own.  Regions of the set's own level come first, and a key's
    last bit tells whether its level is an odd one.
    """
    levels = size_levels(percent)
    own = int(np.searchsorted([low for low, _, _ in levels], len(shingles), side="right")) - 1
    keys = [np.zeros(0, np.uint64)]
    content = mixed(shingles)
    for level in dict.fromkeys((own, max(own - 1, 0))):
        _, parts, spare = levels[level]
        if not parts:
            continue
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        place = part[starts] * np.uint64(1 << 20) + np.uint64(level + 1)
        here = [mixed(np.add.reduceat(content, starts) + mixed(place))]
        if parts - len(starts) > spare:
            here.append(mixed(np.array([level + 1], np.uint64)))
        keys += [k & ~np.uint64(1) | np.uint64(level & 1) for k in here]
    return np.concatenate(keys)


SHINGLED = "size long, node long, regions array<long>"


def _shingled(words: int, percent: int):
    """Per text: the set's size, its name, and its regions when first seen by the task."""
    def prepare():
        seen: set[int] = set()

        def apply(texts: pa.Array) -> pa.Array:
            sizes, nodes, regions = [], [], []
            for s in shingle_sets(texts.to_pylist(), words):
                node = int(mixed(np.add.reduce(mixed(s), keepdims=True)).view(np.int64)[0]
                           ) if len(s) else None
                first = node is not None and node not in seen
                if first:
                    seen.add(node)
                sizes.append(len(s))
                nodes.append(node)
                regions.append(region_keys(s, percent).view(np.int64) if first else None)
            return pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(regions, pa.list_(pa.int64()))], ["size", "node", "regions"])
        return apply
    return text_function(prepare, SHINGLED, SLICE_BYTES)


def profile(shingles: np.ndarray, pivot_sets: int = PIVOT_SETS) -> bytes:
    """Whether an odd number of the shingles lies in each pivot set, one bit for each."""
    counts = np.bincount((shingles & np.uint64(pivot_sets - 1)).astype(np.int64),
                         minlength=pivot_sets)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def fine_profile(shingles: np.ndarray) -> np.ndarray:
    """A profile of two to four pivot sets per shingle, 64 to a number."""
    return np.frombuffer(profile(shingles, max(FINE_PIVOT_SETS, 1 << (2 * len(shingles)).bit_length())),
                         np.int64)


def _in_ranges(rows: np.ndarray, low: np.ndarray, high: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with every number from its ``low`` up to its ``high``, some rows at a time."""
    ends = np.cumsum(high - low)
    start = 0
    while start < len(rows):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + MEETINGS)))
        n = (high - low)[start:stop]
        row = np.repeat(np.arange(start, stop), n)
        yield rows[row], np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + low[row]
        start = stop


def _pairs_within_reach(percent: int):
    """From rows in order of region and size: pairs from different groups that may be linked,
    one of them a pivot.

    Each row meets the pivots before it in its region and each pivot also the
    other rows, as far as sizes allow, so the work grows with rows times
    pivots.  Only rows that can still meet a later one are kept in memory.
    Two visitors from the next level of sizes also meet on that level, so they
    are passed over here.  Where rows name the first regions of their set, pairs
    that meet in an earlier one are passed over as well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("region", "size", "node", "component", "pivot", "home", "profile")
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(n) for n in names]
            new = [c.to_numpy(zero_copy_only=False) for c in new[:6]] + [np.frombuffer(
                b"".join(new[6].to_pylist()), np.uint64).reshape(-1, PIVOT_SETS // 64)]
            new.append(batch.column("first").flatten().to_numpy().reshape(-1, FIRST_REGIONS)
                       if "first" in batch.schema.names else np.zeros((batch.num_rows, 0), np.int64))
            old = len(kept[0]) if kept else 0
            rows = [np.concatenate(x) for x in zip(kept, new)] if kept else new
            region, size, node, component, pivot, home, profiles, regions = rows
            # Region and size as one rising number find the first row that each can meet.
            block = np.cumsum(np.append(False, region[1:] != region[:-1])) << 40
            first = np.searchsorted(block + size, block - (-size * percent // 100))
            arrived = np.arange(old, len(region))
            for later, others in ((arrived, np.flatnonzero(pivot)),
                                  (arrived[pivot[old:]], np.flatnonzero(~pivot))):
                low, high = np.searchsorted(others, first[later]), np.searchsorted(others, later)
                for a, place in _in_ranges(later, low, high):
                    b = others[place]
                    apart = (component[a] != component[b]) & (home[a] | home[b])
                    a, b = a[apart], b[apart]
                    differ = np.bitwise_count(profiles[a] ^ profiles[b]).sum(axis=1, dtype=np.int64)
                    near = differ * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
                    a, b = a[near], b[near]
                    earlier = np.where(regions[a] < region[a, None], regions[a], LAST_REGION - 1)
                    met = (earlier[:, :, None] == regions[b][:, None, :]).any(axis=(1, 2))
                    pairs = np.sort(np.column_stack([node[a[~met]], node[b[~met]]]))
                    pairs = np.unique(pairs, axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            open_ = (region == region[-1]) & (size * 100 >= size[-1] * percent)
            kept = [x[open_] for x in rows]
        release_memory()
    return run


def _with_first_regions(rows: DataFrame) -> DataFrame:
    """Rows of regions with the first few regions, on the same level, of each row's set."""
    rows = staged(rows.withColumn("odd", F.col("region").bitwiseAND(1)), "open-regions")
    several = F.concat(F.sort_array(F.collect_list("region")),
                       F.array_repeat(F.lit(LAST_REGION), FIRST_REGIONS))
    first = rows.groupBy("node", "odd").agg(F.slice(several, 1, FIRST_REGIONS).alias("first"))
    return rows.join(first, ["node", "odd"]).drop("odd")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, compared shingle by shingle."""
    def met(pairs: DataFrame, column: str) -> DataFrame:
        for side, value in (("a", "x"), ("b", "y")):
            pairs = pairs.join(sets.select(
                F.col("node").alias(side), F.col(column).alias(value),
                F.col("size").alias(f"{value}_size")), side)
        return pairs

    def halved(x):
        """A profile with half as many pivot sets: each is two of the old ones together."""
        half = (F.size(x) / 2).cast("int")
        return F.zip_with(F.slice(x, 1, half), F.slice(x, half + 1, half), lambda a, b: a.bitwiseXOR(b))

    # Where one set is over twice as large as the other, profiles give NULL and the pair stays.
    x, y = (F.when(F.size(own) > F.size(other), halved(F.col(own))).otherwise(F.col(own))
            for own, other in (("x", "y"), ("y", "x")))
    sizes = F.col("x_size") + F.col("y_size")
    bits = F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differ = F.aggregate(bits, F.lit(0), lambda n, more: n + more)
    # Written first, as a small table of pairs is then sent to the sets, not the sets to it.
    within = F.coalesce(differ * (100 + percent) <= sizes * (100 - percent), F.lit(True))
    near = staged(met(pairs, "fine").filter(within).select("a", "b"), "near-pairs")
    common = F.size(F.array_intersect("x", "y")).cast("long")
    return met(near, "shingles").filter(
        100 * common >= percent * (sizes - common)).select("a", "b")


def _groups(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the links between sets, found region by region."""
    regions = staged(regions.join(sets.select("node", "profile"), "node"), "profiled")

    inside = Window.partitionBy("region")

    def compared(rows: DataFrame, known: DataFrame | None, pivot: Column,
                 everywhere: bool = False) -> DataFrame:
        """Links between documents of different groups, one of each pair being a pivot."""
        if known is None:
            rows = rows.withColumn("component", F.col("node"))
        else:
            rows = rows.join(known, "node", "left").withColumn(
                "component", F.coalesce("component", "node"))
        # Regions that are one group already have nothing left to find.
        rows = rows.select("*", F.min("component").over(inside).alias("low"),
                           F.max("component").over(inside).alias("high")).filter("low < high")
        if everywhere:  # every pair is compared wherever it meets, so once is enough
            rows = _with_first_regions(rows)
        ordered = rows.withColumn("pivot", pivot).sortWithinPartitions("region", "size")
        pairs = ordered.mapInArrow(_pairs_within_reach(percent), "a long, b long").distinct()
        return staged(_linked(pairs, sets, percent), "links")

    def joined(known: DataFrame | None, links: DataFrame) -> DataFrame:
        """Groups after more links; earlier ones are kept as links to their first document."""
        if known is not None:
            links = links.unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return connected_components(links)

    known = None
    for turn, pivots in enumerate(PIVOTS):
        # Similar documents share many regions, so a few of them suffice here.
        some = regions.filter(F.pmod(F.xxhash64("region"), F.lit(REGION_SHARE)) == turn)
        rank = F.row_number().over(inside.orderBy(F.xxhash64("node", F.lit(turn)), "node"))
        known = joined(known, compared(some, known, rank <= pivots))
    # In the end all documents outside a region's largest group are pivots, so no
    # link between groups is missed.
    largest = F.mode("component").over(inside)
    return joined(known, compared(regions, known, F.col("component") != largest, True))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word shingles.

    Two documents are linked when their sets of distinct runs of ``words``
    words have a Jaccard similarity of at least ``percent`` / 100; a text with
    fewer words is one run.  Returns one row per row of ``docs`` with
    ``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable
    by links.

    Texts that are NULL, empty or blank have no shingles and are linked with
    nothing.  Equal texts are always linked.  A group whose ids are all NULL
    has a NULL component.  Other columns of ``docs`` are ignored.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    text_key = F.xxhash64("text")
    shingled = slim.withColumn("s", _shingled(words, percent)(F.col("text")))
    rows = staged(shingled.select("id", text_key.alias("text_key"), "s.*"), "shingled")

    home = F.expr("(region & 1) = (level & 1)").alias("home")
    dealt = rows.filter("size > 0 AND size(regions) > 0").select(
        "node", "size", F.col("regions")[0].alias("level"), F.explode("regions").alias("region"))
    meeting = [F.expr(f"{e} OVER (PARTITION BY region)").alias(n) for n, e in (
        ("low", "min(node)"), ("high", "max(node)"), ("settled", "bool_or(home)"))]
    regions = staged(dealt.select("region", "node", "size", home).select("*", *meeting)
                     .filter("low < high AND settled").select("region", "node", "size", "home")
                     .distinct(), "regions")

    # The sets that take part are built again from one text each.
    taking_part = rows.filter("regions IS NOT NULL").join(
        regions.select("node").distinct(), "node", "left_semi")
    one = taking_part.groupBy("node").agg(F.min(F.struct("text_key", "id")).alias("k"))
    one = one.select("node", F.col("k.text_key").alias("one_key"), F.col("k.id").alias("one_id"))
    texts = slim.withColumn("text_key", text_key).join(
        one, (F.col("text_key") == F.col("one_key")) & F.col("id").eqNullSafe(F.col("one_id")))
    def prepare():
        def apply(part: pa.Array) -> pa.Array:
            built = shingle_sets(part.to_pylist(), words)
            return pa.StructArray.from_arrays(
                [pa.array([s.view(np.int64) for s in built], pa.list_(pa.int64())),
                 pa.array([profile(s) for s in built], pa.binary()),
                 pa.array([fine_profile(s) for s in built],
                          pa.list_(pa.int64()))], ["shingles", "profile", "fine"])
        return apply
    build = text_function(prepare, "shingles array<long>, profile binary, fine array<long>", SLICE_BYTES)
    sets = texts.select("node", build(F.col("text")).alias("s")).select(
        "node", "s.*", F.size("s.shingles").cast("long").alias("size"))
    sets = staged(sets.dropDuplicates(["node"]), "shingle-sets")
    component = _groups(regions, sets, percent)

    named = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"))
    named = named.join(component, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85% alike."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return similar_documents(docs, words=4, percent=85)


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
             percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of similar documents.

    The row with the smallest id stays.  Texts without words are similar to
    nothing and stay, as do rows without an id.  Rows that repeat an id count
    as one document: they stay or leave together.
    """
    groups = similar_documents(docs, id_col, text_col, words, percent)
    led = groups.groupBy(id_col).agg(F.min("component_id").alias("first"))
    leaving = led.filter(F.col("first") < F.col(id_col)).select(id_col)
    return docs.join(leaving, id_col, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
