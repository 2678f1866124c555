"""Licences of files: notices by TF-IDF cosine, the rest inherited from directories.

Every line of every file is compared with the notices that licences ask to be
put into files, and every run of words with the standard headers and the full
texts of licences, however their lines are wrapped.  A file without a notice has the licence of the nearest
directory above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rallyscope.llm.decontamination import words
from rallyscope.llm.storage import free_name, staged, text_function

#: Notices as files carry them, by SPDX identifier.
NOTICES = {
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0-only": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
}
_GNU = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} "
        "Public License as published by the Free Software Foundation, {2}. {0} is distributed in the hope "
        "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} Public License for more "
        "details. You should have received a copy of the GNU {1} Public License along with this program. "
        "If not, see <https://www.gnu.org/licenses/>.")
_LATER = "either version {} of the License, or (at your option) any later version"
#: Standard headers, which take several lines.
HEADERS = {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
                   'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
                   "for the specific language governing permissions and limitations under the License."],
    "GPL-2.0-only": [_GNU.format("This program", "General", "version 2")],
    "GPL-2.0-or-later": [_GNU.format("This program", "General", _LATER.format(2))],
    "GPL-3.0-only": [_GNU.format("This program", "General", "version 3")],
    "GPL-3.0-or-later": [_GNU.format("This program", "General", _LATER.format(3))],
    "LGPL-3.0-only": [_GNU.format("This library", "Lesser General", "version 3")],
    "LGPL-3.0-or-later": [_GNU.format("This library", "Lesser General", _LATER.format(3))],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
                "of the MPL was not distributed with this file, You can obtain one at "
                "https://mozilla.org/MPL/2.0/."],
}
ALIKE = 0.8
#: Notices of so many words may be wrapped, and are looked for across lines too.
WRAPPED = 15
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
WORD = re.compile(r"[a-z0-9]+")
ANY_CASE = re.compile(r"[A-Za-z0-9]+")
#: Every header and licence text has one of these.
LEGAL = ("license", "licence", "copyright", "permission", "redistribut")


def term_counts(text: str) -> Counter:
    """Words and pairs of neighbours, so that the order of words counts."""
    words = WORD.findall(text.lower())
    return Counter(words) + Counter(zip(words, words[1:]))


def long_templates(notices: dict[str, list[str]]) -> dict[str, list[str]]:
    """Standard headers, full licence texts and the longer ones of ``notices``."""
    found = {name: [t for t in texts if len(WORD.findall(t.lower())) >= WRAPPED]
             for name, texts in notices.items()}
    for name, texts in HEADERS.items():
        found.setdefault(name, []).extend(texts)
    for file in sorted(package_files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return found


class TermVectors:
    """TF-IDF vectors of texts over their own terms."""

    def __init__(self, notices: dict[str, list[str]], rarity: dict[str, float] | None = None,
                 highest: float = 1.0):
        self.names = [name for name, texts in notices.items() for _ in texts]
        counts = [term_counts(t) for texts in notices.values() for t in texts]
        self.terms = {t: i for i, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
        self.highest = highest
        known = rarity or {}
        # A pair is as rare as its rarer word.
        self.idf = np.array([max(known.get(w, highest) for w in ((t,) if isinstance(t, str) else t))
                             for t in self.terms])
        rows = np.zeros((len(counts), len(self.terms)))
        for row, c in zip(rows, counts):
            for t, n in c.items():
                row[self.terms[t]] = n * self.idf[self.terms[t]]
        self.rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def cosines(self, counts: Counter) -> np.ndarray:
        vector, others = np.zeros(len(self.terms)), 0
        for t, n in counts.items():
            i = self.terms.get(t)
            if i is None:
                others += n * n
            else:
                vector[i] = n * self.idf[i]
        size = np.sqrt(np.square(vector).sum() + others * self.highest ** 2)
        return self.rows @ vector / size if size else np.zeros(len(self.rows))


class PassageIndex(TermVectors):
    """Finds headers and whole licence texts as runs of words of their own length."""

    def __init__(self, texts: dict[str, list[str]], rarity: dict[str, float] | None = None,
                 highest: float = 1.0):
        super().__init__(texts, rarity, highest)
        self.sizes = [len(WORD.findall(t.lower())) for ts in texts.values() for t in ts]
        self.rows = self.rows.astype(np.float32)
        self.single = np.square(self.rows[:, [isinstance(t, str) for t in self.terms]]).sum(axis=1)

    def passages(self, text: str) -> list[tuple[int, int, str, float]]:
        """(start, end, licence, cosine), without those inside a much longer one."""
        lower = text.lower()
        if not any(word in lower for word in LEGAL):
            return []
        words = " ".join(ANY_CASE.findall(text)).lower().split()
        known = np.array([self.terms.get(w, -1) for w in words], np.int64)
        alone = np.unique(known[known >= 0])
        missing = self.single - np.square(self.rows[:, alone]).sum(axis=1)
        if missing.min() > 1 - ALIKE ** 2 + 1e-4:
            return []
        pairs = np.array([self.terms.get(p, -1) for p in zip(words, words[1:])], np.int64)
        present = np.unique(np.concatenate([known, pairs]))
        # No run can come nearer to a template than the terms they share allow.
        shared = np.sqrt(np.square(self.rows[:, present[present >= 0]]).sum(axis=1))
        found = []
        for k in np.flatnonzero(shared >= ALIKE - 1e-4):
            size = min(self.sizes[k], len(words))
            weight = np.where(pairs >= 0, self.rows[k][pairs] * self.idf[pairs], 0)
            sums = np.append(0, np.cumsum(weight))
            start = int(np.argmax(sums[size - 1:] - sums[:len(sums) - size + 1]))
            score = float(self.cosines(term_counts(" ".join(words[start:start + size])))[k])
            if score >= ALIKE:
                found.append((start, start + size, self.names[k], score))
        if not found:
            return []
        spans = [m.span() for m in ANY_CASE.finditer(text)]
        return [(spans[a][0], spans[b - 1][1], name, score) for a, b, name, score in found
                if not any(c < b and a < d and d - c > 2 * (b - a) for c, d, _, _ in found)]


class NoticeIndex(TermVectors):
    """Finds notices in single lines."""

    def __init__(self, notices: dict[str, list[str]], rarity: dict[str, float] | None = None,
                 highest: float = 1.0):
        super().__init__(notices, rarity, highest)
        self.hints = re.compile("|".join(sorted(self._telling_words())), re.IGNORECASE)

    def _telling_words(self) -> set[str]:
        """Words of which a line must have one to come near any notice."""
        telling: set[str] = set()
        words = {w: [i for t, i in self.terms.items() if w == t or w in t]
                 for w in self.terms if isinstance(w, str)}
        for row in self.rows:
            left = row.copy()
            for w in sorted(words, key=lambda w: -np.square(row[words[w]]).sum()):
                if np.linalg.norm(left) < ALIKE:
                    break
                left[words[w]] = 0
                telling.add(w)
        return telling

    def nearest(self, line: str) -> tuple[str, float]:
        alike = self.cosines(term_counts(line))
        best = int(alike.argmax())
        return self.names[best], float(alike[best])

    def best_notice(self, text: str | None) -> dict | None:
        """The closest notice in any line; the earlier line wins ties."""
        best = None
        for m in self.hints.finditer(text or ""):
            if best and m.start() < best["end"]:
                continue
            start, end = text.rfind("\n", 0, m.start()) + 1, text.find("\n", m.end())
            end = len(text) if end < 0 else end
            name, score = self.nearest(text[start:end])
            if best is None or score > best["score"]:
                best = {"licence": name, "score": score, "end": end}
            else:
                best["end"] = end
        return {k: best[k] for k in ("licence", "score")} if best and best["score"] >= ALIKE else None


class LicenceIndex:
    """Notices in lines, headers and licence texts across lines."""

    def __init__(self, notices: dict[str, list[str]] = NOTICES, rarity: dict[str, float] | None = None,
                 highest: float = 1.0):
        self.lines = NoticeIndex(notices, rarity, highest)
        self.runs = PassageIndex(long_templates(notices), rarity, highest)

    def best(self, text: str | None) -> dict | None:
        """The closest of all; lines inside a header or licence text are part of it."""
        passages = self.runs.passages(text or "")
        found = [{"licence": name, "score": score} for _, _, name, score in passages]
        at, rest = 0, []
        for start, end, _, _ in sorted(passages):
            rest.append((text or "")[at:max(at, start)])
            at = max(at, end)
        line = self.lines.best_notice("\n".join([*rest, (text or "")[at:]]))
        return max([*found, *([line] if line else [])], key=lambda f: f["score"], default=None)


def licence_index(files: DataFrame, text_col: str = "text",
                  notices: dict[str, list[str]] = NOTICES) -> LicenceIndex:
    """An index that weighs words by how few of all the files have them."""
    templates = [t for kind in (notices, long_templates(notices)) for texts in kind.values() for t in texts]
    vocabulary = {w.encode() for t in templates for w in WORD.findall(t.lower())}

    def prepare() -> Callable[[pa.Array], pa.Array]:
        def counted(texts: pa.Array) -> pa.Array:
            # The first row carries the counts of all rows at hand.
            n = Counter(w for t in texts.cast(pa.binary()).to_pylist() for w in vocabulary.intersection(words(t)))
            first = [{"w": w.decode(), "n": k} for w, k in n.items()]
            return pa.array([first, *[[]] * (len(texts) - 1)][:len(texts)],
                            pa.list_(pa.struct([("w", pa.string()), ("n", pa.int64())])))
        return counted
    present = files.select(F.explode(text_function(prepare, "array<struct<w:string,n:long>>")(
        F.col(text_col))).alias("f"))
    found = dict(present.groupBy("f.w").agg(F.sum("f.n")).collect())
    total = files.count()
    return LicenceIndex(notices, {w.decode(): float(np.log((total + 2) / (found.get(w.decode(), 0) + 1)))
                                  for w in vocabulary}, float(np.log(total + 2)))


def with_licences(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  result: str = "licence", notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``files`` with a struct column: ``name``, ``score`` and ``source``.

    A file whose text has a notice gets that licence, with its cosine as the
    score and NULL as the source.  Any other file gets the one of the nearest
    directory at or above its own that holds a licence file with a notice, with
    that directory as the source; of several such files the closest notice
    counts.  Files that neither rule reaches have NULL.

    Paths are separated by ``/``.  A NULL path is in no directory; NULL and
    empty texts have no notice.  A column called ``result`` is replaced.
    """
    index = licence_index(files, text_col, notices)
    own, directory, inherited = (free_name(files, n) for n in ("own", "directory", "inherited"))
    path = F.col(path_col)

    def prepare() -> Callable[[pa.Array], pa.Array]:
        kind = pa.struct([("licence", pa.string()), ("score", pa.float64())])
        return lambda texts: pa.array([index.best(t) for t in texts.to_pylist()], kind)
    find = text_function(prepare, "licence string, score double")
    parent = F.when(path.contains("/"), F.regexp_replace(path, "/[^/]*$", "")).otherwise(F.lit(""))
    read = files.withColumn(own, find(F.col(text_col))).withColumn(
        directory, F.when(path.isNotNull(), parent))

    # Licence files are found in a pass of their own, over nothing but such files.
    named = files.filter(F.regexp_extract(path, "[^/]*$", 0).rlike(LICENCE_FILES))
    named = named.select(path.alias("path"), parent.alias("at"), find(F.col(text_col)).alias("own"))
    best = F.max_by("own.licence", F.struct("own.score", F.negate(F.xxhash64("path"))))
    licensed = staged(named.filter("own IS NOT NULL").groupBy("at").agg(best.alias("name")), "licensed")

    # Each directory once, with all directories above it.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("at")))
    chains = files.filter(path.isNotNull()).select(parent.alias("directory")).distinct()
    chains = chains.select("directory", F.explode(above).alias("up")).select("directory", "up.*")
    nearest = chains.join(licensed, "at").groupBy(F.col("directory").alias(directory)).agg(
        F.max_by(F.struct("name", "at"), "depth").alias(inherited))
    name, source = F.col(f"{own}.licence"), F.col(inherited)
    chosen = F.struct(F.coalesce(name, source["name"]).alias("name"), F.col(f"{own}.score").alias("score"),
                      F.when(name.isNull(), source["at"]).alias("source"))
    joined = read.join(nearest, directory, "left")
    return joined.withColumn(result, chosen).drop(own, directory, inherited)
