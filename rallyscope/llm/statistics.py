"""Language-neutral statistics of a text, on scales close to normal."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

NAMES = ("letters", "words", "word_length", "length_spread", "distinct", "repeats", "top_word",
         "capitals", "symbols", "digits", "marked_words", "doubled_marks", "bars", "line_words",
         "repeated_lines", "worst_line_capitals", "worst_line_symbols", "worst_line_repeats")

MARKS = re.compile(r"[^\w\s]")
DOUBLED = re.compile(r"([^\w\s])\1")
CAPITALS = re.compile(r"[^\W\d_a-zß-öø-ÿ]")
DIGITS = re.compile(r"\d")


def _share(part: float, whole: float, weight: float = 2.0) -> float:
    """Log-odds of a share, shrunk towards small shares in short texts."""
    return float(np.log((part + 0.05) / (max(whole - part, 0.0) + weight)))


def text_statistics(text: str | None) -> list[float]:
    """The values called ``NAMES``; a NULL or blank text has those of no words."""
    text = text or ""
    words = text.split()
    n, chars = len(words), sum(map(len, words))
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.float64, n) if n else np.zeros(1)
    repeats = sum(map(str.__eq__, words, words[1:]))
    marks, doubled = MARKS.findall(text), DOUBLED.findall(text)
    capitals = len(CAPITALS.findall(text))
    lines = [x for x in text.split("\n") if x.strip()]
    worst = [(0.0, 0.0, 0.0)]
    for line in lines:
        w = line.split()
        size = sum(map(len, w)) + 20
        worst.append((len(CAPITALS.findall(line)) / size, len(DOUBLED.findall(line)) / size,
                      sum(map(str.__eq__, w, w[1:])) / (len(w) + 5)))
    top = max(counts.values(), default=0)
    worst_capitals, worst_marks, worst_repeats = np.max(worst, axis=0)
    return [
        float(np.log1p(chars)), float(np.log1p(n)), float(np.log1p(lengths.mean())),
        float(np.log1p(lengths.std())), float(np.log((len(counts) + 1) / (n + 1))),
        _share(repeats, n), _share(top, n), _share(capitals, chars), _share(len(marks), chars),
        _share(len(DIGITS.findall(text)), chars),
        _share(sum(not w[-1].isalnum() for w in words), n), _share(len(doubled), n),
        _share(counts["|"], n), float(np.log1p(n / (len(lines) + 1))),
        _share(len(lines) - len(set(lines)), len(lines)),
        float(np.log(worst_capitals + 0.01)), float(np.log(worst_marks + 0.01)),
        float(np.log(worst_repeats + 0.01))]
