"""Secrets in texts: three fixed rules plus a character convolutional network.

The rules find credentials that are written like credentials.  The network
looks at every other long token that has a digit, at shorter ones and those
without a digit after words that announce a credential, and at what a rule
leaves of a token.  It sees the text around them too, and adds those that look
like what the rules find.  It is trained
on the corpus's own findings: tokens that a rule confirmed against tokens that
no rule did.  A token counts as a secret when that is likelier than not, or at
a lower probability where a given share of confirmed findings, kept out of the
training, would otherwise be missed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rallyscope.llm.storage import read_table, text_function

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RULES = ("assign", "access", "hex")
LEARNED = "learned"

TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
DIGIT = re.compile(r"[0-9]")
#: After these words, shorter tokens and those without a digit may be secrets too.
CUES = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "credential", "key", "login")
CUE = re.compile(f"(?:{'|'.join(CUES)})[a-z]*", re.IGNORECASE | re.ASCII)
SHORT = re.compile(r"[A-Za-z0-9+/_=-]{6,}")

#: Findings of either kind that the network is trained on at most.
TRAINING_FINDINGS = 10_000
RECALL = 0.98

LEFT, VALUE, RIGHT = 24, 48, 8
WINDOW = LEFT + VALUE + RIGHT
# Codes of characters: padding 0, ASCII 1 to 127, others 128; inside the token 129 more.
OTHER, INSIDE = 128, 129
CODES = 2 * INSIDE
KERNEL, FILTERS = 5, 24


def rule_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, rule, start of the value) of each finding, in order."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end() - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], RULES.index(s[2])))


def other_tokens(text: str, spans: list[tuple[int, int, str, int]], rests: bool = True
                 ) -> list[tuple[int, int]]:
    """Tokens outside all spans that may be secrets, cut into pieces the network can see.

    With ``rests``, what spans leave of a token is among them.
    """
    tokens = {m.end(): m.start() for m in TOKEN.finditer(text) if DIGIT.search(text, *m.span())}
    lower = text.lower()
    if any(cue in lower for cue in CUES):
        for cue in CUE.finditer(text):
            for m in SHORT.finditer(text, cue.end()):
                if m.start() > cue.end() + LEFT - len(cue.group()):
                    break
                tokens.setdefault(m.end(), m.start())
    pieces = []
    for b, a in sorted(tokens.items()):
        inside = [s for s in spans if s[0] < b and a < s[1]]
        if inside and not rests:
            continue
        parts = []
        for start, end, *_ in inside:
            parts.append((a, start))
            a = max(a, end)
        for start, end in [*parts, (a, b)]:
            if SHORT.fullmatch(text, start, max(start, end)):
                pieces += [(i, min(i + VALUE, end)) for i in range(start, end, VALUE)]
    return pieces


def window_codes(text: str, start: int, end: int) -> bytes:
    """The characters of a piece and around it as two bytes each."""
    end = min(end, start + VALUE)
    left, right = text[max(0, start - LEFT):start], text[end:end + RIGHT]
    codes = np.zeros(WINDOW, np.uint16)
    around = left + text[start:end] + right
    at = LEFT - len(left)
    points = np.frombuffer(around.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes[at:at + len(points)] = np.where((points > 0) & (points < OTHER), points, OTHER)
    codes[LEFT:LEFT + end - start] += INSIDE
    return codes.tobytes()


@dataclass(frozen=True)
class SecretModel:
    """One convolution, a maximum over places, one linear layer; threshold on its output."""

    kernels: np.ndarray  # place in the kernel, code, filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float = 1.0
    threshold: float = 0.5

    def peaks(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = x.shape[1] - KERNEL + 1
        places = sum(self.kernels[k][x[:, k:k + n]] for k in range(KERNEL)) + self.bias
        where = places.argmax(axis=1)
        return np.maximum(np.take_along_axis(places, where[:, None], 1)[:, 0], 0), where

    def probability(self, windows: list[bytes]) -> np.ndarray:
        """Calibrated probability that each window's token is a secret."""
        out = []
        for i in range(0, len(windows), 512):
            x = np.frombuffer(b"".join(windows[i:i + 512]), np.uint16).reshape(-1, WINDOW)
            out.append(self.slope * (self.peaks(x)[0] @ self.weights + self.offset))
        return 1 / (1 + np.exp(-np.concatenate(out))) if out else np.zeros(0)


def train_network(secrets: list[bytes], others: list[bytes], recall: float = RECALL,
                  steps: int = 250, seed: int = 7) -> SecretModel | None:
    """Fit, calibrate and set the threshold; None when either kind has under 10 findings.

    Half of the confirmed tokens are shown in the surroundings of an
    unconfirmed one, so that the token itself has to decide.
    """
    if min(len(secrets), len(others)) < 10:
        return None
    rng = np.random.default_rng(seed)
    sets = [np.frombuffer(b"".join(w), np.uint16).reshape(-1, WINDOW)[rng.permutation(len(w))]
            for w in (others, secrets)]
    held = [s[: max(2, len(s) // 5)] for s in sets]
    sets = [s[len(h):] for s, h in zip(sets, held)]
    w = {"kernels": rng.normal(0, 0.1, (KERNEL, CODES, FILTERS)), "bias": np.zeros(FILTERS),
         "weights": rng.normal(0, 0.3, FILTERS), "offset": np.zeros(1)}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))

    def moved(x: np.ndarray, n: int) -> np.ndarray:
        around = sets[0][rng.integers(0, len(sets[0]), n)]
        around = np.where(around < INSIDE, around, 0)
        return np.where(x[:n] >= INSIDE, x[:n], around)

    for step in range(1, steps + 1):
        x = np.concatenate([s[rng.integers(0, len(s), 64)] for s in sets])
        x[64:96] = moved(x[64:96], 32)
        y = np.repeat([0.0, 1.0], 64)
        model = SecretModel(w["kernels"], w["bias"], w["weights"], float(w["offset"][0]))
        top, where = model.peaks(x)
        error = (1 / (1 + np.exp(-(top @ model.weights + model.offset))) - y) / len(y)
        back = error[:, None] * model.weights * (top > 0)
        grad = {"kernels": np.zeros_like(w["kernels"]), "bias": back.sum(axis=0),
                "weights": top.T @ error, "offset": np.array([error.sum()])}
        for k in range(KERNEL):
            codes = np.take_along_axis(x, where + k, 1)
            np.add.at(grad["kernels"][k], (codes, np.arange(FILTERS)), back)
        for name, g in grad.items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g * g
            rate = 0.02 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            w[name] = w[name] - rate * mean[name] / (np.sqrt(square[name]) + 1e-8)
    model = SecretModel(w["kernels"], w["bias"], w["weights"], float(w["offset"][0]))
    half = len(held[1]) // 2
    held[1] = np.concatenate([moved(held[1], half), held[1][half:]])
    return _calibrated(model, *held, recall)


def _calibrated(model: SecretModel, others: np.ndarray, secrets: np.ndarray, recall: float
                ) -> SecretModel:
    """A slope that makes outputs on held-out findings probabilities, and the threshold."""
    raw = [model.peaks(x)[0] @ model.weights + model.offset for x in (others, secrets)]
    slopes = np.geomspace(0.05, 5, 60)
    loss = [np.logaddexp(0, s * raw[0]).mean() + np.logaddexp(0, -s * raw[1]).mean()
            for s in slopes]
    slope = float(slopes[int(np.argmin(loss))])
    recalled = 1 / (1 + np.exp(-slope * np.quantile(raw[1], 1 - recall)))
    return SecretModel(model.kernels, model.bias, model.weights, model.offset, slope,
                       float(min(0.5, recalled)))


def fit_secrets(docs: DataFrame, text_col: str = "text", findings: int = TRAINING_FINDINGS,
                recall: float = RECALL) -> SecretModel | None:
    """Train on the different findings in all texts, at most ``findings`` of each kind."""
    def prepare() -> Callable[[pa.Array], pa.Array]:
        def windows(text: str | None) -> list[dict]:
            spans = rule_spans(text or "")
            own = {(value, end) for _, end, _, value in spans}
            return ([{"secret": 1, "codes": window_codes(text, *s)} for s in sorted(own)]
                    + [{"secret": 0, "codes": window_codes(text, *s)}
                       # What is left of a confirmed token is no example of a harmless one.
                       for s in other_tokens(text or "", spans, rests=False)])
        kind = pa.list_(pa.struct([("secret", pa.int32()), ("codes", pa.binary())]))
        return lambda texts: pa.array([windows(t) for t in texts.to_pylist()], kind)

    seen = text_function(prepare, "array<struct<secret:int,codes:binary>>")(F.col(text_col))
    rows = docs.select(F.explode(seen).alias("f")).select("f.*").distinct()
    kinds = [[r.codes for r in rows.filter(F.col("secret") == k)
              .orderBy(F.xxhash64("codes"), "codes").limit(findings).collect()] for k in (1, 0)]
    return train_network(*kinds, recall=recall)


def secret_spans(text: str | None, model: SecretModel | None) -> list[dict]:
    """All spans in one text: those of the rules and what the network adds."""
    if not text:
        return []
    spans = rule_spans(text)
    out = [{"kind": kind, "start": a, "end": b} for a, b, kind, _ in spans]
    pieces = other_tokens(text, spans) if model else []
    if pieces:
        likely = model.probability([window_codes(text, *p) for p in pieces]) > model.threshold
        added: list[dict] = []
        for (a, b), secret in zip(pieces, likely):
            if secret and added and added[-1]["end"] == a:
                added[-1]["end"] = b
            elif secret:
                added.append({"kind": LEARNED, "start": a, "end": b})
        out = sorted(out + added, key=lambda s: s["start"])
    return out


SPANS = "array<struct<kind:string,start:long,end:long>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                ("end", pa.int64())]))


def find_secrets(docs: DataFrame, model: SecretModel | None, text_col: str = "text",
                 result: str = "secrets") -> DataFrame:
    """``docs`` with an array column of secrets: ``kind``, ``start``, ``end`` (exclusive).

    Offsets count code points.  Kinds are ``assign``, ``access`` and ``hex``
    for the rules, whose spans may overlap each other, and ``learned`` for
    tokens only the network recognises.  NULL and empty texts have none.
    """
    def prepare():
        return lambda texts: pa.array([secret_spans(t, model) for t in texts.to_pylist()],
                                      SPAN_TYPE)
    return docs.withColumn(result, text_function(prepare, SPANS)(F.col(text_col)))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every character of a secret replaced by ``*``; no row is dropped."""
    model = fit_secrets(docs, text_col)

    def masked(text: str | None) -> str | None:
        out, at = [], 0
        for s in secret_spans(text, model):
            start = max(at, s["start"])
            if start < s["end"]:
                out += [text[at:start], "*" * (s["end"] - start)]
                at = s["end"]
        return "".join([*out, text[at:]]) if out else text

    def prepare():
        return lambda texts: pa.array([masked(t) for t in texts.to_pylist()], pa.string())
    return docs.withColumn(text_col, text_function(prepare, "string")(F.col(text_col)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per rule, all spans, a digest of the rules' spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_secrets(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != LEARNED)
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in RULES),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
