"""Leaked credentials, by rules and by a convolutional network over candidates.

Rules find assignments, access keys and long hexadecimal strings. Every other
token of twelve or more characters is a candidate: a small network reads it with
the text on both sides and says how likely it is a secret. The network learns from
what the rules find in all texts and from all other candidates there; its scores
are calibrated on a quarter of these that is kept back, and the threshold is the
highest that still finds the demanded share of the secrets among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import flat_text, small_batches
from clickpulse.llm.spans import Span, apart, find_spans
from clickpulse.session import new_run_dir

KINDS = ("assign", "access", "hex")
LEARNED = "learned"
RECALL = 0.95
# Findings that one task learns from in a round; small tables are gone through
# again until so many steps are taken.
PART_FINDINGS, LEAST_STEPS, ROUNDS = 50_000, 300, 2
BATCH = 128
# Scores are counted in steps of this size to set the threshold.
SCORE_STEP = 0.01
LEAST_CHARS = 12
WINDOW, MARGIN, WIDTH, FILTERS, SYMBOLS = 72, 16, 5, 24, 12

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
# A run that is long enough from its first character on is what remains of all runs.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# "=" ends a candidate as padding; before it, it would be the end of a name.
# Looking ahead from the beginning of a token passes over short ones at once.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_.=-]{12})[A-Za-z0-9+/_.-]+=*")
_TOKEN = re.compile(r"[^\s\"'=:,;]{6,}")


def by_rule(text: str) -> list[Span]:
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_CHARS] if "=" in text or ":" in text else []
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


_CLASS = np.full(128, 11, np.uint8)
for _n, _chars in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " \t\n\r", "\"'", "=:", "_-", "+/", ".,;!?", "@")):
    _CLASS[[ord(c) for c in _chars]] = _n


def candidates(text: str) -> list[Span]:
    """Tokens that may be secrets, without the full stops behind them."""
    found = ((m.start(), m.start() + len(m[0].rstrip("."))) for m in _CANDIDATE.finditer(text) if len(m[0]) >= LEAST_CHARS)
    return [(LEARNED, a, b) for a, b in found if b - a >= LEAST_CHARS]


def encoded(text: str, start: int, end: int) -> list[np.ndarray]:
    """Windows of character classes that cover a candidate and the text on both sides.

    Characters of the candidate itself come as a second alphabet. One window
    holds a candidate of up to ``WINDOW - 2 * MARGIN`` characters, longer ones take several.
    """
    windows = []
    for first in range(start - MARGIN, max(end, start + 1) - MARGIN, WINDOW - 2 * MARGIN):
        window = text[max(0, first) : first + WINDOW]
        points = np.frombuffer(window.encode("utf-32-le", "replace"), np.uint32)
        out = np.full(WINDOW, 2 * SYMBOLS, np.uint8)
        at = max(0, -first)
        out[at : at + len(points)] = np.where(points < 128, _CLASS[np.minimum(points, 127)], SYMBOLS - 1)
        out[max(0, start - first) : min(WINDOW, end - first)] += SYMBOLS
        windows.append(out)
    return windows


@dataclass
class SecretModel:
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def scores(self, x: np.ndarray) -> np.ndarray:
        # A convolution over one-hot characters is a sum of looked-up rows.
        n = WINDOW - WIDTH + 1
        filters = self.filters.astype(np.float32)
        peak = filters[0][x[:, :n]]
        for i in range(1, WIDTH):
            peak += filters[i][x[:, i : i + n]]
        peak = np.maximum(peak + self.bias.astype(np.float32), 0)
        pooled = np.hstack((peak.max(axis=1), peak.mean(axis=1)))
        return pooled @ self.output[:-1] + self.output[-1]

    def chances(self, x: np.ndarray) -> np.ndarray:
        return self.calibrated(self.scores(x))

    def calibrated(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -50, 50)))

    def packed(self) -> np.ndarray:
        return np.concatenate((self.filters.ravel(), self.bias, self.output))

    @staticmethod
    def unpacked(values: np.ndarray) -> SecretModel:
        filters, bias, output = np.split(values, np.cumsum([WIDTH * (2 * SYMBOLS + 1) * FILTERS, FILTERS]))
        return SecretModel(filters.reshape(WIDTH, 2 * SYMBOLS + 1, FILTERS), bias, output)


def _untrained(seed: int) -> SecretModel:
    rng = np.random.default_rng(seed)
    return SecretModel(rng.normal(0, 0.1, (WIDTH, 2 * SYMBOLS + 1, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS + 1))


def _train(m: SecretModel, x: np.ndarray, y: np.ndarray, share: float, epochs: int, seed: int) -> None:
    """Goes through the findings ``epochs`` times; ``share`` of all findings are secrets."""
    rng = np.random.default_rng(seed)
    weight = np.where(y, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    params = [m.filters, m.bias, m.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, n, one_hot = 0, WINDOW - WIDTH + 1, np.eye(2 * SYMBOLS + 1, dtype=np.float32)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // BATCH)):
            chars = one_hot[x[part]]
            seen = np.concatenate([chars[:, i : i + n] for i in range(WIDTH)], axis=2).reshape(len(part) * n, -1)
            peak = np.maximum((seen @ m.filters.reshape(-1, FILTERS).astype(np.float32) + m.bias.astype(np.float32)).reshape(-1, n, FILTERS), 0)
            top = peak.argmax(axis=1)
            pooled = np.hstack((peak.max(axis=1), peak.mean(axis=1)))
            error = (1 / (1 + np.exp(-np.clip(pooled @ m.output[:-1] + m.output[-1], -50, 50))) - y[part]) * weight[part] / len(part)
            back = (peak > 0) * (error[:, None] * m.output[FILTERS:-1] / n).astype(np.float32)[:, None, :]
            rows, columns = np.arange(len(part))[:, None], np.arange(FILTERS)
            back[rows, top, columns] += (error[:, None] * m.output[:FILTERS]) * (peak[rows, top, columns] > 0)
            back = back.reshape(-1, FILTERS)
            step += 1
            slopes = ((seen.T @ back).reshape(m.filters.shape), back.sum(axis=0), np.append(error @ pooled, error.sum()))
            for p, g, (first, second) in zip(params, slopes, moments, strict=True):
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                p -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)


def _calibrate(m: SecretModel, s: np.ndarray, truth: np.ndarray, n: np.ndarray, recall: float) -> None:
    """Sets the scale of the scores and the threshold from scores that ``n`` findings each have."""
    if not len(s):
        return
    share = n / n.sum()
    for _ in range(200):
        gap = (m.calibrated(s) - truth) * share
        m.slope, m.shift = max(0.01, m.slope - 0.1 * float((gap * s).sum())), m.shift - 0.1 * float(gap.sum())
    order = np.argsort(s[truth])
    if len(order):
        below = np.cumsum(n[truth][order])
        m.threshold = float(m.calibrated(s[truth][order][np.searchsorted(below, int((1 - recall) * below[-1]), side="right")]))


def fit(x: np.ndarray, y: np.ndarray, recall: float = RECALL, epochs: int = 6, seed: int = 7) -> SecretModel:
    """Trains on three quarters of findings held in memory; the others calibrate the scores and set the threshold."""
    m = _untrained(seed)
    if len(set(y.tolist())) < 2:
        m.threshold = 2.0
        return m
    order = np.random.default_rng(seed).permutation(len(y))
    kept, used = order[::4], np.delete(order, np.s_[::4])
    _train(m, x[used], y[used], float(y.mean()), epochs, seed)
    _calibrate(m, m.scores(x[kept]), y[kept], np.ones(len(kept)), recall)
    return m


def labelled_findings(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """What the rules find in the texts, labelled as secrets, and all other candidates.

    Each secret also comes without its surroundings, so that its own characters
    count, and with the tokens on both sides of it, which are none.
    """
    x, y = [], []
    for text in texts:
        found = by_rule(text)
        for _, a, b in found:
            a = b - len(re.search(r"[A-Za-z0-9+/_.=-]+$", text[a:b])[0])
            x += encoded(text, a, b) + encoded(" " * MARGIN + text[a:b], MARGIN, MARGIN + b - a)
        y += [True] * (len(x) - len(y))
        others = apart(candidates(text) + _beside(text, found), found)
        for _, a, b in dict.fromkeys(others):
            x += encoded(text, a, b)
        y += [False] * (len(x) - len(y))
    return np.array(x, np.uint8).reshape(-1, WINDOW), np.array(y, bool)


def _beside(text: str, found: list[Span]) -> list[Span]:
    """The nearest tokens within a window's length before and after each span."""
    near = []
    for _, a, b in found:
        first = max(0, a - WINDOW)
        near += [(LEARNED, first + m.start(), first + m.end()) for m in [*_TOKEN.finditer(text[first:a])][-1:]]
        near += [(LEARNED, b + m.start(), b + m.end()) for m in [_TOKEN.search(text[b : b + WINDOW])] if m]
    return near


def _findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 0, 4_000_000):
        data, bounds = flat_text(batch.column(0))
        bounds = bounds.tolist()
        x, y = labelled_findings([str(data[a:b], "utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)])
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in x], pa.binary()), pa.array(y)], names=["window", "secret"])


def _windows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WINDOW)


def _trainer(start: np.ndarray, share: float, seed: int):
    """Trains a network that begins with the numbers ``start`` on one part of the findings."""

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([("turn", "ascending"), ("secret", "ascending")])
        m = SecretModel.unpacked(start.copy())
        epochs = -(-LEAST_STEPS * BATCH // part.num_rows)
        _train(m, _windows(part.column("window")), part.column("secret").to_numpy(), share, epochs, seed)
        return pa.table({"place": np.arange(len(start), dtype=np.int32), "value": m.packed()})

    return run


def learn(docs: DataFrame, text_col: str = "text", recall: float = RECALL, rounds: int = ROUNDS, seed: int = 7) -> SecretModel:
    """Learns from the findings in all texts; equal ones count once.

    In each round every task trains the network on its own part of the findings,
    and the means of what the tasks learned begin the next round. How the table
    is split does not matter. Only the network's numbers and counts of scores
    reach the driver.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "findings")
    docs.select(text_col).mapInArrow(_findings, "window binary, secret boolean").distinct().write.parquet(folder)
    findings = spark.read.parquet(folder).withColumn("turn", F.xxhash64("window"))
    n, secret = findings.agg(F.count("*"), F.count_if("secret")).first()
    m = _untrained(seed)
    if secret in (0, n):
        m.threshold = 2.0
        return m
    used = findings.where("pmod(turn, 4) != 0").withColumn("part", F.expr(f"pmod(shiftright(turn, 2), {n // PART_FINDINGS + 1})"))
    for turn in range(rounds):
        learned = used.groupBy("part").applyInArrow(_trainer(m.packed(), secret / n, seed + turn), "place int, value double")
        means = learned.groupBy("place").agg(F.avg("value").alias("value")).toArrow()
        if means.num_rows:
            m = SecretModel.unpacked(means.sort_by("place").column("value").to_numpy().copy())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                steps = np.floor(np.clip(m.scores(_windows(some.column(0))), -50, 50) / SCORE_STEP).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(steps), some.column(1)], names=["step", "secret"])

    kept = findings.where("pmod(turn, 4) = 0").select("window", "secret").mapInArrow(scored, "step int, secret boolean")
    counts = kept.groupBy("step", "secret").agg(F.count("*").alias("n")).orderBy("step", "secret").toArrow()
    step, truth, many = (counts.column(name).to_numpy() for name in ("step", "secret", "n"))
    _calibrate(m, step * SCORE_STEP, truth.astype(bool), many, recall)
    return m


def _find(texts: list[str], model: SecretModel) -> list[tuple[list[Span], list[Span]]]:
    rules = [by_rule(t) for t in texts]
    others = [apart(candidates(t), r) for t, r in zip(texts, rules, strict=True)]
    parts = [encoded(t, a, b) for t, o in zip(texts, others, strict=True) for _, a, b in o]
    windows = [w for p in parts for w in p]
    secret = []
    if windows:
        chances = np.concatenate([model.chances(np.array(windows[i : i + 512])) for i in range(0, len(windows), 512)])
        # A candidate is as likely a secret as its likeliest window.
        secret = np.maximum.reduceat(chances, np.cumsum([0, *map(len, parts[:-1])])) >= model.threshold
    verdict = iter(secret)
    return [(r, [s for s in o if next(verdict)]) for r, o in zip(rules, others, strict=True)]


def find_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, spans``, each with its kind, place and whether a rule found it.

    A null text is an empty one and has no spans. Repeated documents each give
    a row; an empty table gives none; other columns are ignored.
    """
    return find_spans(docs, docs.sparkSession.sparkContext.broadcast(model), _find, (*KINDS, LEARNED), id_col, text_col)
