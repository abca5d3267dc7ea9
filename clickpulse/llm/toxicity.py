"""Severity of abuse by cumulative-link ordinal regression.

One weight per word is shared by all thresholds: the chance that a document is
at least of grade ``k`` is ``sigmoid(w . x - threshold_k)``. Features are the
words a document holds, but only words that tell grades apart, so long clean
documents don't add up to a high grade.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import LOWER_WORDS, flat_text, small_batches

# Labelled documents learned from, for each label.
SAMPLE_ROWS = 2_000
# Longest document that the sample takes.
SAMPLE_ROW_CHARS = 20_000
# A word is a feature when so many documents of the sample hold it.
LEAST_DOCUMENTS = 8
GRADES = 4
STEPS = 400
SPARSITY = 0.0002
TELLING = 4


@dataclass
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: list[float]

    def at_least(self, score: float) -> list[float]:
        """The chance of each grade from 1 on, or a higher one."""
        return [1 / (1 + math.exp(min(50.0, t - score))) for t in self.thresholds]


def word_set(text: bytes) -> set[bytes]:
    return set(text.translate(LOWER_WORDS).split())


def graded(texts: list[set[bytes]], toxic: list[bool], grades: int = GRADES) -> np.ndarray:
    """Severity grades from yes-or-no labels: 0 is clean; toxic documents rank by how many abusive words they hold.

    Abusive words are those at least ten times as common in toxic documents.
    """
    inside = Counter(w for t, bad in zip(texts, toxic, strict=True) if bad for w in t)
    outside = Counter(w for t, bad in zip(texts, toxic, strict=True) if not bad for w in t)
    bad, good = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    abusive = {w for w, n in inside.items() if n >= LEAST_DOCUMENTS and n / bad >= 10 * (outside[w] + 0.5) / good}
    held = np.array([len(t & abusive) for t in texts])
    toxic, out = np.array(toxic, bool), np.zeros(len(texts), np.int64)
    if toxic.any():
        cuts = np.unique(np.quantile(held[toxic], np.arange(1, grades - 1) / (grades - 1)))
        out[toxic] = 1 + np.searchsorted(cuts, held[toxic], side="left")
    return out


def _descend(texts: list[set[bytes]], grade: np.ndarray, share: np.ndarray, words: list[bytes], steps: int, sparsity: float) -> SeverityModel:
    """Accelerated proximal gradient on the cumulative-link likelihood with an absolute-value penalty."""
    number = {w: i for i, w in enumerate(words)}
    cells = [sorted(number[w] for w in t if w in number) for t in texts]
    column = np.array([c for row in cells for c in row], np.int64)
    row = np.repeat(np.arange(len(texts)), [len(c) for c in cells])
    top = int(grade.max(initial=0))
    if not top or not len(texts):
        return SeverityModel({}, [50.0])
    weights, thresholds = np.zeros(len(words)), np.linspace(0, 1, top)
    ahead, ahead_t, pace, n = weights, thresholds, 1.0, len(texts)
    # Step sizes from a bound on the curvature along each weight: rare words move further.
    held = share * (1 + np.bincount(row, minlength=n)) / 2
    size, size_t = 1 / np.bincount(column, held[row], len(words)), 1 / held.sum()
    spread = 0.5 * np.arange(top)
    for _ in range(steps):
        score = np.bincount(row, ahead[column], n)
        chance = 1 / (1 + np.exp(np.clip(ahead_t - score[:, None], -50, 50)))
        # Grade probabilities are differences of neighbouring chances.
        upper = np.hstack((np.ones((n, 1)), chance))
        lower = np.hstack((chance, np.zeros((n, 1))))
        slope_u, slope_l = upper * (1 - upper), lower * (1 - lower)
        at = np.arange(n), grade
        likely = np.maximum(upper[at] - lower[at], 1e-9)
        pull = -share * (slope_u[at] - slope_l[at]) / likely
        step_w = np.bincount(column, pull[row], len(words))
        each = share / likely
        step_t = np.array([(each * ((grade == k) * slope_u[:, k] - (grade == k - 1) * slope_l[:, k - 1])).sum() for k in range(1, top + 1)])
        moved = ahead - np.clip(size * step_w, -0.3, 0.3)
        new = np.sign(moved) * np.maximum(np.abs(moved) - size * sparsity, 0)
        # Neighbouring thresholds keep apart: where they meet, the likelihood is infinitely steep.
        new_t = np.maximum.accumulate(ahead_t - np.clip(size_t * step_t, -0.3, 0.3) - spread) + spread
        next_pace = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        ahead_t = np.maximum.accumulate(new_t + (pace - 1) / next_pace * (new_t - thresholds) - spread) + spread
        weights, thresholds, pace = new, new_t, next_pace
    return SeverityModel({w: float(x) for w, x in zip(words, weights, strict=True) if x}, thresholds.tolist())


def fit(texts: list[set[bytes]], grade: np.ndarray, share: np.ndarray, steps: int = STEPS, sparsity: float = SPARSITY) -> SeverityModel:
    """Learns one weight for each telling word, and the thresholds between grades.

    ``share`` weighs the texts and adds up to 1. A word tells something when it
    is `TELLING` times as common in texts above grade 0 as in the others, or
    the other way round; words common to both only add noise to long texts.
    """
    above = Counter(w for t, g in zip(texts, grade, strict=True) if g for w in t)
    below = Counter(w for t, g in zip(texts, grade, strict=True) if not g for w in t)
    n_above, n_below = int((grade > 0).sum()) + 1, int((grade == 0).sum()) + 1

    def telling(word: bytes) -> bool:
        ratio = (above[word] + 1) / n_above * n_below / (below[word] + 1)
        return above[word] + below[word] >= LEAST_DOCUMENTS and not 1 / TELLING < ratio < TELLING

    return _descend(texts, grade, share, sorted(filter(telling, {*above, *below})), steps, sparsity)


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SeverityModel:
    """Learns from up to ``rows`` documents of each label, taken in the order of a hash of their id.

    Labels other than 0 and 1, and labels of documents without text, count for nothing.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    total = dict(known.groupBy("label").count().collect())
    drawn = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(rows) for value in (0, 1)
    ]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= SAMPLE_ROW_CHARS)
    sample = texts.join(F.broadcast(drawn[0].unionAll(drawn[1])), "id").orderBy("id", "text").collect()
    words = [word_set(r["text"].encode()) for r in sample]
    # Each label weighs as much as it has documents, however many were drawn.
    drawn_of = Counter(r["label"] for r in sample)
    share = np.array([total[r["label"]] / drawn_of[r["label"]] for r in sample])
    return fit(words, graded(words, [r["label"] == 1 for r in sample]), share / max(1, share.sum()))


def severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, severity, grade, toxic``, from the whole text.

    ``severity`` is the expected grade, ``grade`` the likeliest one, and
    ``toxic`` says that some grade above 0 is likelier than not. A null text is
    an empty one and has the grade of a text without any known word. Repeated
    documents each give a row; an empty table gives none; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, frozenset(shared.value.weights)
        for batch in small_batches(batches, 1, 4_000_000):
            data, bounds = flat_text(batch.column(1))
            text = bytes(data[bounds[0] : bounds[-1]]).translate(LOWER_WORDS)
            bounds, out = (bounds - bounds[0]).tolist(), []
            for a, b in zip(bounds, bounds[1:], strict=False):
                held = sorted(known.intersection(text[a:b].split()))
                chance = model.at_least(sum(map(model.weights.__getitem__, held)))
                each = np.diff([1.0, *chance, 0.0])
                out.append((sum(chance), int(np.argmin(each)), chance[0] > 0.5))
            expected, grade, toxic = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(expected, pa.float64()), pa.array(grade, pa.int32()), pa.array(toxic, pa.bool_())],
                names=["id", "severity", "grade", "toxic"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {id_type}, severity double, grade int, toxic boolean").withColumnRenamed("id", id_col)
