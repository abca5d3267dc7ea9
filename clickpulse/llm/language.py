"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton is built over a sample of labelled text.
A document is then parsed against each automaton: from where it stands, take
the longest stretch that occurs in the sample, count one phrase, go on behind
it. Text of the same language falls into few long phrases. Phrases are
normalised to bits per byte, so samples of different length compare, and
the language with the fewest wins. Texts are parsed as UTF-8 bytes, so that any
number of letters and scripts fits into small tables of moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import flat_text, small_batches

UNKNOWN = "und"
# What is learned from each language: at most so many rows and characters.
SAMPLE_ROWS = 200
SAMPLE_CHARS = 40_000
# What a sample takes of one row at most, so that one document can't fill it.
SAMPLE_ROW_CHARS = 4_000
# Documents are parsed in stretches of this many bytes.
STRETCH = 512
NOT_SAMPLED, SPACE = 0, 0x20


@dataclass
class Parser:
    """One language: its automaton as a table of moves, and the bits that a phrase costs.

    ``symbols_of`` numbers the bytes that its sample holds; others are ``NOT_SAMPLED``.
    ``moves[state * symbols + symbol]`` is twice the offset of the next state,
    plus one where the phrase ended and the symbol begins a new one.
    """

    language: str
    symbols_of: np.ndarray
    moves: np.ndarray
    phrase_bits: float


@dataclass
class LanguageModel:
    folded: np.ndarray
    parsers: list[Parser]


def _folded_points() -> np.ndarray:
    """For every code point its letter in lower case; anything else is a space."""
    folded = np.full(0x110000, SPACE, np.uint32)
    for point, char in enumerate(map(chr, range(0x110000))):
        if char.isalpha():
            folded[point] = ord(char.lower()[0])
    return folded


def suffix_automaton(text: list[int], symbols: int) -> np.ndarray:
    """Transition table of the smallest automaton that accepts every substring; -1 is no move."""
    moves, link, length, last = [[-1] * symbols], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append([-1] * symbols)
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and moves[p][c] < 0:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(list(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p][c] == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return np.array(moves, np.int32)


def learn(samples: dict[str, list[str]]) -> LanguageModel:
    """Builds an automaton from the sample texts of each language."""
    folded = _folded_points()
    parsers = []
    for language, texts in sorted(samples.items()):
        sample = np.array([b for t in texts for b in (*_letters(t, folded).tolist(), SPACE)], np.uint8)
        held = np.unique(sample)
        symbols_of = np.full(256, NOT_SAMPLED, np.uint8)
        symbols_of[held] = np.arange(1, len(held) + 1)
        symbols = len(held) + 1
        table = suffix_automaton(symbols_of[sample].tolist(), symbols)
        ended = table < 0
        start = np.maximum(table[0], 0)
        after = np.where(ended, start[None, :], table).astype(np.int64) * symbols
        parsers.append(Parser(language, symbols_of, (2 * after + ended).astype(np.int32).ravel(), float(np.log2(len(sample) + 2))))
    return LanguageModel(folded, parsers)


def _letters(text: str, folded: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of the text in lower case, with one space between words."""
    points = _squeezed(folded[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)])
    return np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)


def _squeezed(points: np.ndarray) -> np.ndarray:
    """One space for each run of characters that aren't letters."""
    space = points == SPACE
    return points[~(space & np.concatenate(([True], space[:-1])))] if len(points) else points


def phrase_bits(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Bits per byte of each text (row) under each language (column)."""
    parts = [_letters(t, model.folded) for t in texts]
    sizes = np.array([len(p) for p in parts], np.int64)
    lanes = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(texts)), lanes)
    grid = np.zeros((int(lanes.sum()), STRETCH), np.uint8)
    first = np.cumsum(lanes) - lanes
    for part, row in zip(parts, first.tolist(), strict=True):
        grid.reshape(-1)[row * STRETCH : row * STRETCH + len(part)] = part
    length = np.full(len(owner), STRETCH, np.int64)
    ends = (first + lanes - 1)[lanes > 0]
    length[ends] = (sizes - (lanes - 1) * STRETCH)[lanes > 0]
    # Longest stretches first: those still going are then always the first rows.
    order = np.argsort(-length, kind="stable")
    columns = np.ascontiguousarray(grid[order].T)
    going = len(order) - np.searchsorted(np.sort(length), np.arange(STRETCH), side="right")
    bits = np.zeros((len(texts), len(model.parsers)))
    for k, parser in enumerate(model.parsers):
        symbols = parser.symbols_of[columns]
        state = np.zeros(len(order), np.int32)
        phrases = np.ones(len(order), np.int32)
        for step, n in enumerate(going.tolist()):
            if not n:
                break
            move = parser.moves[state[:n] + symbols[step, :n]]
            phrases[:n] += move & 1
            state[:n] = move >> 1
        total = np.bincount(owner[order], phrases, minlength=len(texts))
        bits[:, k] = total * parser.phrase_bits / np.maximum(sizes, 1)
    return bits


def _predict(model: LanguageModel):
    names = [p.language for p in model.parsers]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 4_000_000):
            data, bounds = flat_text(batch.column(1))
            bounds = bounds.tolist()
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)]
            bits = phrase_bits(texts, model)
            known = np.array([any(map(str.isalpha, t)) for t in texts], bool) & bool(names)
            language, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if names:
                best = np.argmin(bits, axis=1)
                language[known] = np.array(names, object)[best[known]]
                ranked = np.sort(bits, axis=1)
                margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(names) > 1 else np.ones(len(texts))
                score[known] = margin[known]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(language, pa.string()), pa.array(score)], names=["id", "language", "score"]
            )

    return run


def labelled_sample(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    rows: int = SAMPLE_ROWS,
    chars: int = SAMPLE_CHARS,
    row_chars: int = SAMPLE_ROW_CHARS,
) -> dict[str, list[str]]:
    """Up to ``rows`` texts and about ``chars`` characters for each label.

    Of a text longer than ``row_chars`` characters its beginning is taken.
    Rows are taken in the order of a hash of their id, so the same table gives
    the same sample however it is split.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "text")
    picked = (
        docs.select(F.col(id_col).alias("id"), F.substring(text_col, 1, row_chars).alias("text"), F.col(lang_col).alias("lang"))
        .where(F.col("lang").isNotNull() & (F.length("text") > 0))
        .withColumn("turn", F.row_number().over(drawn))
        .where(F.col("turn") <= rows)
        .orderBy("lang", "turn")
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in picked:
        texts = samples.setdefault(row["lang"], [])
        if sum(map(len, texts)) < chars:
            texts.append(row["text"])
    return samples


def identify_language(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id, lang_pred, score``, from the whole text alone.

    ``score`` runs from 0 to 1: by what share the best language beats the next
    (1 where only one was learned). A null text, an empty one and one without
    letters are "und" with score 0; so is every text when nothing was learned.
    Equal scores go to the language first in the alphabet. Repeated documents
    each give a row; an empty table gives none; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(lambda batches: _predict(shared.value)(batches), f"id {id_type}, language string, score double")
        .select(F.col("id").alias(id_col), F.col("language").alias("lang_pred"), "score")
    )
