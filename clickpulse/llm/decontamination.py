"""Benchmark phrases found in documents through FM-indexes.

Each task gathers its documents into shards, builds an FM-index over the words
of a shard and searches it backwards for the phrases of the benchmark, with
ranks from a wavelet matrix and positions from sampled suffixes. Words that no
phrase contains are breaks that no match can cross, so only stretches of
phrase words are indexed; what is left out could not have matched.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import LOWER_WORDS, flat_text, small_batches
from clickpulse.session import new_run_dir

PHRASE_WORDS = 10
# Words of documents that one index covers at most, but for a longer document.
SHARD_WORDS = 2_000_000
# Bytes of benchmark text that one pass over the documents searches for.
PASS_BYTES = 8_000_000
SAMPLE_EVERY = 8
TERMINATOR, BREAK, FIRST_SYMBOL = 0, 1, 2

FOUND = "id {id}, n_words long, items array<string>, spans array<struct<start:long,end:long>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode().translate(LOWER_WORDS).split()


@dataclass
class Phrases:
    """The distinct phrases of a benchmark, by length, and the items that hold them."""

    symbols: dict[bytes, int] = field(default_factory=dict)
    by_length: dict[int, np.ndarray] = field(default_factory=dict)
    items_of: dict[int, list[list[str]]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[object, str | None]], size: int) -> Phrases:
        out = cls()
        found: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = [out.symbols.setdefault(w, len(out.symbols) + FIRST_SYMBOL) for w in words]
            n = min(size, len(ids))
            for i in range(len(ids) - n + 1):
                found.setdefault(n, {}).setdefault(tuple(ids[i : i + n]), set()).add(str(item))
        for n, phrases in found.items():
            out.by_length[n] = np.array(list(phrases), dtype=np.int64)
            out.items_of[n] = [sorted(x) for x in phrases.values()]
        return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in sorted order, by prefix doubling."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate(([0], np.cumsum(sorted_key[1:] != sorted_key[:-1])))
        rank = new
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Backward search over a symbol sequence that ends in the one `TERMINATOR`."""

    def __init__(self, text: np.ndarray, sample_every: int = SAMPLE_EVERY):
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.last = last
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels: list[tuple[int, np.ndarray, int]] = []
        column = last
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> bit) & 1
            count = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            zeros = self.size - int(count[-1])
            self.levels.append((bit, count, zeros))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        self.origin = self._descend(np.arange(len(self.before)), np.zeros(len(self.before), np.int64))
        self.sampled = order % sample_every == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, count, zeros in self.levels:
            ones = count[at]
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of the suffix that puts ``symbol`` before the suffix of row ``at``."""
        return self.before[symbol] + self._descend(symbol, at) - self.origin[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the equally long phrases: phrase number and text position."""
        which = np.flatnonzero((phrases < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low, high = self.step(symbol, low), self.step(symbol, high)
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
        count = high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(which, count), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to the nearest sampled position."""
        at, found = rows.copy(), np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            hit = self.sampled[at]
            found[open_[hit]] = self.samples[self.sample_rank[at[hit]]] + steps
            open_, at = open_[~hit], at[~hit]
            at = self.step(self.last[at], at)
            steps += 1
        return found


class _Shard:
    """Documents gathered for one index."""

    def __init__(self):
        self.ids: list = []
        self.words: list[np.ndarray] = []
        self.total = 0

    def add(self, doc, words: np.ndarray) -> None:
        self.ids.append(doc)
        self.words.append(words)
        self.total += len(words)

    def matches(self, phrases: Phrases) -> tuple[np.ndarray, dict[int, set[str]], np.ndarray]:
        """Which words are hit, the items found by document number, and where documents start."""
        sizes = np.array([len(w) for w in self.words], np.int64)
        # One break follows every document.
        text = np.full(int(sizes.sum()) + len(sizes), BREAK, np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        inside = np.ones(len(text), bool)
        inside[starts + sizes] = False
        text[inside] = np.concatenate(self.words) if self.words else []
        hit = np.zeros(len(text) + 1, np.int32)
        items: dict[int, set[str]] = {}
        if phrases.by_length:
            kept = _long_stretches(text != BREAK, min(phrases.by_length))
            if len(kept):
                index = FMIndex(np.append(text[kept], TERMINATOR))
                for length, patterns in phrases.by_length.items():
                    which, at = index.search(patterns)
                    at = kept[at]
                    np.add.at(hit, at, 1)
                    np.add.at(hit, at + length, -1)
                    doc = np.searchsorted(starts, at, side="right") - 1
                    for pair in np.unique(doc * len(patterns) + which).tolist():
                        d, p = divmod(pair, len(patterns))
                        items.setdefault(d, set()).update(phrases.items_of[length][p])
        return np.cumsum(hit[:-1]) > 0, items, starts

    def result(self, phrases: Phrases, id_type: pa.DataType) -> pa.RecordBatch:
        hit, items, starts = self.matches(phrases)
        edge = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
        begin, end = edge[::2], edge[1::2]
        doc = np.searchsorted(starts, begin, side="right") - 1
        spans: list[list[dict]] = [[] for _ in self.ids]
        for d, b, e in zip(doc.tolist(), begin.tolist(), end.tolist(), strict=True):
            first = int(starts[d])
            spans[d].append({"start": b - first, "end": e - first})
        return pa.RecordBatch.from_arrays(
            [
                pa.array(self.ids, id_type),
                pa.array([len(w) for w in self.words], pa.int64()),
                pa.array([sorted(items.get(i, ())) for i in range(len(self.ids))], pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ],
            names=["id", "n_words", "items", "spans"],
        )


def _long_stretches(inside: np.ndarray, least: int) -> np.ndarray:
    """Positions of runs of at least ``least`` true values, each with the break after it."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8), [0]))))
    begin, end = edge[::2], edge[1::2]
    long = end - begin >= least
    size = end[long] - begin[long] + 1
    return np.repeat(begin[long] - np.cumsum(size) + size, size) + np.arange(size.sum())


def _search(phrases: Phrases, shard_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, get, id_type = _Shard(), phrases.symbols.get, None
        for batch in small_batches(batches, 1, 4 * shard_words):
            id_type = batch.column(0).type
            data, bounds = flat_text(batch.column(1))
            text = bytes(data[bounds[0] : bounds[-1]]).translate(LOWER_WORDS)
            bounds = (bounds - bounds[0]).tolist()
            for doc, start, end in zip(batch.column(0).to_pylist(), bounds, bounds[1:], strict=False):
                words = text[start:end].split()
                shard.add(doc, np.fromiter(map(get, words, itertools.repeat(BREAK)), np.int32, len(words)))
                if shard.total >= shard_words:
                    yield shard.result(phrases, id_type)
                    shard = _Shard()
        if shard.ids:
            yield shard.result(phrases, id_type)

    return run


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    phrase_words: int = PHRASE_WORDS,
    shard_words: int = SHARD_WORDS,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """One row per document: ``id, n_words, items, spans``.

    A phrase is ``phrase_words`` words of a benchmark item in a row, or all of
    a shorter item. ``items`` are the ids, as text, of items with a phrase in
    the document; ``spans`` are the merged stretches of words to remove,
    counted from 0, end exclusive.

    Null texts have no words; an item without words matches nothing; an item
    id held by several rows is one item, and a null one is called "None".
    Repeated documents each give a row. An empty benchmark leaves every
    document clean. Other columns are ignored.

    The benchmark is searched for in parts of at most ``pass_bytes`` of text,
    which is what a task holds of it, one pass over the documents each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + volume // pass_bytes
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if passes > 1:
        # Ids may repeat or be null: a stored number tells which findings belong to one row.
        folder = new_run_dir(spark, "benchmark")
        texts.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text").write.parquet(folder)
        texts = spark.read.parquet(folder)
    schema = FOUND.format(id=texts.schema["id"].dataType.simpleString())
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k) if passes > 1 else items
        phrases = spark.sparkContext.broadcast(Phrases.of([tuple(r) for r in part.collect()], phrase_words))

        def search(batches, phrases=phrases):
            return _search(phrases.value, shard_words)(batches)

        one = texts.mapInArrow(search, schema)
        found = one if found is None else found.unionAll(one)
    if passes > 1:
        found = _merged(found).withColumn("id", F.col("id.id"))
    return found.withColumnRenamed("id", id_col)


def _merged(found: DataFrame) -> DataFrame:
    """Brings together what several passes found in each row."""
    joined = """aggregate(
        array_sort(flatten(collect_list(spans))),
        cast(array() as array<struct<start:long,end:long>>),
        (a, s) -> if(size(a) > 0 and element_at(a, -1).end >= s.start,
            concat(slice(a, 1, size(a) - 1), array(named_struct('start', element_at(a, -1).start,
                'end', greatest(element_at(a, -1).end, s.end)))),
            concat(a, array(s))))"""
    return found.groupBy("id").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.expr(joined).alias("spans"),
    )
