r"""Phrases whose words occur together far more often than apart.

The text of a language is a weighted graph. Three words in a row are a node, a
fourth word makes an edge to the next node, and an edge weighs as much as its
four words occur. Only edges are counted. A shorter phrase occurs as often as
the edges that leave it weigh together, and once more wherever it ends a
stretch of text, from which no edge leaves.

Most of a large text can't be part of any frequent phrase. Pairs of words are
counted by hash first, and text is cut between words that are too rarely
neighbours. What is left between cuts are paths of the graph without
branches worth keeping apart: equal ones are put together and weighed before
they are taken apart into edges. The cuts lose nothing, since a phrase is at
most as frequent as each of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import flat_text, small_batches
from clickpulse.llm.shingles import Powers, mixed
from clickpulse.session import new_run_dir

LONGEST = 4
LEAST_COUNT = 30
# A phrase goes when this share of its occurrences lies within one longer phrase.
COVERED_PERCENT = 80
MOST_PHRASES = 2000
NO_LANGUAGE = "und"

PIECE_ENDS = ".,;:!?\n\x0b\f\r"
BLANKS = " \t"

BATCH_BYTES = 1_000_000
# The filter of frequent pairs takes 16 bits a pair, up to 32 MB. Beyond that it
# lets more rare pairs through, which costs time but changes no count.
BITS_PER_PAIR = 16
MOST_BITS = 1 << 28
BITMAP_BITS = 1 << 15

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[0x41:0x5B] += 32
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS.encode()))
_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_POWERS = Powers()


class _Words:
    """The words of a batch of texts: where they lie, and which follow each other within a piece."""

    def __init__(self, batch: pa.RecordBatch):
        data, bounds = flat_text(batch.column(1))
        # A piece end before every text keeps texts apart.
        starts = bounds[:-1] - bounds[0]
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        self.data = np.insert(_LOWER_BYTES[raw], starts, 0x0A)
        gap = _ENDS[self.data] | _BLANK[self.data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
        self.begin, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(starts + np.arange(len(starts)), self.begin, side="right") - 1
        piece = np.cumsum(_ENDS[self.data])[self.begin]
        self.joined = piece[1:] == piece[:-1]

    def pairs(self, languages: pa.Array) -> np.ndarray:
        """A hash of every word, the next one and the language."""
        up, down = _POWERS.until(len(self.data) + 1)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)])))
        words = mixed((total[self.end] - total[self.begin]) * down[self.begin])
        names = languages.dictionary_encode()
        seeds = np.array([int.from_bytes(name.encode()[:64], "little") % ((1 << 61) - 1) for name in names.dictionary.to_pylist()], np.uint64)
        language = mixed(seeds)[names.indices.to_numpy()][self.text]
        return mixed(words[:-1] * np.uint64(3) + words[1:] + language[:-1])


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1, BATCH_BYTES):
        words = _Words(batch)
        pair, count = np.unique(words.pairs(batch.column(0))[words.joined], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(count.astype(np.int64))], names=["pair", "n"])


def _paths(bitmap: np.ndarray):
    """The stretches of at least two words that are all frequent neighbours."""
    bits = np.uint64(8 * len(bitmap))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, BATCH_BYTES):
            words = _Words(batch)
            at = (words.pairs(batch.column(0)) % bits).astype(np.int64)
            going_on = np.concatenate(([False], words.joined & (bitmap[at >> 3] >> (at & 7) & 1).astype(bool), [False]))
            first = np.flatnonzero(~going_on[:-1] & going_on[1:])
            last = np.flatnonzero(going_on[:-1] & ~going_on[1:])
            # Keep the bytes of the stretches, with one space between words.
            inside = np.zeros(len(words.data) + 1, np.int8)
            inside[words.begin[first]] += 1
            inside[words.end[last]] -= 1
            blank = _BLANK[words.data]
            keep = (np.cumsum(inside[:-1]) > 0) & ~(blank & np.concatenate(([False], blank[:-1])))
            kept = np.where(blank, np.uint8(0x20), words.data)[keep]
            length = np.concatenate(([0], np.cumsum(keep)))
            offsets = np.append(length[words.begin[first]], len(kept)).astype(np.int32)
            paths = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(kept))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(words.text[first])), paths], names=["lang", "path"])

    return run


def _frequent_pairs(texts: DataFrame, least: int, folder: str) -> np.ndarray:
    """A bitmap with the hashes of all pairs of neighbours that occur ``least`` times."""
    counts = texts.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts.where(F.col("n") >= least).select("pair").write.parquet(folder)
    pairs = texts.sparkSession.read.parquet(folder)
    wanted = max(BITMAP_BITS, BITS_PER_PAIR * pairs.count())
    size = min(MOST_BITS, 1 << (wanted - 1).bit_length())
    # Hashes are unsigned; the size is a power of two.
    bit = F.col("pair").bitwiseAND(F.lit(size - 1)) + 1
    parts = pairs.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros((size // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for part, bits in parts.collect():
        bitmap[part - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _first(phrase: str, words: Column | int) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), F.lit(words) if isinstance(words, int) else words)


def _runs_of(words: Column, count: Column, size: int) -> Column:
    """The first ``count`` runs of ``size`` words, shorter where the words end."""
    return F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(words, i, F.lit(size)), " "))


def weighted_edges(paths: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, words, n``: every run of ``longest`` words in weighted paths, cut short at their ends.

    ``paths`` has ``lang, path, n``; every word but a path's last begins a run.
    """
    words = paths.select("lang", "n", F.split("path", " ").alias("all"))
    runs = words.select("lang", "n", F.explode(_runs_of(F.col("all"), F.size("all") - 1, longest)).alias("phrase"))
    counted = runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("words"), "n")


def phrase_counts(edges: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, words, n`` for all phrases of 2 to ``longest`` words, from `weighted_edges`."""
    found = [edges.where(F.col("words") == longest)]
    for size in range(longest - 1, 1, -1):
        # What flows on to longer phrases, and what ends here.
        flow = found[-1].unionByName(edges.where(F.col("words") == size))
        shorter = flow.groupBy("lang", _first("phrase", size).alias("phrase")).agg(F.sum("n").alias("n"))
        found.append(shorter.select("lang", "phrase", F.lit(size).alias("words"), "n"))
    return reduce(DataFrame.unionByName, found)


def _word_counts(texts: DataFrame) -> DataFrame:
    ends = PIECE_ENDS + BLANKS
    plain = F.translate("text", _UPPER + ends, _UPPER.lower() + " " * len(ends))
    words = texts.select("lang", F.explode(F.split(plain, " ")).alias("phrase")).where("phrase != ''")
    return words.groupBy("lang", "phrase").agg(F.count("*").alias("n"))


def _scored(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every phrase with its lowest-scoring cut: ``lang, phrase, a, l, r, score``."""
    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    parts = cuts.select("*", _first("phrase", F.col("k")).alias("left"), _first("phrase", F.col("k") - F.col("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        parts = parts.join(sizes.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = "CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)"
    least = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut")
    return parts.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame, percent: int, longest: int) -> DataFrame:
    """The phrases of which one longer phrase holds at least ``percent`` of the occurrences."""
    def parts(size: int) -> Column:
        found = _runs_of(F.split("phrase", " "), F.col("words") - size + 1, size)
        return F.when(F.col("words") > size, found).otherwise(F.array())

    inner = [parts(size) for size in range(2, longest)]
    within = phrases.where("words > 2").select("lang", F.explode(F.concat(*inner)).alias("phrase"), F.col("n").alias("longer"))
    most = within.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    share = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {percent} * CAST(n AS DECIMAL(20, 0))")
    return phrases.join(most, ["lang", "phrase"]).where(share).select("lang", "phrase")


def collocations(
    docs: DataFrame,
    least: int = LEAST_COUNT,
    covered: int = COVERED_PERCENT,
    most: int = MOST_PHRASES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The strongest phrases of 2 to 4 words of every language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` is how often the
    phrase occurs, ``l`` and ``r`` how often its two parts do where it is cut at
    its weakest place, ``score`` two million times ``a / (l + r)``, rounded
    down, and ``n`` the words of the language. Phrases occur ``least`` times or
    more. One that lies in a longer phrase ``covered`` percent of the time is
    left out. Ties go to the more frequent phrase, then by its bytes.

    Upper-case ASCII letters count as lower-case. Phrases don't go beyond
    punctuation or line ends. Null texts are empty, a null language is ``und``,
    repeated rows count each time, an empty table gives no rows, and other
    columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    _word_counts(texts).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    bitmap = _frequent_pairs(texts, least, f"{folder}/pairs")
    paths = texts.mapInArrow(_paths(bitmap), "lang string, path string").groupBy("lang", "path").agg(F.count("*").alias("n"))
    weighted_edges(paths).write.parquet(f"{folder}/edges")
    phrase_counts(spark.read.parquet(f"{folder}/edges")).where(F.col("n") >= least).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    sizes = phrases.select("lang", "phrase", "n").unionByName(words.where(F.col("n") >= least))
    kept = _scored(phrases, sizes).join(_covered(phrases, covered, LONGEST), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
