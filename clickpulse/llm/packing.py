"""Best-fit packing of tokenized documents into sequences of fixed length.

Sequences are filled in bulk-synchronous rounds. Documents are sorted by
length and gaps by size; a sweep gives every document, smallest first, the
smallest gap that still holds it, and where several want the same gap their
rank decides who moves on to the next larger one. Then the gaps shrink and the
next round begins. Large documents are placed before small ones, by halving
size classes, so that small ones fill what is left.

Lengths are whole numbers up to the sequence length, so documents and gaps
travel through a sweep as runs of equal size: a few thousand runs, however
many documents there are. Ranking the documents within their length and
looking up each one's place are Spark jobs over all of them.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import flat_text, small_batches
from clickpulse.session import new_run_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Words whose tokens a worker remembers before it starts over.
REMEMBERED_WORDS = 200_000
PIECES = "id {id}, piece int, start long, length long, ids_crc32 long"


class WordTokenizer(dict):
    """Token ids of words as little-endian bytes, worked out when a word is first looked up.

    For tokenizers that lower-case, split letters from punctuation and never
    join characters across a space. Words of Latin letters go straight to the
    tokenizer's merges, once for all their spellings in upper and lower case and
    the punctuation behind them; all others pass through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize
        bytewise = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): bytewise.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = _LATIN_WORD(text.lower())
        if not plain:
            ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif plain[2]:
            ids = self[plain[1].encode()] + self._merged(plain[2])
        elif (stem := plain[1].encode()) != word:
            ids = self[stem]
        else:
            ids = self._merged(plain[1] if word.isascii() else plain[1].translate(self.letters))
        self[word] = ids
        return ids

    def _merged(self, letters: str) -> bytes:
        return _packed([t.id for t in self.merges(letters)])

    def ids(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.translate(_BLANKS).split(b" ")))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker, which later tasks find with the words it knows."""
    return WordTokenizer(path)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


_LATIN_WORD = re.compile("([a-zß-öø-ÿ]+)([!#-&*-.:;=?@^|~]*)").fullmatch
_BLANKS = bytes(0x20 if c in b" \t\n\r" else c for c in range(256))


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(path), _packed([END_OF_DOCUMENT])
        for batch in small_batches(batches, 1, 4_000_000):
            data, bounds = flat_text(batch.column(1))
            bounds, rows = bounds.tolist(), []
            for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                ids = tokenizer.ids(bytes(data[a:b])) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((i, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            doc, piece, start, length, crc = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def document_pieces(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """The token pieces of every document: ``id, piece, start, length, ids_crc32``.

    A document is its token ids and the end mark 1; a null text is an empty
    one. Only documents longer than ``capacity`` are cut, into full pieces and
    a rest.
    """
    schema = PIECES.format(id=docs.schema[id_col].dataType.simpleString())
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_cut(tokenizer_file, capacity), schema).withColumnRenamed("id", id_col)


def sweep(lengths: np.ndarray, counts: np.ndarray, gaps: np.ndarray, free: np.ndarray) -> list[tuple[int, int, int]]:
    """Matches runs of documents to runs of gaps: ``(length run, gap run, how many)``.

    Both come sorted by size. With documents numbered from the smallest and
    gaps likewise, document ``i`` takes gap ``i + max(successor(j) - j)`` over
    all ``j <= i``: its own successor, or one further for each smaller document
    that got there first.
    """
    doc_start = np.cumsum(counts) - counts
    gap_start = np.cumsum(free) - free
    fits = np.searchsorted(gaps, lengths)
    successor = np.append(gap_start, free.sum())[fits]
    begin = doc_start + np.maximum.accumulate(successor - doc_start)
    out = []
    for run, (a, n) in enumerate(zip(begin.tolist(), counts.tolist(), strict=True)):
        b = min(a + n, int(free.sum()))
        k = int(np.searchsorted(gap_start, a, side="right")) - 1
        while a < b:
            take = min(b, int(gap_start[k] + free[k])) - a
            if take:
                out.append((run, k, take))
            a, k = a + take, k + 1
    return out


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``{length: documents}``: ``(length, first rank, documents, first sequence, offset)``.

    The documents of a run go to consecutive sequences, all at the same offset.
    """
    places: list[tuple[int, int, int, int, int]] = []
    left, ranked = dict(histogram), dict.fromkeys(histogram, 0)
    # Open sequences by gap: runs of (first sequence, how many).
    open_: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def place(length: int, n: int, first: int, gap: int) -> None:
        places.append((length, ranked[length], n, first, capacity - gap))
        ranked[length] += n
        left[length] -= n
        if gap > length:
            open_.setdefault(gap - length, []).append((first, n))

    top = capacity
    while top:
        sizes = [s for s in sorted(left) if top // 2 < s <= top]
        while rest := [s for s in sizes if left[s]]:
            gaps = sorted(g for g in open_ if open_[g] and g >= rest[0])
            free = np.array([sum(n for _, n in open_[g]) for g in gaps], np.int64)
            matched = sweep(np.array(rest), np.array([left[s] for s in rest]), np.array(gaps, np.int64), free) if gaps else []
            taken: list[tuple[int, int, int, int]] = []
            for run, k, n in matched:
                while n:
                    first, have = open_[gaps[k]].pop()
                    use = min(n, have)
                    if have > use:
                        open_[gaps[k]].append((first + use, have - use))
                    taken.append((rest[run], use, first, gaps[k]))
                    n -= use
            for length, n, first, gap in taken:
                place(length, n, first, gap)
            if not matched:
                # The largest documents open new sequences, a share at a time, so that
                # those after them can use the gaps.
                length = rest[-1]
                n = -(-left[length] // max(1, capacity // length))
                place(length, n, sequences, capacity)
                sequences += n
        top //= 2
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Pieces of one sequence lie side by side from offset 0. Pieces of equal
    length are ranked by a hash of their id, then by id and piece; which of
    several fully equal rows comes first is open. An empty table gives no rows.
    Other columns pass through.

    A length that a large share of all pieces has is ranked in buckets, so no
    task gets all of them.
    """
    spark = pieces.sparkSession
    folder = new_run_dir(spark, "pieces")
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pieces.withColumn("_bucket", F.pmod(F.xxhash64(id_col, "piece"), F.lit(buckets)).cast("int")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    sizes = stored.groupBy("length", "_bucket").count()
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(
        _by_length(plan_sequences(histogram, capacity)), "length long, _runs array<struct<rank:long,sequence:long,offset:long>>"
    )
    order = Window.partitionBy("length", "_bucket").orderBy(id_col, "piece", "start", "ids_crc32")
    ranked = (
        stored.withColumn("_rank", F.row_number().over(order) - 1)
        .join(starts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .join(F.broadcast(places), "length")
    )
    run = F.expr("element_at(filter(_runs, r -> r.rank <= _rank), -1)")
    return ranked.withColumn("_run", run).select(
        *pieces.columns,
        (F.col("_run.sequence") + F.col("_rank") - F.col("_run.rank")).alias("sequence_id"),
        F.col("_run.offset").alias("offset"),
    )


def _by_length(places: list[tuple[int, int, int, int, int]]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for length, rank, _, sequence, offset in places:
        runs.setdefault(length, []).append((rank, sequence, offset))
    return [(length, sorted(r)) for length, r in runs.items()]
