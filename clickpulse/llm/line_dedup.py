"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

The tokens of a line are its five-word shingles; a shorter line has one token,
made of all its words. Ordered from rare to common, two lines that are similar enough share one of their first tokens, so only
lines that do are compared (prefix filter), and only if their lengths and what
can still follow behind the shared tokens allow a match (length and positional
filters). What remains is verified exactly. Of similar lines the first in the
order of the documents stays.

Each line is compared with the first line that shares a token. Where that finds no
match, sketches of all earlier lines of its groups are compared inside the tasks, and
then the tokens of the closest. Only lines that still have no match have their tokens
compared with those of every earlier line that the sketches can't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import flat_text, small_batches
from clickpulse.llm.close_pairs import earlier_pairs
from clickpulse.llm.set_join import early_groups, id_filter, measured, passes, possible, set_digests, shared_keys
from clickpulse.llm.shingles import BLOCK_BYTES, SHINGLE_WORDS, flat_shingle_sets
from clickpulse.session import new_run_dir, small_arrow_batches

SIMILARITY_PERCENT = 75
# Tokens ordered by their count; all others are rarer and come before them.
COUNTED_TOKENS = 100_000
COUNTED_FROM = 4
COUNT_BLOCK = 2_000_000
NEW_LINE = 0x0A
# Bits of the sketches that tell which lines of a group to compare.
SKETCH_BITS = 256


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of documents: ids, of every line its document and number, all tokens, and where each line's begin."""
    for batch in small_batches(batches, 1, BLOCK_BYTES):
        data, bounds = flat_text(batch.column(1))
        text = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        starts = np.sort(np.concatenate((bounds[:-1], np.flatnonzero(text == NEW_LINE) + 1)), kind="stable")
        # A line break that ends a document opens an empty last line of that document.
        doc = np.repeat(np.arange(len(bounds) - 1), 1 + _breaks(text, bounds))
        number = np.arange(len(doc)) - np.searchsorted(doc, doc)
        yield batch.column(0), doc, number, *flat_shingle_sets(text, np.append(starts, len(text)), SHINGLE_WORDS)


def _breaks(text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(text == NEW_LINE)))
    return np.diff(total[bounds])


def common_tokens(texts: DataFrame, most: int = COUNTED_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent tokens, sorted, and the rank of each from the rarest on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(block: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(block), return_counts=True)
            often = n >= COUNTED_FROM
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["key", "n"])

        block, held = [], 0
        for _, _, _, tokens, _ in _lines(batches):
            block.append(tokens)
            held += len(tokens)
            if held >= COUNT_BLOCK:
                yield counted(block)
                block, held = [], 0
        if block:
            yield counted(block)

    counts = texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "key").limit(most).select("key").toArrow()
    keys = rows.column(0).to_numpy().view(np.uint64) if rows.num_rows else np.zeros(0, np.uint64)
    order = np.argsort(keys)
    return keys[order], len(keys) - order


def _described(common, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = common.value
        for ids, doc, number, tokens, edges in _lines(batches):
            digests = set_digests(tokens, edges)
            n = np.diff(edges)
            if len(known):
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                turn = np.where(known[at] == tokens, rank[at], 0)
                # Only lines with counted tokens are out of order.
                mixed_up = np.unique(np.searchsorted(edges, np.flatnonzero(turn), side="right") - 1)
                for a, b in zip(edges[mixed_up].tolist(), edges[mixed_up + 1].tolist(), strict=True):
                    tokens[a:b] = tokens[a:b][np.argsort(turn[a:b], kind="stable")]
            # One token more or less already makes a very short set too different: only equal ones match.
            first = np.where(100 * n >= percent * (n + 1), n - -(-n * percent // 100) + 1, 0)
            keys = tokens[np.arange(len(tokens)) - np.repeat(edges[:-1], n) < np.repeat(first, n)]
            long = np.flatnonzero(n)
            offsets = np.concatenate(([0], np.cumsum(first[long]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(doc[long])),
                    pa.array(number[long].astype(np.int32)),
                    pa.array(n[long].astype(np.int32)),
                    pa.array(digests[long]),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64))),
                ],
                names=["doc", "line", "n", "id", "keys"],
            )

    return run


def _token_table(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``id, shingles`` of the lines that the filter lets through, each once."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, tokens, edges in _lines(batches):
            ids, at = np.unique(set_digests(tokens, edges), return_index=True)
            chosen = passes(shared.value, ids) & (edges[at + 1] > edges[at])
            found = [tokens[a:b].tobytes() for a, b in zip(edges[at[chosen]].tolist(), edges[at[chosen] + 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(ids[chosen]), pa.array(found, pa.binary())], names=["id", "shingles"])

    return texts.mapInArrow(run, "id long, shingles binary").groupBy("id").agg(F.first("shingles").alias("shingles"))


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """One row per document: ``id, removed``, the numbers from 0 of lines that repeat an earlier one.

    A line goes when ``100 * common >= percent * union`` holds for its tokens
    and those of any line before it, in the order of document id and line
    number. A line of fewer than five words is like another only if all its
    words are equal; lines without words stay. Null ids come last in that
    order. A null or empty text has one empty line. Rows that repeat an id are taken as one document: a line number is removed from all
    of them. An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    small_arrow_batches(spark)
    folder = new_run_dir(spark, "lines")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    common = spark.sparkContext.broadcast(common_tokens(texts))
    described = texts.mapInArrow(_described(common, percent), f"doc {id_type}, line int, n int, id long, keys array<long>")
    described.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    # Lines with equal tokens take part once, at the place of the first of them.
    place = F.struct(F.col("doc").isNull().alias("late"), "doc", "line")
    firsts = lines.groupBy("id").agg(F.min(place).alias("place"), F.max("n").alias("n"), F.max(F.size("keys")).alias("p"), F.count("*").alias("copies"))
    firsts.write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    early_groups(shared_keys(lines.withColumn("p", F.size("keys")))).join(firsts.select("id", "place"), "id").write.parquet(f"{folder}/groups")
    sizes = firsts.select("id", "n", "p")
    groups = spark.read.parquet(f"{folder}/groups")
    _token_table(texts, id_filter(groups)).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    alike = f"100 * common >= {percent} * (both - common)"

    heads = groups.groupBy("key").agg(F.min(F.struct("place", "id")).alias("head"))
    near = groups.join(heads, "key").where("id != head.id").groupBy(F.col("head.id").alias("a"), F.col("id").alias("b")).agg(F.sum("weight").alias("c"))
    measured(possible(near, sizes, percent), tokens).where(alike).select("b").distinct().write.parquet(f"{folder}/removed/turn=0")

    # Lines that match no head may still match another line before them: the closest, or else any.
    # A line that meets none that is close has no match.
    unsure = groups.select("id").distinct()
    for turn, closest in enumerate((True, False), 1):
        unsure = unsure.join(spark.read.parquet(f"{folder}/removed").select(F.col("b").alias("id")), "id", "left_anti")
        placed = groups.join(unsure.withColumn("open", F.lit(True)), "id", "left").select("key", "id", "place", F.col("open").isNotNull().alias("open"))
        placed.write.parquet(f"{folder}/placed-{turn}")
        earlier_pairs(spark.read.parquet(f"{folder}/placed-{turn}"), tokens, percent, closest, bits=SKETCH_BITS).write.parquet(f"{folder}/met-{turn}")
        met = spark.read.parquet(f"{folder}/met-{turn}")
        measured(met, tokens).where(alike).select("b").distinct().write.parquet(f"{folder}/removed/turn={turn}")
        unsure = met.select(F.col("b").alias("id")).distinct()
    removed = spark.read.parquet(f"{folder}/removed").select(F.col("b").alias("id"), F.lit(True).alias("gone"))

    decided = firsts.select("id", "place", "copies").join(removed, "id", "left").where("gone OR copies > 1").drop("copies")
    gone = lines.select("doc", "line", "id").join(decided, "id").where(F.col("gone") | (place != F.col("place")))
    by_doc = gone.groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("removed"))
    ids = docs.select(F.col(id_col).alias("id"))
    return ids.join(by_doc, F.col("id").eqNullSafe(F.col("doc")), "left").select(
        F.col("id").alias(id_col), F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )
