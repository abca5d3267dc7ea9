"""Exact Jaccard self-join of documents as a join in metric space.

The Jaccard distance obeys the triangle inequality, so documents can be
compared with a few pivots instead of with each other:

1. Two sets that overlap enough share several of their rarest shingles. Only
   documents that do ever meet; each group that shares a shingle has a pivot.
2. Every document joins the Voronoi region of the pivot it shares most
   shingles with, and its exact distance to that pivot is measured. Documents
   near enough are linked to the pivot, and through it to each other.
3. Documents on the boundary, which share a shingle with a document of another
   component, are joined again among themselves. The passages that brought them
   together are counted there and come last this time, so their new groups are
   small. A sketch of each is replicated to its groups and compared there. Only
   pairs that neither the triangle inequality nor the sketches rule out leave
   the task and have their sets compared.

Every comparison that could find a link between two components is made, so the
components are those of all links. Documents with equal shingle sets take part
as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import flat_text, small_batches
from clickpulse.llm.close_pairs import close_pairs
from clickpulse.llm.components import components
from clickpulse.llm.set_join import early_groups, id_filter, measured, passes, possible, set_digest, shared_keys
from clickpulse.llm.shingles import BLOCK_BYTES, SHINGLE_WORDS, shingle_sets
from clickpulse.session import new_run_dir, small_arrow_batches

SIMILARITY_PERCENT = 75
# Shingles put last in the order because many documents share them: at most so
# many, each found this often in one block of documents. Any order gives the
# same links; this one keeps common passages from bringing documents together.
COMMON_SHINGLES = 1_000_000
COMMON_IN_BLOCK = 4
COUNT_BLOCK = 2_000_000
# Boundary documents of one group that are counted in the same task.
NEIGHBOURS = 5_000
# Similar sets share one shingle in this many, of the smaller, among their first ones.
SHARED_ONE_IN = 10
SIGNED = "id long, n long, digest long, keys array<long>, p int"


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in small_batches(batches, 1, BLOCK_BYTES):
        data, bounds = flat_text(batch.column(1))
        text = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        yield batch.column(0), shingle_sets(text, bounds - bounds[0], size)


def common_shingles(docs: DataFrame, read, most: int = COMMON_SHINGLES) -> np.ndarray:
    """The shingles that most documents share, sorted, from counts over all documents.

    ``read`` turns batches of ``docs`` into ids and shingle sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(block: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(block), return_counts=True)
            often = n >= COMMON_IN_BLOCK
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["key", "n"])

        block, held = [], 0
        for _, sets in read(batches):
            block += sets
            held += sum(map(len, sets))
            if held >= COUNT_BLOCK:
                yield counted(block)
                block, held = [], 0
        if block:
            yield counted(block)

    counts = docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "key").limit(most).select("key").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64)) if rows.num_rows else np.zeros(0, np.uint64)


def _prefix_size(n: int, percent: int) -> int:
    """How many first elements, in any common order, hold one that similar sets share.

    Each element more is one more that they share.
    """
    return n - -(-n * percent // 100) + 1 if n else 0


def _stored_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        yield batch.column(0), [np.frombuffer(s, np.uint64) for s in batch.column(1).to_pylist()]


def _signatures(common, read, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in read(batches):
            digests, keys = [], []
            for s in sets:
                digests.append(set_digest(s))
                last = common.value[np.minimum(np.searchsorted(common.value, s), len(common.value) - 1)] == s if len(common.value) else np.zeros(len(s), bool)
                keys.append(np.concatenate((s[~last], s[last]))[: _prefix_size(len(s), percent) + len(s) // SHARED_ONE_IN])
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64))),
                    pa.array([_prefix_size(len(s), percent) for s in sets], pa.int32()),
                ],
                names=["id", "n", "digest", "keys", "p"],
            )

    return run


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document: ``id, n_shingles, component_id``.

    Two documents are linked when ``100 * common >= percent * union`` holds for
    their sets of word shingles. ``component_id`` is the smallest id reachable
    over links, its own included. Ids are whole numbers.

    A text without words, or null, has no shingles and no links. A row without
    id has no component and links nothing. Rows that repeat an id with the same
    text have one component, and each comes back. An empty table gives no rows;
    other columns are ignored.
    """
    spark = docs.sparkSession
    small_arrow_batches(spark)
    folder = new_run_dir(spark, "jaccard")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    read = partial(_sets, size=shingle_words)
    common = spark.sparkContext.broadcast(common_shingles(texts, read))
    signed = texts.mapInArrow(_signatures(common, read, percent), SIGNED)
    signed.write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    # Equal sets take part once, under their smallest id.
    equal = signed.where("n > 0 AND id IS NOT NULL").groupBy("digest", "n").agg(F.min("id").alias("first"))
    copies = signed.select("id", "digest", "n").join(equal, ["digest", "n"]).where("id != first")
    copies.select("id", "digest").write.parquet(f"{folder}/copies")
    first = signed.where("n > 0 AND id IS NOT NULL").join(spark.read.parquet(f"{folder}/copies"), ["id", "digest"], "left_anti")
    shared_keys(first).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    sizes = signed.where("id IS NOT NULL").select("id", "n", "p").dropDuplicates(["id"])
    enough = (
        shared.groupBy("id")
        .agg(F.count("*").alias("c"))
        .join(sizes, "id")
        .where(f"c > (n * {percent} div 100) div {SHARED_ONE_IN}")
        .select("id")
    )
    early_groups(shared.join(enough, "id")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    _set_table(texts, id_filter(groups), shingle_words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # Voronoi regions: each document and the pivot it shares most with. Then, while
    # that still links components, other pivots, drawn anew from every group.
    alike = f"100 * common >= {percent} * (both - common)"
    found = groups.select("id", F.col("id").alias("component")).distinct()
    seen, rounds = None, 0
    while True:
        placed = groups.join(found, "id")
        turn = F.xxhash64("id", "key", F.lit(rounds)) if rounds else F.col("id")
        pivots = placed.groupBy("key").agg(F.min_by(F.struct("id", "component"), turn).alias("pivot"))
        near = placed.join(pivots, "key").where("component != pivot.component").groupBy(F.least("pivot.id", "id").alias("a"), F.greatest("pivot.id", "id").alias("b")).agg(F.sum("weight").alias("c"))
        if rounds:
            near = possible(_weighed(near.join(seen, ["a", "b"], "left_anti"), groups), sizes, percent)
        else:
            near = possible(near, sizes, percent).groupBy("b").agg(F.max_by("a", F.struct("c", -F.col("a"))).alias("a"))
        measured(near.select("a", "b"), sets).write.parquet(f"{folder}/regions/round={rounds}")
        seen = spark.read.parquet(f"{folder}/regions")
        if seen.where((F.col("round") == rounds) & F.expr(alike)).isEmpty():
            break
        found = _all_components(seen.where(alike), groups)
        found.write.parquet(f"{folder}/components-{rounds}")
        found = spark.read.parquet(f"{folder}/components-{rounds}")
        rounds += 1

    # Boundary documents, from groups that still hold several components, in groups of their own.
    far = seen.where("round = 0").select(F.col("b").alias("id"), F.col("a").alias("region"), F.expr("1 - common / (both - common)").alias("far"))
    placed = groups.join(found, "id").join(far, "id", "left")
    several = (
        placed.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
        .where("low != high")
    )
    placed.join(several, "key").groupBy("id").agg(F.max(F.struct("size", "key")).alias("home")).write.parquet(f"{folder}/homes")
    homes = spark.read.parquet(f"{folder}/homes")
    part = F.expr(f"xxhash64(id) % (home.size div {NEIGHBOURS} + 1)")
    sets.join(homes, "id").repartition("home.key", part).select("id", "shingles").write.parquet(f"{folder}/boundary-sets")
    near_sets = spark.read.parquet(f"{folder}/boundary-sets")
    common = spark.sparkContext.broadcast(common_shingles(near_sets, _stored_sets))
    again = shared_keys(near_sets.mapInArrow(_signatures(common, _stored_sets, percent), SIGNED))
    early_groups(again).join(found, "id").join(far, "id", "left").write.parquet(f"{folder}/boundary-groups")
    met = close_pairs(spark.read.parquet(f"{folder}/boundary-groups"), near_sets, percent)
    measured(met.join(seen, ["a", "b"], "left_anti"), sets).write.parquet(f"{folder}/boundary")
    more = spark.read.parquet(f"{folder}/boundary").where(alike).select("a", "b")
    if not more.isEmpty():
        found = _all_components(seen.where(alike).select("a", "b").unionAll(more), groups)

    of_set = equal.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("digest"), F.col("n"), F.coalesce("component", "first").alias("component")
    )
    return signed.join(of_set, ["digest", "n"], "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )


def _weighed(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b, c``: how many first shingles the two share in all their groups."""
    a = groups.select("key", F.col("id").alias("a"))
    b = groups.select("key", F.col("id").alias("b"), "weight")
    return pairs.select("a", "b").join(a, "a").join(b, ["key", "b"]).groupBy("a", "b").agg(F.sum("weight").alias("c"))


def _all_components(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, component`` for every id of the groups; one without links is its own component."""
    ids = groups.select("id").distinct()
    return ids.join(components(links), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _set_table(texts: DataFrame, wanted: np.ndarray, size: int) -> DataFrame:
    """``id, shingles`` of the documents that the filter lets through."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chosen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(passes(shared.value, batch.column(0).to_numpy(zero_copy_only=False))))

        for ids, sets in _sets(chosen(), size):
            yield pa.RecordBatch.from_arrays([ids, pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "shingles"])

    return texts.where("id IS NOT NULL").mapInArrow(run, "id long, shingles binary")
