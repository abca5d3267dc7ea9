"""Steps that joins of hashed sets have in common: meeting by shared keys, filters and exact overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.shingles import mixed
from clickpulse.session import new_run_dir

# Most bits of the filter that tells tasks which sets to compare; beyond some ten
# million of those it lets others through as well, which costs time but no links.
FILTER_BITS = 1 << 27
BITS_FOR_ID = 16
# Sets whose keys are dealt to their buckets at a time, to keep workers small.
DEALT_SETS = 4_000


def set_digest(hashes: np.ndarray) -> int:
    """One number for a whole set, whatever its order."""
    return int((hashes * (hashes | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64))


def set_digests(flat: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """`set_digest` of every set in ``flat``; ``edges`` tells where each begins."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(flat * (flat | np.uint64(1)))))
    return (total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def _dealt(buckets: int):
    """Turns ids and their keys into packed columns, one row per bucket of keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, DEALT_SETS) for whole in batches for at in range(0, whole.num_rows, DEALT_SETS)):
            # Equal sets have equal ids and keys: one of each will do.
            batch = batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
            column = batch.column(1)
            keys = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            size = np.diff(column.offsets.to_numpy())
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), size)
            place = np.arange(len(keys)) - np.repeat(np.cumsum(size) - size, size)
            early = place < np.repeat(batch.column(2).to_numpy(), size)
            bucket = (mixed(keys) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(edges))
            part = [order[edges[b] : edges[b + 1]] for b in full]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(full.astype(np.int32)),
                    pa.array([keys[p].tobytes() for p in part], pa.binary()),
                    pa.array([ids[p].tobytes() for p in part], pa.binary()),
                    pa.array([early[p].tobytes() for p in part], pa.binary()),
                ],
                names=["bucket", "keys", "ids", "early"],
            )

    return run


def _groups(table: pa.Table) -> pa.Table:
    """The keys of one bucket that several ids have."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int64)
    ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)
    early = np.frombuffer(b"".join(table.column("early").to_pylist()), bool)
    order = np.lexsort((ids, keys))
    keys, ids, early = keys[order], ids[order], early[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])))[: len(keys)]
    keys, ids, early = keys[new], ids[new], early[new]
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    size = np.diff(np.append(start, len(keys)))
    shared = np.repeat(size > 1, size)
    members = np.where(early, mixed(ids.view(np.uint64)), np.uint64(0))
    group = np.repeat(np.add.reduceat(members, start), size).view(np.int64) if len(keys) else keys
    return pa.table({"group": group[shared], "id": ids[shared], "early": early[shared]})


def shared_keys(keyed: DataFrame) -> DataFrame:
    """``group, id, early`` for every key in the array column ``keys`` that several ids have.

    ``early`` marks the first ``p`` keys of a set, of which similar sets share one.
    ``group`` is the same for keys that the same ids have among their first ones.

    Most keys belong to one id and go no further than the task that finds so.
    """
    buckets = 4 * int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = keyed.select("id", "keys", "p").mapInArrow(_dealt(buckets), "bucket int, keys binary, ids binary, early binary")
    return packed.groupBy("bucket").applyInArrow(_groups, "group long, id long, early boolean")


def early_groups(shared: DataFrame) -> DataFrame:
    """``key, id, weight``: who shares first keys, told once for all keys that the same ids share.

    A passage in many texts has dozens of keys but one group of ids; ``weight``
    is the number of those keys. Should two groups ever get the same number,
    they meet as one, which costs comparisons but no links.
    """
    return shared.where("early").groupBy(F.col("group").alias("key"), "id").agg(F.count("*").alias("weight"))


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        common = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in zip(left, right, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(common, pa.int64()), pa.array([len(x) // 8 + len(y) // 8 for x, y in zip(left, right, strict=True)], pa.int64())],
            names=["a", "b", "common", "both"],
        )


def _bits(ids: np.ndarray, size: int) -> np.ndarray:
    return (mixed(ids.astype(np.int64).view(np.uint64)) % np.uint64(size)).astype(np.int64)


def id_filter(groups: DataFrame) -> np.ndarray:
    """A bitmap of bounded size that holds the hashes of all ids."""
    size = min(FILTER_BITS, 1 << (BITS_FOR_ID * groups.count() + 8).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_bits(batch.column(0).to_numpy(), size)).astype(np.int32))], names=["bit"])

    bits = np.zeros(size, bool)
    bits[groups.select("id").distinct().mapInArrow(run, "bit int").distinct().toArrow().column(0).to_numpy()] = True
    return np.packbits(bits, bitorder="little")


def possible(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Drops pairs that share too few of their first shingles to be similar.

    Up to the smaller of the two last first-shingles, what they share is
    counted in ``c``; beyond it at most the rest of one set can be shared.
    """
    a = sizes.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("p").alias("pa"))
    b = sizes.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("p").alias("pb"))
    most = "least(na, nb, c + greatest(na - pa, nb - pb))"
    return pairs.join(a, "a").join(b, "b").where(f"{100 + percent} * {most} >= {percent} * (na + nb)").select("a", "b", "c")


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, common, both``: shared shingles and the sum of the set sizes.

    The pairs are stored first, and only sets that they name travel.
    """
    spark = pairs.sparkSession
    folder = new_run_dir(spark, "pairs")
    pairs.select("a", "b").write.parquet(folder)
    pairs = spark.read.parquet(folder)
    wanted = spark.sparkContext.broadcast(id_filter(pairs.select(F.explode(F.array("a", "b")).alias("id"))))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted.value, batch.column(0).to_numpy())))

    sets = sets.select("id", "shingles").mapInArrow(named, "id long, shingles binary")
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(_overlap, "a long, b long, common long, both long")


def passes(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be among those that `id_filter` was built from."""
    at = _bits(ids, 8 * len(bitmap))
    return (bitmap[at >> 3] >> (at & 7) & 1).astype(bool)
