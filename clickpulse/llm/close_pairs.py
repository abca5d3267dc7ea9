"""Pairs of sets within groups that may be similar, told by short sketches of the sets.

A sketch has one bit for each of `SKETCH_BITS` classes of elements: whether the
set holds an odd number of that class. Each element that only one of two sets
has changes one bit, so two sketches never differ in more bits than the sets
differ in elements. Pairs that differ too much to be similar are dropped where
they meet, and no similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 2048
# Larger groups are cut into parts of about this many sets; every two parts meet in a task of their own.
PART_SETS = 2_000
# Pairs whose sketches are compared at a time.
PAIRS_AT_ONCE = 1 << 15


def sketch(elements: np.ndarray, bits: int = SKETCH_BITS) -> bytes:
    """The sketch of a set of hashes."""
    odd = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _sketched(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.uint64) for s in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s, bits) for s in sets], pa.binary())],
                names=["id", "n", "sketch"],
            )

    return run


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, np.ndarray], list[tuple[int, int]]]]:
    """Columns of sorted rows, and where each cell begins and ends; none is split between two yields."""

    def cut(table: pa.Table, last: bool) -> tuple[dict[str, np.ndarray], list[int]]:
        columns = {name: table.column(name).to_numpy() for name in table.column_names if name != "sketch"}
        new = np.zeros(max(table.num_rows - 1, 0), bool)
        for name in ("key", "low", "high"):
            new |= columns[name][1:] != columns[name][:-1]
        return columns, [0, *(np.flatnonzero(new) + 1).tolist(), *([table.num_rows] if last else [])]

    def ready(table: pa.Table, columns: dict[str, np.ndarray], edges: list[int]) -> tuple[dict[str, np.ndarray], list[tuple[int, int]]]:
        packed = b"".join(table.column("sketch").slice(0, edges[-1]).to_pylist())
        columns["sketch"] = np.frombuffer(packed, np.uint64).reshape(edges[-1], -1)
        return columns, list(zip(edges, edges[1:], strict=False))

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        columns, edges = cut(table, last=False)
        if edges[-1]:
            yield ready(table, columns, edges)
        held = table.slice(edges[-1])
    if held is not None and held.num_rows:
        yield ready(held, *cut(held, last=True))


def _compared(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells in _whole_cells(batches):
            found = []
            for start, end in cells:
                cell = {name: column[start:end] for name, column in rows.items()}
                same = cell["low"][0] == cell["high"][0]
                left, right = np.flatnonzero(cell["part"] == cell["low"]), np.flatnonzero(cell["part"] == cell["high"])
                step = max(1, PAIRS_AT_ONCE // max(1, len(right)))
                for at in range(0, len(left), step):
                    x, y = left[at : at + step, None], right[None, :]
                    fit = cell["component"][x] != cell["component"][y]
                    fit &= (cell["region"][x] != cell["region"][y]) | (np.abs(cell["far"][x] - cell["far"][y]) <= 1 - percent / 100 + 1e-9)
                    if same:
                        fit &= x < y
                    x, y = np.nonzero(fit)
                    x, y = left[at + x], right[y]
                    apart = np.bitwise_count(cell["sketch"][x] ^ cell["sketch"][y]).sum(axis=1, dtype=np.int64)
                    near = (100 + percent) * apart <= (100 - percent) * (cell["n"][x] + cell["n"][y])
                    found.append((cell["id"][x[near]], cell["id"][y[near]]))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return run


def close_pairs(groups: DataFrame, sets: DataFrame, percent: int, part_sets: int = PART_SETS, bits: int = SKETCH_BITS) -> DataFrame:
    """``a, b``: every two ids of a group and of different components whose sets may be similar.

    ``groups`` has ``key, id, component, region, far``: ``far`` is the distance
    to the set ``region``, both null for a set that was compared with none.
    ``sets`` has ``id, shingles``. Each pair comes once, the smaller id first.
    Sketches have ``bits`` bits, a multiple of 64; small sets need few.
    """
    several = groups.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("size")).where("first != last")
    placed = groups.join(several, "key").select(
        "key",
        "id",
        "size",
        "component",
        # A set is at no distance from itself.
        F.coalesce("region", "id").alias("region"),
        F.coalesce("far", F.lit(0.0)).cast("double").alias("far"),
    )
    cells = _in_cells(placed, sets, part_sets, bits).sortWithinPartitions("key", "low", "high")
    return cells.mapInArrow(_compared(percent), "a long, b long").distinct()


def _in_cells(placed: DataFrame, sets: DataFrame, part_sets: int, bits: int) -> DataFrame:
    """Deals the rows of each group, with their sketches, to cells in which every two of them meet."""
    parts = F.expr(f"size div {part_sets} + 1")
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("id"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    cells = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("size", "other")
    return cells.join(sets.mapInArrow(_sketched(bits), "id long, n long, sketch binary"), "id").repartition("key", "low", "high")


def _followed(percent: int, closest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells in _whole_cells(batches):
            edges = np.array(cells)
            begin = np.repeat(edges[:, 0], edges[:, 1] - edges[:, 0])
            late = np.flatnonzero(rows["open"][: len(begin)])
            # Every open set meets all that stand before it in its cell.
            count = late - begin[late]
            late, count = late[count > 0], count[count > 0]
            total = np.concatenate(([0], np.cumsum(count)))
            at = 0
            while at < len(late):
                end = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, side="right")) - 1)
                y = np.repeat(late[at:end], count[at:end])
                x = np.arange(len(y)) + np.repeat(begin[late[at:end]] - total[at:end] + total[at], count[at:end])
                at = end
                less, more = np.minimum(rows["n"][x], rows["n"][y]), np.maximum(rows["n"][x], rows["n"][y])
                fit = (100 * less >= percent * more) & ((rows["low"][y] == rows["high"][y]) | (rows["part"][x] != rows["part"][y]))
                x, y = x[fit], y[fit]
                apart = np.bitwise_count(rows["sketch"][x] ^ rows["sketch"][y]).sum(axis=1, dtype=np.int64)
                both = rows["n"][x] + rows["n"][y]
                near = (100 + percent) * apart <= (100 - percent) * both
                x, y, share = x[near], y[near], apart[near] / both[near]
                if closest:
                    order = np.lexsort((share, y))
                    order = order[np.diff(y[order], prepend=-1) > 0]
                    x, y = x[order], y[order]
                yield pa.RecordBatch.from_arrays([pa.array(rows["id"][x]), pa.array(rows["id"][y])], names=["a", "b"])

    return run


def earlier_pairs(groups: DataFrame, sets: DataFrame, percent: int, closest: bool, part_sets: int = PART_SETS, bits: int = SKETCH_BITS) -> DataFrame:
    """``a, b``: for each open set ``b``, sets of its groups that come before it and may be similar.

    ``groups`` has ``key, id, place, open``; sets are in the order of ``place``, then
    of ``id``. With ``closest`` each open set meets only the one most like it in each
    cell of a group, so that many copies of one set don't make a pair of every two.
    """
    turn = F.struct("place", "id")
    several = groups.groupBy("key").agg(F.min(turn).alias("first"), F.max(F.when(F.col("open"), turn)).alias("last")).where("first < last")
    # What comes after the last open set has nothing to be compared with.
    before = groups.join(several, "key").where(turn <= F.col("last")).drop("first", "last")
    sizes = before.groupBy("key").agg(F.count("*").alias("size"))
    cells = _in_cells(before.join(sizes, "key"), sets, part_sets, bits).sortWithinPartitions("key", "low", "high", "place", "id")
    return cells.drop("place").mapInArrow(_followed(percent, closest), "a long, b long").distinct()
