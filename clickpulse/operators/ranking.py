"""Ranking window counts and shaping leaderboards.

Within a window, items are ordered by count descending and then by item id
ascending, so ties have a fixed order; rank is the 1-based position, so tied
items get different, consecutive ranks (``row_number``, not ``rank``).

The batch top-N is written as ``row_number() <= n`` over a window partitioned
by window end. Spark plans that as a ``WindowGroupLimit`` on both sides of the
shuffle, so each task forwards at most ``n`` rows per window end and a window
with millions of items never reaches one task whole.

Uncut rankings come from runs of windows with the same count (`rank_runs`): runs
are sorted, not the many rows that they stand for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.times import format_report_time

BOARD_SIZE = 5
REPORT_RULE = "=" * 33


def rank_items(
    counts: DataFrame,
    by: Sequence[str] = ("windowend",),
    item: str = "itemid",
    count: str = "count",
) -> DataFrame:
    """Adds ``rank`` INT: position by count descending, then item ascending."""
    w = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def _spread_in_order(slide_ms: int):
    """Spreads sorted runs over their windows; an item's rank is how many came to the window before it, plus one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, reached = None, {}
        for batch in batches:
            blocks, first, last = (batch.column(i).to_numpy() for i in (0, 2, 3))
            if not len(blocks):
                continue
            size = last - first + 1
            row = np.repeat(np.arange(len(size)), size)
            end = np.arange(len(row)) + np.repeat(first - (np.cumsum(size) - size), size)
            order = np.argsort(end, kind="stable")
            end, row = end[order], row[order]
            start = np.flatnonzero(np.concatenate(([True], end[1:] != end[:-1])))
            many = np.diff(np.append(start, len(end)))
            if blocks[0] != block:
                reached = {}
            before = np.array([reached.get(e, 0) for e in end[start].tolist()], np.int64)
            rank = np.arange(1, len(end) + 1) + np.repeat(before - start, many)
            # The next batch may go on with the last block, so only its windows are kept in mind.
            if blocks[-1] != blocks[0]:
                reached = {}
            block = blocks[-1]
            held = end[start] >= first[blocks == block].min()
            held &= end[start] <= last[blocks == block].max()
            reached |= dict(zip(end[start][held].tolist(), (before + many)[held].tolist(), strict=True))
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rank.astype(np.int32)), batch.column(1).take(taken), batch.column(4).take(taken), pa.array(end * slide_ms)],
                names=["rank", batch.schema.names[1], "count", "windowend"],
            )

    return run


def rank_runs(runs: DataFrame, slide_ms: int, item: str = "itemid") -> DataFrame:
    """``rank, item, count, windowend`` of every item in every window, in the order of `rank_items`.

    ``runs`` are those of `runs_by_block`. No window is held in memory whole.
    """
    ordered = runs.select("_block", item, "_from", "_to", "count").sortWithinPartitions("_block", F.desc("count"), item)
    schema = f"rank int, {item} {runs.schema[item].dataType.simpleString()}, count long, windowend long"
    return ordered.mapInArrow(_spread_in_order(slide_ms), schema)


def top_items(
    counts: DataFrame,
    n: int = BOARD_SIZE,
    by: Sequence[str] = ("windowend",),
    item: str = "itemid",
    count: str = "count",
) -> DataFrame:
    """The first ``n`` ranked items per window: ``*by-extras, rank, itemid, count, windowend``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    ranked = rank_items(counts, by, item, count).where(F.col("rank") <= F.lit(n))
    extras = [c for c in by if c != "windowend"]
    return ranked.select(*extras, "rank", item, count, "windowend")


def board_entry():
    return F.struct(
        F.col("rank").cast("int").alias("rank"),
        F.col("itemid").cast("long").alias("itemid"),
        F.col("count").cast("long").alias("count"),
        F.col("windowend").cast("long").alias("windowend"),
    )


def nest_boards(entries: DataFrame, by: Sequence[str] = ("windowend",)) -> DataFrame:
    """One row per window end with its entries as a ``board`` array in rank order.

    The entries are already cut to the board size, so each array is bounded.
    """
    return entries.groupBy(*by).agg(F.array_sort(F.collect_list(board_entry())).alias("board"))


def board_message(board: str = "board"):
    """The board as the board topic carries it: ``{"board":[{...},...]}``."""
    return F.to_json(F.struct(F.col(board).alias("board")))


def board_report(windowend: str = "windowend", board: str = "board"):
    """A readable text report of one board."""
    lines = F.transform(
        F.col(board),
        lambda e: F.format_string(
            "No.%d: ItemId: %d\nPageView: %d\n", e["rank"], e["itemid"], e["count"]
        ),
    )
    return F.concat(
        F.lit(REPORT_RULE + "\n\n"),
        F.lit("The end period of window: "),
        format_report_time(F.col(windowend)),
        F.lit("\n"),
        F.array_join(lines, ""),
        F.lit(REPORT_RULE + "\n\n"),
    )
