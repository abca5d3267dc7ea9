"""Offsets and arrival order on an event topic.

Messages of a topic partition are identified by ``(msg_partition,
msg_offset)`` and arrive in offset order. Topics have few partitions, so a
partition may hold a large share of the whole topic: nothing here sends a
whole partition to one task. Order-dependent work is split into blocks of
consecutive offsets, solved within each block in parallel and stitched
together through a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.joins import broadcast_if_small

# Offsets per block when order-dependent work is split within a partition.
OFFSET_BLOCK = 1 << 20


def partition_ranges(messages: DataFrame) -> DataFrame:
    """``msg_partition, first_offset, last_offset``: the offsets present per partition."""
    return messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def with_range_check(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Committed offsets with ``first_offset, last_offset, in_range``.

    A saved offset is usable when it lies between the first offset and one
    past the last offset of its partition; otherwise a reader restarts at the
    latest position.
    """
    ranges = broadcast_if_small(partition_ranges(messages))
    joined = offsets.join(ranges, "msg_partition", "left")
    in_range = (
        F.col("first_offset").isNotNull()
        & (F.col("committed_offset") >= F.col("first_offset"))
        & (F.col("committed_offset") <= F.col("last_offset") + 1)
    )
    return joined.withColumn("in_range", F.coalesce(in_range, F.lit(False)))


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per saved group offset, how many messages a restart would still read.

    Returns ``group_id, msg_partition, committed_offset, first_offset,
    last_offset, in_range, lag``; ``lag`` counts the partition's messages at or
    above the saved offset, or is 0 when the offset is out of range.
    """
    saved = offsets.select("group_id", "msg_partition", "committed_offset")
    checked = with_range_check(saved, messages)
    starts = broadcast_if_small(saved)
    behind = (
        messages.select("msg_partition", "msg_offset")
        .join(starts, "msg_partition")
        .where(F.col("msg_offset") >= F.col("committed_offset"))
        .groupBy("group_id", "msg_partition")
        .agg(F.count(F.lit(1)).alias("_behind"))
    )
    return checked.join(behind, ["group_id", "msg_partition"], "left").select(
        "group_id",
        "msg_partition",
        "committed_offset",
        "first_offset",
        "last_offset",
        "in_range",
        F.when(F.col("in_range"), F.coalesce("_behind", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("lag"),
    )


def resume_positions(messages: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """``msg_partition, start_offset`` for each partition the group can resume.

    Partitions without a saved offset, or whose saved offset is out of range,
    start at the latest position and get no row.
    """
    mine = offsets.where(F.col("group_id") == F.lit(group_id)).select("msg_partition", "committed_offset")
    return (
        with_range_check(mine, messages)
        .where("in_range")
        .select("msg_partition", F.col("committed_offset").alias("start_offset"))
    )


def read_from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """The messages at or after each partition's start offset."""
    starts = broadcast_if_small(positions)
    return (
        messages.join(starts, "msg_partition")
        .where(F.col("msg_offset") >= F.col("start_offset"))
        .drop("start_offset")
    )


def late_messages(events: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose event time is below the largest earlier time in their partition.

    ``events`` holds decoded messages (``msg_partition, msg_offset,
    timestamp``). Returns ``msg_partition, msg_offset, timestamp, max_before,
    lateness_ms``. The running maximum is taken within blocks of ``block``
    consecutive offsets, and the maximum of all earlier blocks comes from a
    small per-block table, so no task holds a whole partition.
    """
    d = events.select(
        "msg_partition",
        "msg_offset",
        "timestamp",
        F.floor(F.col("msg_offset") / F.lit(block)).cast("long").alias("_block"),
    )
    block_max = d.groupBy("msg_partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier_blocks = Window.partitionBy("msg_partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = block_max.select(
        "msg_partition", "_block", F.max("_bmax").over(earlier_blocks).alias("_prior")
    )
    earlier_rows = Window.partitionBy("msg_partition", "_block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = d.withColumn("_inner", F.max("timestamp").over(earlier_rows))
    # ``within`` is already partitioned by the join keys; only the small
    # per-block table moves.
    joined = within.join(prior, ["msg_partition", "_block"], "left")
    max_before = F.greatest(F.col("_inner"), F.col("_prior"))
    return (
        joined.withColumn("max_before", max_before)
        .where(F.col("timestamp") < F.col("max_before"))
        .select(
            "msg_partition",
            "msg_offset",
            "timestamp",
            "max_before",
            (F.col("max_before") - F.col("timestamp")).alias("lateness_ms"),
        )
    )
