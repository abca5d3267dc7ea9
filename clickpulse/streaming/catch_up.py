"""Working off a landing group's backlog in bounded steps, with saved offsets.

Each step reads a limited number of messages, lands them, and only then saves
the offsets reached. A run that is stopped goes on from the last saved offsets.
A step that was landed but not saved is landed again, by the next run and under
its ``job_start``, where merging the archive's runs removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.messages import classify_messages, encode_events
from clickpulse.operators.offsets import partition_ranges
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.sources import lake
from clickpulse.sources.offsets import OffsetStore
from clickpulse.sources.topics import Topic, publish, read_range, read_topic
from clickpulse.streaming.landing import LandingPaths

REPORT = "msg_partition int, start_offset long, next_offset long, messages long, accepted long, rejected long"


def start_positions(saved: dict[int, int], ranges: dict[int, tuple[int, int]]) -> dict[int, int]:
    """Where to start in each partition, given its first and last offset.

    Without a saved offset between the first and one past the last, it is the
    latest position.
    """
    latest = {partition: last + 1 for partition, (_, last) in ranges.items()}
    return {
        partition: saved[partition] if partition in saved and first <= saved[partition] <= latest[partition] else latest[partition]
        for partition, (first, _) in ranges.items()
    }


def next_stop(at: dict[int, int], ends: dict[int, int], most: int) -> dict[int, int]:
    """The offsets at most ``most`` messages further on, dealt evenly over partitions."""
    stop, left = dict(at), most
    behind = sorted((p for p in at if at[p] < ends[p]), key=lambda p: ends[p] - at[p])
    for number, partition in enumerate(behind):
        share = -(-left // (len(behind) - number))
        stop[partition] = min(ends[partition], at[partition] + share)
        left -= stop[partition] - at[partition]
    return stop


def catch_up(
    spark: SparkSession,
    topic: Topic,
    store: OffsetStore,
    group_id: str,
    clean_topic: Topic,
    paths: LandingPaths,
    job_start: int,
    max_messages: int,
) -> DataFrame:
    """Lands all that ``group_id`` has not read of ``topic``, ``max_messages`` at a time.

    Returns per partition ``start_offset``, the ``next_offset`` saved, and how
    many ``messages`` were read, ``accepted`` and ``rejected``.
    """
    if max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    found = partition_ranges(read_topic(spark, topic)).collect()
    ranges = {row.msg_partition: (row.first_offset, row.last_offset) for row in found}
    start = start_positions(store.positions(spark, group_id), ranges)
    ends = {partition: last + 1 for partition, (_, last) in ranges.items()}
    counts = {partition: [0, 0] for partition in ranges}
    at = start
    while at != ends:
        stop = next_stop(at, ends, max_messages)
        classified = classify_messages(read_range(spark, topic, at, stop)).persist()
        try:
            accepted = classified.where("accepted")
            lake.write_run(accepted, paths.bucket, job_start, paths.prefix, paths.fmt, mode="append")
            publish(encode_events(accepted.select(*EVENT_COLUMNS)), clean_topic)
            rejected = classified.where("NOT accepted").select("msg_partition", "msg_offset", "value", "reason")
            rejected.write.mode("append").parquet(paths.quarantine)
            for row in classified.groupBy("msg_partition").agg(F.count("*").alias("n"), F.count_if("accepted").alias("ok")).collect():
                counts[row.msg_partition][0] += row.n
                counts[row.msg_partition][1] += row.ok
        finally:
            classified.unpersist()
        store.save(spark, group_id, stop)
        at = stop
    if start == ends and ranges:
        store.save(spark, group_id, ends)
    saved = store.positions(spark, group_id)
    rows = [(p, start[p], saved[p], n, ok, n - ok) for p, (n, ok) in counts.items()]
    return spark.createDataFrame(rows, REPORT)
