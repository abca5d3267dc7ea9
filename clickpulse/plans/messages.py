"""Jobs over the raw event topic: decoding, rejects, re-encoding, offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import messages as m
from clickpulse.operators import offsets as o
from clickpulse.operators.events import with_year_month
from clickpulse.operators.ranking import board_message, nest_boards, top_items
from clickpulse.operators.windows import HOUR, MINUTE, sliding_counts
from clickpulse.operators.events import page_views
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.session import new_run_dir, use_utc
from clickpulse.sources import lake, tables
from clickpulse.sources.offsets import OffsetStore
from clickpulse.sources.topics import Topic, publish, read_topic, read_values
from clickpulse.streaming.catch_up import catch_up
from clickpulse.streaming.landing import LandingPaths

LANDING_GROUP = "landing-reader"
BOARD_GROUP = "board-reader"


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic payloads as typed events, fields coerced leniently."""
    return m.decode_messages(tables.topic_messages(spark, folder))


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw messages the decoder refuses, with a reason each, read back from their quarantine."""
    quarantine = new_run_dir(spark, "quarantine")
    m.rejected_messages(tables.topic_messages(spark, folder)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def publish_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted message published as compact canonical JSON, read back from the clean topic."""
    encoded = m.encode_events(m.decode_messages(tables.topic_messages(spark, folder)), keep=("msg_partition", "msg_offset"))
    topic = Topic("events-clean", path=new_run_dir(spark, "clean-topic"))
    publish(encoded, topic)
    return read_topic(spark, topic).select(*(F.col(c).cast(encoded.schema[c].dataType) for c in encoded.columns))


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events encoded as compact JSON messages."""
    return m.encode_events(tables.behavior_events(spark, folder))


def decode_quality_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: decoded, rejected and null messages, time range, page views."""
    return m.decode_quality(tables.topic_messages(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages that arrive behind event time in their partition."""
    decoded = m.decode_messages(tables.topic_messages(spark, folder))
    return o.late_messages(decoded)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and partition, what a restart from the saved offset would read."""
    return o.consumer_lag(tables.topic_messages(spark, folder), tables.committed_offsets(spark, folder))


def messages_for_group(spark: SparkSession, folder: str, group_id: str) -> DataFrame:
    """The topic messages a group reads when it resumes from its saved offsets."""
    msgs = tables.topic_messages(spark, folder)
    positions = o.resume_positions(msgs, tables.committed_offsets(spark, folder), group_id)
    return o.read_from_positions(msgs, positions)


def land_messages(spark: SparkSession, messages: DataFrame, run: str, job_start: int, prefix: str = "", fmt: str = "json") -> DataFrame:
    """Lands a batch of messages: archive, clean topic and quarantine.

    Messages are decoded once into a table under ``run``; the three outputs are
    written from it. Returns the accepted messages with their decoded fields.
    """
    m.classify_messages(messages).write.mode("errorifexists").parquet(f"{run}/classified")
    classified = spark.read.parquet(f"{run}/classified")
    accepted = classified.where("accepted").select("msg_partition", "msg_offset", *EVENT_COLUMNS)
    lake.write_run(accepted.select(*EVENT_COLUMNS), f"{run}/lake", job_start, prefix, fmt)
    publish(m.encode_events(accepted, keep=("msg_partition", "msg_offset")), Topic("events-clean", path=f"{run}/clean-topic"))
    classified.where(~F.col("accepted")).select("msg_partition", "msg_offset", "value", "reason").write.parquet(
        f"{run}/quarantine"
    )
    return accepted


def landing_resume_from_offsets(spark: SparkSession, folder: str, job_start: int = 1_700_000_000_000) -> DataFrame:
    """What landing archives and republishes when it resumes from its group's saved offsets."""
    use_utc(spark)
    run = new_run_dir(spark, "landing-resume")
    accepted = land_messages(spark, messages_for_group(spark, folder, LANDING_GROUP), run, job_start)
    return with_year_month(accepted).select("msg_partition", "msg_offset", *EVENT_COLUMNS, "year", "month")


def publish_boards(spark: SparkSession, boards: DataFrame, topic: Topic) -> DataFrame:
    """Publishes board messages and returns them read back as ``windowend, value``."""
    publish(boards, topic)
    published = read_values(spark, topic)
    return published.select(
        F.get_json_object("value", "$.board[0].windowend").cast("long").alias("windowend"), "value"
    )


def closed_board_messages(events: DataFrame) -> DataFrame:
    """``windowend, value``: board messages of every window the event stream has closed.

    The zero-delay watermark is the largest event time of any behavior; a
    window is closed when its end is at most the watermark.
    """
    watermark = events.agg(F.max("timestamp")).scalar()
    counts = sliding_counts(page_views(events), ("itemid",), HOUR, MINUTE)
    closed = counts.where(F.col("windowend") <= watermark)
    return nest_boards(top_items(closed)).select("windowend", board_message().alias("value"))


def hot_items_resume_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Board messages over what the board group reads after resuming from its offsets."""
    use_utc(spark)
    decoded = m.decode_messages(messages_for_group(spark, folder, BOARD_GROUP))
    topic = Topic("boards", path=new_run_dir(spark, "boards-resume"))
    return publish_boards(spark, closed_board_messages(decoded), topic)


def landing_catch_up(spark: SparkSession, folder: str, job_start: int = 1_700_000_000_000, max_messages: int = 1_000_000) -> DataFrame:
    """What the landing group reads, in bounded steps, from its saved offsets to the end of the topic."""
    use_utc(spark)
    run = new_run_dir(spark, "catch-up")
    store = OffsetStore(f"{run}/offsets")
    store.add(tables.committed_offsets(spark, folder))
    source = Topic("events", path=tables.table_path(folder, "topic_messages"))
    paths = LandingPaths(bucket=f"{run}/lake", checkpoints=f"{run}/checkpoints", quarantine=f"{run}/quarantine")
    clean = Topic("events-clean", path=f"{run}/clean-topic")
    return catch_up(spark, source, store, LANDING_GROUP, clean, paths, job_start, max_messages)
