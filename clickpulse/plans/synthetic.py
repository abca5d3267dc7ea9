"""Synthetic sample data shaped like the shop's own, sized from the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import synth
from clickpulse.operators.history import event_line
from clickpulse.session import new_run_dir
from clickpulse.sources import csv_files, tables
from clickpulse.sources.topics import Topic, publish
from clickpulse.functions.json_codec import event_json

DEFAULT_ROWS = 10_000


def sample_start(events: DataFrame) -> int:
    """The greatest event time of a table, rounded down to a whole second."""
    latest = events.agg(F.max("timestamp")).collect()[0][0]
    if latest is None:
        raise ValueError("the event table is empty; give a start time")
    return (latest // 1000) * 1000


def weighted_labels(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42,
                    column: str = "behavior", weights=synth.BEHAVIOR_WEIGHTS) -> DataFrame:
    """A stand-in label per row id, drawn by weight, for as many ids as behavior events."""
    if n is None:
        n = tables.behavior_events(spark, folder).count()
    return synth.labelled_ids(spark, n, weights, seed, column)


def synthetic_events(spark: SparkSession, folder: str, n: int = DEFAULT_ROWS, seed: int = 42,
                     start_ms: int | None = None) -> DataFrame:
    """A synthetic event table starting where behavior events end."""
    if start_ms is None:
        start_ms = sample_start(tables.behavior_events(spark, folder))
    return synth.synthetic_events(spark, n, start_ms, seed)


def synthetic_history_csv(spark: SparkSession, folder: str, n: int = DEFAULT_ROWS, seed: int = 42) -> DataFrame:
    """A synthetic sample written as headerless CSV history; ``id, line`` per row."""
    events = synthetic_events(spark, folder, n, seed)
    lines = events.select("id", event_line().alias("line"))
    csv_files.write_lines(lines.orderBy("id"), new_run_dir(spark, "synthetic-csv"))
    return lines


def synthetic_topic_messages(spark: SparkSession, folder: str, n: int = DEFAULT_ROWS, seed: int = 42) -> DataFrame:
    """A synthetic sample encoded as JSON messages and published to an event topic."""
    events = synthetic_events(spark, folder, n, seed)
    messages = events.select("id", event_json().alias("value"))
    publish(messages.select(F.col("id").alias("msg_offset"), "value"), Topic("events", path=new_run_dir(spark, "synthetic-topic")))
    return messages


