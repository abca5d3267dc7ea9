"""Single steps of the jobs, each runnable on its own over the tables.

The end-to-end jobs chain these steps; running one alone shows what it does
to the data: reading and writing a topic, projecting and routing events,
assigning windows, and the column derivations on event times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.times import MS_PER_MINUTE, event_time as event_time_col
from clickpulse.functions.times import format_report_time, month_of, year_of
from clickpulse.operators.events import page_views, project_events
from clickpulse.operators.messages import encode_events
from clickpulse.plans.messages import land_messages
from clickpulse.session import new_run_dir, use_utc
from clickpulse.sources import tables
from clickpulse.sources.topics import Topic, publish, read_topic

WINDOWS_PER_EVENT = 60


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """The raw event topic as a topic reader returns it."""
    return read_topic(spark, Topic("events", path=tables.table_path(folder, "topic_messages")))


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Behavior events published as keyless JSON messages; the topic read back."""
    topic = Topic("events", path=new_run_dir(spark, "topic-sink"))
    publish(encode_events(tables.behavior_events(spark, folder)), topic)
    return read_topic(spark, topic).select(F.col("value").cast("string").alias("value"))


def project(spark: SparkSession, folder: str) -> DataFrame:
    """The five event columns in wire order."""
    return project_events(tables.behavior_events(spark, folder))


def fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Landing sends every accepted message to both the clean topic and the archive.

    Returns ``output, messages``: how many rows each of the two outputs received.
    """
    use_utc(spark)
    run = new_run_dir(spark, "fan-out")
    land_messages(spark, tables.topic_messages(spark, folder), run, 1_700_000_000_000)
    clean = read_topic(spark, Topic("events-clean", path=f"{run}/clean-topic")).select(F.lit("clean-topic").alias("output"))
    archived = spark.read.json(f"{run}/lake").select(F.lit("archive").alias("output"))
    return clean.unionByName(archived).groupBy("output").agg(F.count(F.lit(1)).alias("messages"))


def partition_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Behavior events hash-partitioned by item, so each item's events meet in one writer."""
    events = tables.behavior_events(spark, folder)
    return events.repartition("itemid").select(*events.columns, F.spark_partition_id().alias("writer"))


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Behavior events with their epoch-millisecond time as a TIMESTAMP instant."""
    events = tables.behavior_events(spark, folder)
    return events.select(*events.columns, event_time_col("timestamp").alias("event_time"))


def year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Behavior events with the UTC year and month of their time."""
    events = tables.behavior_events(spark, folder)
    return events.select(*events.columns, year_of("timestamp").alias("year"), month_of("timestamp").alias("month"))


def format_times(spark: SparkSession, folder: str) -> DataFrame:
    """Event times rendered for reports (``yyyy-MM-dd HH:mm:ss.f``) and CSV (``yyyy-MM-dd HH:mm:ss:SSS``)."""
    use_utc(spark)
    events = tables.behavior_events(spark, folder)
    return events.select(
        "timestamp",
        format_report_time("timestamp").alias("report_time"),
        F.date_format(event_time_col("timestamp"), "yyyy-MM-dd HH:mm:ss:SSS").alias("csv_time"),
    )


def sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each page view with the end of every one-hour window that holds it (sixty per view)."""
    views = page_views(tables.behavior_events(spark, folder))
    first = (F.floor(F.col("timestamp") / F.lit(MS_PER_MINUTE)).cast("long") + 1) * F.lit(MS_PER_MINUTE)
    ends = F.sequence(first, first + F.lit((WINDOWS_PER_EVENT - 1) * MS_PER_MINUTE), F.lit(MS_PER_MINUTE))
    return views.select("itemid", "timestamp", F.explode(ends).alias("windowend"))
