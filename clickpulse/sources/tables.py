"""Reading the input tables of a folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy, so later ``select`` and ``where`` calls prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.times import MS_PER_SECOND


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _located(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path, in whatever file system, is a folder."""
    files, target = _located(spark, path)
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def create_folder(spark: SparkSession, path: str) -> None:
    """Creates a folder, in whatever file system, unless it exists."""
    files, target = _located(spark, path)
    files.mkdirs(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder, in whatever file system. Only for what the same run has written."""
    files, target = _located(spark, path)
    files.delete(target, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def behavior_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behavior_events")


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def history_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "history_lines")


def lake_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_events")


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "committed_offsets")


# How the generic ``events`` table's event types map onto shop behaviors.
EVENT_TYPE_BEHAVIOR = {"view": "pv", "click": "cart", "signup": "fav", "purchase": "buy"}


def ntz_epoch_millis(col: str) -> Column:
    """A TIMESTAMP_NTZ read as UTC, as epoch ms truncated toward minus infinity."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")
    return F.floor(micros / F.lit(MS_PER_SECOND)).cast("long")


def events_as_behavior(events: DataFrame) -> DataFrame:
    """The generic ``events`` table (``event_id, ts, user_id, event_type, value,
    props``) as shop events.

    ``itemid`` is the integer at key ``k`` of the JSON text ``props``,
    ``categoryid`` is ``itemid % 5``, ``behavior`` maps the event type (unknown
    types keep their name) and ``timestamp`` is ``ts`` read as UTC in epoch ms.
    Rows without a time or without an integer ``k`` are left out.
    """
    k = F.get_json_object(F.col("props"), "$.k")
    itemid = F.when(k.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(k).try_cast("long"))
    behavior = F.col("event_type")
    for src, dst in EVENT_TYPE_BEHAVIOR.items():
        behavior = F.when(F.col("event_type") == src, F.lit(dst)).otherwise(behavior)
    return (
        events.select(
            F.col("user_id").cast("long").alias("userid"),
            itemid.alias("itemid"),
            behavior.alias("behavior"),
            ntz_epoch_millis("ts").alias("timestamp"),
        )
        .where(F.col("itemid").isNotNull() & F.col("timestamp").isNotNull())
        .select(
            "userid",
            "itemid",
            (F.col("itemid") % 5).alias("categoryid"),
            "behavior",
            "timestamp",
        )
    )
