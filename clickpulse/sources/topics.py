"""Event topics: a Kafka topic, or a folder standing in for one.

A topic carries keyless messages in a ``value`` column. With Kafka settings
the jobs read and write Kafka (``kafka.bootstrap.servers`` plus the topic
name); without them a topic is a folder of Parquet files with the columns of
a topic reader (``msg_partition, msg_offset, msg_time, value``), which batch
and streaming jobs read and append to the same way.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickpulse.schemas import TOPIC_SCHEMA
from clickpulse.sources.tables import is_folder


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: a Kafka topic when ``servers`` is set, else ``path``."""

    name: str
    path: str | None = None
    servers: str | None = None

    @property
    def is_kafka(self) -> bool:
        return bool(self.servers)


def _kafka_reader(reader, topic: Topic, starting_offsets: str, group_prefix: str | None):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", topic.servers)
        .option("subscribe", topic.name)
        .option("startingOffsets", starting_offsets)
        .option("kafka.isolation.level", "read_committed")
    )
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    return reader


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("value"),
    )


def read_topic(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "earliest",
    group_prefix: str | None = None,
) -> DataFrame:
    """The whole topic as a batch DataFrame of topic-reader columns."""
    if topic.is_kafka:
        return _kafka_columns(_kafka_reader(spark.read, topic, starting_offsets, group_prefix).load())
    return spark.read.schema(TOPIC_SCHEMA).parquet(topic.path).select(*TOPIC_SCHEMA.names)


def offsets_json(topic: Topic, offsets: dict[int, int]) -> str:
    """Offsets per partition as Kafka readers take them in ``startingOffsets`` and ``endingOffsets``."""
    return json.dumps({topic.name: {str(partition): offset for partition, offset in sorted(offsets.items())}})


def read_range(spark: SparkSession, topic: Topic, start: dict[int, int], end: dict[int, int]) -> DataFrame:
    """The messages from ``start`` up to before ``end`` of each partition, as topic-reader columns.

    For a folder every partition's offsets are a literal filter, which skips
    files and row groups without any of them.
    """
    if topic.is_kafka:
        reader = _kafka_reader(spark.read, topic, offsets_json(topic, start), None)
        return _kafka_columns(reader.option("endingOffsets", offsets_json(topic, end)).load())
    wanted = [
        (F.col("msg_partition") == partition) & (F.col("msg_offset") >= offset) & (F.col("msg_offset") < end[partition])
        for partition, offset in start.items()
        if offset < end[partition]
    ]
    return read_topic(spark, topic).where(reduce(or_, wanted, F.lit(False)))


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    starting_offsets: str = "earliest",
    group_prefix: str | None = None,
    max_files_per_trigger: int | None = None,
    max_messages_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame of topic-reader columns.

    ``starting_offsets`` is ``earliest``, ``latest`` or saved offsets from
    `offsets_json`. Triggers are bounded by messages for Kafka, and by files for
    a folder.
    """
    if topic.is_kafka:
        kafka = _kafka_reader(spark.readStream, topic, starting_offsets, group_prefix)
        if max_messages_per_trigger:
            kafka = kafka.option("maxOffsetsPerTrigger", int(max_messages_per_trigger))
        return _kafka_columns(kafka.load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(topic.path)


def _next_offset(spark: SparkSession, topic: Topic) -> int:
    """An offset above all that a folder topic holds."""
    if not is_folder(spark, topic.path):
        return 0
    last = spark.read.schema(TOPIC_SCHEMA).parquet(topic.path).agg(F.max("msg_offset")).first()[0]
    return 0 if last is None else last + 1


def _as_messages(df: DataFrame, first: int = 0) -> DataFrame:
    """Outgoing rows with topic-reader columns; folder topics number messages by batch position, from ``first`` on."""
    cols = set(df.columns)
    return df.select(
        (F.col("msg_partition") if "msg_partition" in cols else F.spark_partition_id()).cast("int").alias("msg_partition"),
        (F.col("msg_offset") if "msg_offset" in cols else F.monotonically_increasing_id() + F.lit(first)).cast("long").alias("msg_offset"),
        F.current_timestamp().alias("msg_time"),
        F.col("value").cast("binary").alias("value"),
    )


def publish(df: DataFrame, topic: Topic) -> None:
    """Appends the ``value`` column of a batch DataFrame to the topic."""
    if topic.is_kafka:
        (
            df.select(F.col("value").cast("binary"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .save()
        )
        return
    _as_messages(df, _next_offset(df.sparkSession, topic)).write.mode("append").parquet(topic.path)


def publish_once(df: DataFrame, topic: Topic, trigger: int) -> None:
    """Publishes what one trigger of a stream sends to the topic, replacing an earlier attempt of it.

    Kafka can't take messages back, so a trigger that is run again after a
    failure may repeat some there.
    """
    if topic.is_kafka:
        publish(df, topic)
        return
    # Offsets of a trigger follow those of all earlier ones, however often it runs.
    _as_messages(df, trigger << 40).write.mode("overwrite").parquet(f"{topic.path}/trigger={trigger}")


def publish_stream(df: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """A stream writer appending the ``value`` column to the topic, exactly once for folders."""
    if topic.is_kafka:
        return (
            df.select(F.col("value").cast("binary"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("checkpointLocation", checkpoint)
        )
    return (
        _as_messages(df)
        .writeStream.format("parquet")
        .option("path", topic.path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def read_values(spark: SparkSession, topic: Topic) -> DataFrame:
    """The message values of a topic as text; none for a folder to which nothing was published yet."""
    if not topic.is_kafka and not is_folder(spark, topic.path):
        return spark.createDataFrame([], "value string")
    return read_topic(spark, topic).select(F.col("value").cast("string").alias("value"))
