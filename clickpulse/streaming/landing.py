"""The landing job: raw messages to a clean topic, a quarantine and the archive.

Messages are decoded once, by a stream that files them under ``decoded`` as
accepted or rejected. Three streams go on from there, each with its own
checkpoint and Spark's file sink, whose commit log makes every trigger land
exactly once, across restarts too:

* the archive: accepted events as JSON lines (or Parquet) under
  ``<bucket>/<prefix>job_start=<J>/year=YYYY/month=MM``, as long as
  ``job_start`` and the checkpoint are reused;
* the clean topic: each accepted event re-encoded as compact JSON;
* the quarantine: rejected messages with partition, offset and reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.json_codec import event_json
from clickpulse.operators.messages import classify_messages
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.sources import lake
from clickpulse.sources.tables import create_folder
from clickpulse.sources.topics import Topic, publish_stream


@dataclass(frozen=True)
class LandingPaths:
    bucket: str
    checkpoints: str
    quarantine: str
    prefix: str = ""
    fmt: str = "json"


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_landing(
    messages: DataFrame,
    clean_topic: Topic,
    paths: LandingPaths,
    job_start: int,
    available_now: bool = True,
    processing_time: str | None = None,
    max_rows_per_file: int | None = None,
) -> list[StreamingQuery]:
    """Starts the decoding, archive, clean-topic and quarantine queries over a message stream.

    With ``available_now`` all messages are decoded before the other three start.
    """
    spark, decoded = messages.sparkSession, f"{paths.checkpoints}/decoded"
    value = F.when(~F.col("accepted"), F.col("value")).alias("value")
    filed = classify_messages(messages).select("msg_partition", "msg_offset", *EVENT_COLUMNS, value, "reason", "accepted")
    create_folder(spark, decoded)
    writer = (
        filed.writeStream.format("parquet")
        .partitionBy("accepted")
        .option("path", decoded)
        .option("checkpointLocation", f"{paths.checkpoints}/decode")
    )
    decoding = _trigger(writer, available_now, processing_time).start()
    if available_now and not processing_time:
        await_all([decoding])
    classified = spark.readStream.schema(filed.schema).parquet(decoded)
    accepted = classified.where("accepted").select("msg_partition", "msg_offset", *EVENT_COLUMNS)
    rejected = classified.where(~F.col("accepted")).select("msg_partition", "msg_offset", "value", "reason")

    dated = accepted.select(
        *EVENT_COLUMNS, lake.padded_year().alias("year"), lake.padded_month().alias("month")
    )
    archive = (
        dated.writeStream.format(paths.fmt)
        .outputMode("append")
        .partitionBy("year", "month")
        .option("path", lake.run_path(paths.bucket, job_start, paths.prefix))
        .option("checkpointLocation", f"{paths.checkpoints}/archive")
    )
    if max_rows_per_file:
        archive = archive.option("maxRecordsPerFile", int(max_rows_per_file))

    clean = publish_stream(
        accepted.select("msg_partition", "msg_offset", event_json().alias("value")),
        clean_topic,
        f"{paths.checkpoints}/clean",
    )
    quarantine = (
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.quarantine)
        .option("checkpointLocation", f"{paths.checkpoints}/quarantine")
    )
    return [decoding, *(_trigger(w, available_now, processing_time).start() for w in (archive, clean, quarantine))]


def await_all(queries: list[StreamingQuery]) -> None:
    """Waits for every query to finish and re-raises the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_archive(spark: SparkSession, paths: LandingPaths, job_start: int) -> DataFrame:
    """The archive of one run read back through the sink's commit log."""
    return lake.read_run(spark, lake.run_path(paths.bucket, job_start, paths.prefix), paths.fmt)
