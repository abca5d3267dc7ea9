"""Hot-item boards on a stream of events.

Event time is the payload timestamp. The watermark has zero delay by default
and is advanced by *every* event, whatever its behavior: the page-view filter
names the event-time column, which keeps Catalyst from pushing it below the
watermark, so a purchase still closes the windows before it.

Two stages:

1. a streaming aggregation counts page views per item and sliding window and,
   in append mode, emits each window's counts once, when the watermark passes
   its end. All counts of a window close together, in the same micro-batch;
2. each micro-batch of closed counts is ranked with the batch top-N
   (``WindowGroupLimit`` on both sides of the shuffle) and written to the
   board sink under its batch id, replacing any earlier attempt of the same
   batch, so a retried or restarted batch never publishes twice and no
   window's full item list is ever held in one state row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.times import event_time
from clickpulse.operators.ranking import BOARD_SIZE, board_message, nest_boards, top_items
from clickpulse.schemas import PAGE_VIEW
from clickpulse.sources.tables import is_folder, table_path

WINDOW = "1 hour"
SLIDE = "1 minute"


def stream_table(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of a folder (``<folder>/<name>.parquet``) read as a stream.

    A table stored as a folder of files is watched itself. For one stored as a
    single file, which a stream can't watch, its folder is watched for that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def closed_window_counts(
    events: DataFrame,
    size: str = WINDOW,
    slide: str = SLIDE,
    delay: str = "0 seconds",
    behavior: str = PAGE_VIEW,
) -> DataFrame:
    """``itemid, windowend, count`` of each window once the watermark closes it."""
    timed = events.withColumn("event_time", event_time("timestamp")).withWatermark("event_time", delay)
    wanted = timed.where((F.col("behavior") == F.lit(behavior)) | F.col("event_time").isNull())
    counts = wanted.groupBy(F.window("event_time", size, slide).alias("window"), "itemid").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        "itemid", F.unix_millis(F.col("window.end")).alias("windowend"), F.col("count").cast("long")
    )


def board_rows(closed: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """``windowend, value, board`` for a batch of closed window counts."""
    boards = nest_boards(top_items(closed, n))
    return boards.select("windowend", board_message().alias("value"), "board")


def _write_batch(target: str, n: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            board_rows(batch, n)
            .select("windowend", "value", F.lit(batch_id).cast("long").alias("batch_id"), "board")
            .write.mode("overwrite")
            .parquet(f"{target}/batch_id={batch_id}")
        )

    return write


def start_board_stream(
    events: DataFrame,
    boards_path: str,
    checkpoint: str,
    n: int = BOARD_SIZE,
    delay: str = "0 seconds",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the board stream; boards land under ``boards_path/batch_id=<id>``."""
    writer = (
        closed_window_counts(events, delay=delay)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(boards_path, n))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_boards(spark: SparkSession, boards_path: str) -> DataFrame:
    """Boards written by :func:`start_board_stream`: ``windowend, value, batch_id, board``."""
    return spark.read.parquet(boards_path)
