"""Leaderboards from an event topic to board topics.

One stream reads and decodes the messages once and feeds any number of boards,
each with its own behavior, window, size and output topic. Rejected messages go
to a quarantine. All that a trigger writes stands under its id and replaces an
earlier attempt, so a restart from the checkpoint neither repeats nor loses a
board.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.times import MS_PER_HOUR, MS_PER_MINUTE
from clickpulse.operators.messages import classify_messages
from clickpulse.operators.ranking import BOARD_SIZE
from clickpulse.schemas import EVENT_COLUMNS, PAGE_VIEW
from clickpulse.sources.tables import is_folder
from clickpulse.sources.topics import Topic, publish_once, read_values
from clickpulse.streaming.steps import board_trigger


@dataclass(frozen=True)
class Board:
    """A board of the ``n`` items with most events of one ``behavior`` in windows of ``size_ms``."""

    topic: Topic
    behavior: str = PAGE_VIEW
    size_ms: int = MS_PER_HOUR
    slide_ms: int = MS_PER_MINUTE
    n: int = BOARD_SIZE


def start_boards(
    messages: DataFrame,
    boards: list[Board],
    root: str,
    decoded: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the stream of ``messages``, such as `stream_topic` gives, to the boards' topics.

    ``root`` holds the checkpoint, the quarantine and what open windows need, and
    must stay the same over restarts, as must the order of ``boards``. With
    ``decoded`` the stream holds typed events instead of messages. Without
    ``processing_time`` it ends when all that has arrived is read.
    """
    folders = [f"{root}/boards-{number}" for number in range(len(boards))]
    steps = [board_trigger(folder, b.n, 0, b.size_ms, b.slide_ms, b.behavior) for folder, b in zip(folders, boards, strict=True)]

    def per_trigger(batch: DataFrame, trigger: int) -> None:
        batch = batch.persist()
        try:
            if not decoded:
                rejected = batch.where(~F.col("accepted")).select("msg_partition", "msg_offset", "value", "reason")
                rejected.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={trigger}")
            events = batch.select(*EVENT_COLUMNS) if decoded else batch.where("accepted").select(*EVENT_COLUMNS)
            for board, folder, step in zip(boards, folders, steps, strict=True):
                step(events, trigger)
                closed = f"{folder}/boards/batch_id={trigger}"
                if is_folder(batch.sparkSession, closed):
                    publish_once(batch.sparkSession.read.parquet(closed).select("value"), board.topic, trigger)
        finally:
            batch.unpersist()

    stream = messages if decoded else classify_messages(messages)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(per_trigger).trigger(**trigger).start()


def read_board_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """``windowend, value`` of every board message of a topic."""
    windowend = F.get_json_object("value", "$.board[0].windowend").cast("long").alias("windowend")
    return read_values(spark, topic).select(windowend, "value")
