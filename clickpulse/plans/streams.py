"""Streaming jobs run over the tables of a folder.

Each job reads its table as a stream (the file source over the folder, one
table per ``<name>.parquet``), runs until everything available is processed,
and returns what its sinks hold, read back through their commit logs. The
checkpoints and outputs live in a fresh folder under the cluster's shared
checkpoint folder, so a job can be restarted from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators import offsets as o
from clickpulse.operators.windows import HOUR, MINUTE, sliding_counts
from clickpulse.operators.events import page_views
from clickpulse.plans.lake import DEFAULT_JOB_START
from clickpulse.functions.times import MS_PER_DAY
from clickpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, TOPIC_SCHEMA
from clickpulse.session import new_run_dir, prefer_disk_backed_state, use_utc
from clickpulse.sources import tables
from clickpulse.sources.topics import Topic
from clickpulse.streaming import carts as sc
from clickpulse.streaming import hot_items as sh
from clickpulse.streaming import landing as sl
from clickpulse.streaming import steps as ss
from clickpulse.streaming.boards import Board, read_board_topic, start_boards


ROWS_PER_FILE = 1 << 33


def _prepare(spark: SparkSession) -> None:
    use_utc(spark)
    prefer_disk_backed_state(spark)


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return sh.stream_table(spark, folder, "behavior_events", EVENT_SCHEMA, max_files_per_trigger)


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return sh.stream_table(spark, folder, "topic_messages", TOPIC_SCHEMA, max_files_per_trigger)


def _run_boards(spark: SparkSession, events: DataFrame, run: str, keep_counts: bool = False) -> DataFrame:
    q = ss.start_step_board_stream(events, f"{run}/out", f"{run}/checkpoints/boards", keep_counts=keep_counts)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return ss.read_boards(spark, f"{run}/out")


def stream_item_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-item page-view counts of each sliding hour, emitted once the window closes."""
    _prepare(spark)
    run = new_run_dir(spark, "stream-counts")
    _run_boards(spark, event_stream(spark, folder), run, keep_counts=True)
    return ss.read_counts(spark, f"{run}/out")


def stream_final_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Final top-five boards, one per closed window, every behavior advancing event time."""
    _prepare(spark)
    boards = _run_boards(spark, event_stream(spark, folder), new_run_dir(spark, "stream-boards"))
    return boards.select(F.inline("board")).select("rank", "itemid", "count", "windowend")


def stream_leaderboard_json(spark: SparkSession, folder: str) -> DataFrame:
    """Board messages from the event stream, one per closed window."""
    _prepare(spark)
    run = new_run_dir(spark, "stream-json")
    board = Board(Topic("hot-items", path=f"{run}/board-topic"))
    sl.await_all([start_boards(event_stream(spark, folder), [board], run, decoded=True)])
    return read_board_topic(spark, board.topic)


def stream_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """How far event time has advanced over the event stream, and the boards that closes.

    The watermark and the published boards come from the stream's own
    outputs; window ends that hold page views but are still open are counted
    from the same events.
    """
    _prepare(spark)
    run = new_run_dir(spark, "stream-watermark")
    boards = _run_boards(spark, event_stream(spark, folder), run)
    mark = ss.read_watermark(spark, f"{run}/out")
    wm = F.lit(mark).cast("long")
    views = page_views(tables.behavior_events(spark, folder))
    if mark is not None:
        # No earlier view lies in a window that is still open.
        views = views.where(F.col("timestamp") >= mark - HOUR)
    ends = sliding_counts(views, ("itemid",), HOUR, MINUTE)
    closed = boards.agg(F.count_distinct("windowend")).scalar()
    open_ends = ends.where(F.col("windowend") > wm).agg(F.count_distinct("windowend")).scalar()
    return spark.range(1).select(
        wm.alias("watermark"),
        closed.cast("long").alias("closed_boards"),
        open_ends.cast("long").alias("open_boards"),
    )


def in_arrival_order(events: DataFrame) -> DataFrame:
    """Adds ``arrival``: events of a table of files, by file name and then by row."""
    placed = events.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per file.
    files = placed.select("_file").distinct().withColumn("_n", F.row_number().over(Window.orderBy("_file")) - 1)
    arrival = (F.col("_n").cast("long") * F.lit(ROWS_PER_FILE) + F.col("_row")).alias("arrival")
    return placed.join(files, "_file").select(*events.columns, arrival)


def dropped_late_views(events: DataFrame, size_ms: int = HOUR, slide_ms: int = MINUTE) -> DataFrame:
    """Page views a zero-tolerance stream drops, and from which windows.

    Events are taken in the order of their column ``arrival``. The watermark
    when an event arrives is the largest event time of any earlier event; a
    page view is dropped from each of its windows whose end is at most that
    watermark, and still counts in its open ones. Returns ``arrival, userid,
    itemid, timestamp, watermark, windowend``.
    """
    arrived = events.select(*EVENT_COLUMNS, "arrival")
    positioned = arrived.select(
        F.lit(0).alias("msg_partition"), F.col("arrival").alias("msg_offset"), "timestamp"
    )
    late = o.late_messages(positioned).select(
        F.col("msg_offset").alias("arrival"), F.col("max_before").alias("watermark")
    )
    views = page_views(arrived).join(late, "arrival")
    n = size_ms // slide_ms
    first_end = (F.floor(F.col("timestamp") / F.lit(slide_ms)).cast("long") + 1) * F.lit(slide_ms)
    ends = F.sequence(first_end, first_end + F.lit((n - 1) * slide_ms), F.lit(slide_ms))
    return (
        views.select("arrival", "userid", "itemid", "timestamp", "watermark", F.explode(ends).alias("windowend"))
        .where(F.col("windowend") <= F.col("watermark"))
    )


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Late page views of the event stream and the closed windows each is dropped from."""
    return dropped_late_views(in_arrival_order(tables.behavior_events(spark, folder)))


def hot_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming job from raw event messages to one board message per closed window."""
    _prepare(spark)
    run = new_run_dir(spark, "hot-items-job")
    board = Board(Topic("hot-items", path=f"{run}/board-topic"))
    sl.await_all([start_boards(message_stream(spark, folder), [board], run)])
    return read_board_topic(spark, board.topic)


def board_topics_job(spark: SparkSession, folder: str, boards: dict[str, Board] | None = None) -> DataFrame:
    """Several boards from one reading of the raw topic, each published to a topic of its own."""
    _prepare(spark)
    run = new_run_dir(spark, "board-topics")
    if boards is None:
        boards = {
            "views-hour": Board(Topic("views-hour", path=f"{run}/views-hour")),
            "views-day": Board(Topic("views-day", path=f"{run}/views-day"), size_ms=MS_PER_DAY, slide_ms=HOUR, n=10),
            "buys-day": Board(Topic("buys-day", path=f"{run}/buys-day"), "buy", MS_PER_DAY, HOUR, 10),
        }
    sl.await_all([start_boards(message_stream(spark, folder), list(boards.values()), run)])
    published = [read_board_topic(spark, board.topic).select(F.lit(name).alias("topic"), "*") for name, board in boards.items()]
    return reduce(DataFrame.unionByName, published)


def run_landing(
    spark: SparkSession,
    messages: DataFrame,
    run: str,
    fmt: str = "json",
    job_start: int = DEFAULT_JOB_START,
    prefix: str = "",
) -> DataFrame:
    paths = sl.LandingPaths(
        bucket=f"{run}/lake", checkpoints=f"{run}/checkpoints", quarantine=f"{run}/quarantine", prefix=prefix, fmt=fmt
    )
    clean = Topic("events-clean", path=f"{run}/clean-topic")
    sl.await_all(sl.start_landing(messages, clean, paths, job_start))
    return sl.read_archive(spark, paths, job_start)


def landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming landing: decode, republish clean events, archive as JSON lines by month."""
    _prepare(spark)
    return run_landing(spark, message_stream(spark, folder), new_run_dir(spark, "landing"), "json")


def landing_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    """The landing job with the archive written as Parquet."""
    _prepare(spark)
    return run_landing(spark, message_stream(spark, folder), new_run_dir(spark, "landing-parquet"), "parquet")


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Items put in the cart but not bought within a day, each reported once that day is over."""
    run = new_run_dir(spark, "abandoned-carts")
    sl.await_all([sc.start_abandoned_carts(event_stream(spark, folder), f"{run}/out", f"{run}/checkpoint")])
    return sc.read_abandoned_carts(spark, f"{run}/out")
