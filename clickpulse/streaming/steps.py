"""Hot-item boards on a stream, kept as an append-only table of count steps.

Window state in Spark's streaming aggregation holds one row per open
``(window, item)`` pair, sixty per page view; when a large backlog arrives in
one trigger that is tens of millions of state writes. This job keeps instead,
per trigger, the *steps* its page views add to the sliding counts: a pane of
``c`` views of an item in minute ``m`` adds ``c`` to the windows ending at
minutes ``max(m+1, first open) .. m+60``, a ``+c`` step at the first and a
``-c`` step one past the last. Steps are appended to a table under the
trigger's id, and the windows closed by the trigger are counted by running
sums over the steps of their last hour (see
:func:`clickpulse.operators.windows.sliding_counts`), then ranked with the
batch top-N.

Semantics, per trigger ``k`` with watermark ``w(k-1)`` before it:

* the watermark after the trigger is ``max(w(k-1), latest event time - delay)``
  over events of every behavior;
* a page view counts in each of its windows whose end is above ``w(k-1)``;
  windows already published never change, so a late view is lost to them but
  counts in its still-open windows;
* the windows whose end lies in ``(w(k-1), w(k)]`` are published in trigger
  ``k``, each exactly once.

Every output of trigger ``k`` (steps, watermark, boards) is written under
``batch_id=k`` and replaces an earlier attempt of the same trigger, so a
restart from the checkpoint replays a trigger without duplicates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.times import MS_PER_HOUR, MS_PER_MINUTE
from clickpulse.operators.ranking import BOARD_SIZE, board_message, nest_boards, top_items
from clickpulse.schemas import BOARD_ENTRY, PAGE_VIEW
from clickpulse.sources.tables import is_folder


# What a trigger leaves to the next: the watermark, and the newest minute of
# each trigger whose steps can still reach an open window.
PROGRESS = "watermark long, live array<struct<batch_id:long,max_pane:long>>"


def _read_progress(spark: SparkSession, root: str, batch_id: int) -> tuple[int | None, dict[int, int]]:
    """The record of one trigger; a stream's age doesn't make it longer."""
    path = f"{root}/progress/batch_id={batch_id}"
    if not is_folder(spark, path):
        return None, {}
    row = spark.read.schema(PROGRESS).parquet(path).first()
    return row.watermark, {steps.batch_id: steps.max_pane for steps in row.live}


def _write_steps(batch: DataFrame, root: str, batch_id: int, first_open, slide_ms: int, n: int, behavior: str) -> int | None:
    """Writes the trigger's steps; returns the largest pane minute, if any."""
    views = batch.where((F.col("behavior") == F.lit(behavior)) & F.col("timestamp").isNotNull())
    panes = views.groupBy("itemid", F.floor(F.col("timestamp") / F.lit(slide_ms)).cast("long").alias("m")).agg(
        F.count(F.lit(1)).alias("c")
    )
    start = F.col("m") + 1 if first_open is None else F.greatest(F.col("m") + 1, F.lit(int(first_open)))
    stop = F.col("m") + 1 + n
    steps = panes.where(start < stop).select(
        "itemid",
        "m",
        F.explode(
            F.array(
                F.struct(start.alias("t"), F.col("c").alias("d")),
                F.struct(stop.alias("t"), (-F.col("c")).alias("d")),
            )
        ).alias("s"),
    ).select("itemid", "m", "s.t", "s.d")
    # Files sorted by minute let readers skip row groups of old panes by their
    # statistics, without a folder per time span.
    steps.sortWithinPartitions("m").write.mode("overwrite").parquet(f"{root}/steps/batch_id={batch_id}")
    written = batch.sparkSession.read.parquet(f"{root}/steps/batch_id={batch_id}")
    return written.agg(F.max("m")).first()[0]


def closed_counts(spark: SparkSession, root: str, triggers: list[int], lo_end, hi_end: int, n: int) -> DataFrame:
    """``itemid, first, last, count`` for window ends (in slides) in ``[lo_end, hi_end]``, from the steps of ``triggers``.

    An item has the same count in all windows from ``first`` to ``last``.

    Only panes that can reach those windows are read: their minute is at least
    ``lo_end - n - 1``, a filter pushed into the Parquet scan.
    """
    lowest = None if lo_end is None else int(lo_end) - n - 1
    folders = [f"{root}/steps/batch_id={trigger}" for trigger in sorted(triggers)]
    if not folders:
        return spark.createDataFrame([], "itemid long, first long, last long, count long")
    steps = spark.read.parquet(*folders)
    if lowest is not None:
        steps = steps.where(F.col("m") >= F.lit(lowest))
    steps = steps.where(F.col("t") <= F.lit(int(hi_end)))
    # The steps are few but each segment spreads over many window ends, so
    # the partition count is fixed rather than coalesced to the small input.
    steps = steps.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "itemid")
    w = Window.partitionBy("itemid").orderBy("t")
    segments = steps.select(
        "itemid",
        "t",
        F.sum("d").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
        F.lead("t").over(w).alias("next"),
    ).where((F.col("count") > 0) & (F.col("next").isNull() | (F.col("next") > F.col("t"))))
    first = F.col("t") if lo_end is None else F.greatest(F.col("t"), F.lit(int(lo_end)))
    last = F.least(F.coalesce(F.col("next") - 1, F.lit(int(hi_end))), F.lit(int(hi_end)))
    return segments.where(first <= last).select("itemid", first.alias("first"), last.alias("last"), F.col("count").cast("long"))


def _each_window(counts: DataFrame) -> DataFrame:
    """``itemid, windowend, count`` from ``itemid, first, last, slide, count``."""
    ends = F.explode(F.sequence("first", "last")).alias("end")
    return counts.select("itemid", ends, "slide", "count").select("itemid", (F.col("end") * F.col("slide")).alias("windowend"), "count")


def _per_batch(root: str, n_top: int, delay_ms: int, size_ms: int, slide_ms: int, behavior: str, keep_counts: bool):
    n = size_ms // slide_ms

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("itemid", "behavior", "timestamp").persist()
        try:
            before, live = _read_progress(spark, root, batch_id - 1)
            latest = batch.agg(F.max("timestamp")).collect()[0][0]
            after = before
            if latest is not None:
                after = latest - delay_ms if before is None else max(before, latest - delay_ms)
            first_open = None if before is None else before // slide_ms + 1
            newest = _write_steps(batch, root, batch_id, first_open, slide_ms, n, behavior)
            if newest is not None:
                live[batch_id] = newest
            kept = [(i, m) for i, m in live.items() if m >= after // slide_ms - n]
            spark.createDataFrame([(after, kept)], PROGRESS).coalesce(1).write.mode("overwrite").parquet(
                f"{root}/progress/batch_id={batch_id}"
            )
            if after is None or (before is not None and after // slide_ms <= before // slide_ms):
                return
            counts = closed_counts(spark, root, list(live), first_open, after // slide_ms, n).withColumn("slide", F.lit(slide_ms).cast("long"))
            if keep_counts:
                counts.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")
                counts = spark.read.parquet(f"{root}/counts/batch_id={batch_id}")
            boards = nest_boards(top_items(_each_window(counts), n_top))
            boards.select(
                "windowend", board_message().alias("value"), F.lit(batch_id).cast("long").alias("batch_id"), "board"
            ).write.mode("overwrite").parquet(f"{root}/boards/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return run


def board_trigger(
    root: str,
    n: int = BOARD_SIZE,
    delay_ms: int = 0,
    size_ms: int = MS_PER_HOUR,
    slide_ms: int = MS_PER_MINUTE,
    behavior: str = PAGE_VIEW,
    keep_counts: bool = False,
):
    """The per-trigger work of the board stream, for use inside another ``foreachBatch``."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    return _per_batch(root, n, delay_ms, size_ms, slide_ms, behavior, keep_counts)


def start_step_board_stream(
    events: DataFrame,
    root: str,
    checkpoint: str,
    n: int = BOARD_SIZE,
    delay_ms: int = 0,
    size_ms: int = MS_PER_HOUR,
    slide_ms: int = MS_PER_MINUTE,
    behavior: str = PAGE_VIEW,
    keep_counts: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the board stream; boards land under ``root/boards/batch_id=<id>``.

    With ``keep_counts`` the closed windows' item counts are kept too, under
    ``root/counts``, one row for a run of windows in which an item has the same count.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _per_batch(root, n, delay_ms, size_ms, slide_ms, behavior, keep_counts)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_boards(spark: SparkSession, root: str) -> DataFrame:
    """Published boards: ``windowend, value, batch_id, board``; no rows before any window closed."""
    if not is_folder(spark, f"{root}/boards"):
        schema = T.StructType([T.StructField("windowend", T.LongType()), T.StructField("value", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("board", T.ArrayType(BOARD_ENTRY))])
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/boards")


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published window counts: ``itemid, windowend, count``."""
    if not is_folder(spark, f"{root}/counts"):
        return spark.createDataFrame([], "itemid long, windowend long, count long")
    return _each_window(spark.read.parquet(f"{root}/counts"))


def read_watermark(spark: SparkSession, root: str):
    """The watermark after the last trigger, or None before any."""
    try:
        return spark.read.parquet(f"{root}/progress").agg(F.max("watermark")).collect()[0][0]
    except AnalysisException:
        return None
