"""Carts that were never bought, reported by a stream once their time is over.

Each trigger appends the carts and purchases it brings to a table of its own.
A cart of time ``t`` is due at ``t + wait``. A trigger that moves the watermark
from ``w0`` to ``w1`` judges the carts due in ``(w0, w1]``, so each is judged
once, with all purchases that have arrived by then. The watermark is the latest
event time of any behavior. A cart that arrives after it was due is left out.

Only tables with events later than ``w0 - wait`` are read, whatever the age of
the stream. A trigger's record names them and the watermark, and is all that the
next trigger needs to know. Everything a trigger writes stands under its own id
and replaces an earlier attempt, so a restart neither loses nor repeats a cart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.times import MS_PER_DAY, floor_div
from clickpulse.sources.tables import delete_folder, is_folder

REPORT = "userid long, itemid long, timestamp long, due long"
RECORD = "watermark long, live array<struct<trigger:long,newest:long>>"


def unsettled(carts: DataFrame, purchases: DataFrame, wait_ms: int) -> DataFrame:
    """The distinct carts (``userid, itemid, timestamp``) without a purchase less than ``wait_ms`` later.

    Time is cut into slots of ``wait_ms``. A purchase that settles a cart lies in
    the cart's slot or the next one, so the last purchase of the one and the
    first of the other decide, however many there are.
    """
    item = ["userid", "itemid", "slot"]
    slot = floor_div(F.col("timestamp"), wait_ms).alias("slot")
    bought = purchases.groupBy("userid", "itemid", slot).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    here = F.struct(F.col("slot"), F.col("last"), F.lit(None).cast("long").alias("next"))
    before = F.struct((F.col("slot") - 1).alias("slot"), F.lit(None).cast("long").alias("last"), F.col("first").alias("next"))
    near = (
        bought.select("userid", "itemid", F.inline(F.array(here, before)))
        .groupBy(*item)
        .agg(F.max("last").alias("last"), F.min("next").alias("next"))
    )
    settled = F.coalesce(F.col("last") >= F.col("timestamp"), F.lit(False)) | F.coalesce(
        F.col("next") < F.col("timestamp") + wait_ms, F.lit(False)
    )
    return carts.select("userid", "itemid", "timestamp", slot).distinct().join(near, item, "left").where(~settled).drop("slot", "last", "next")


def _record(spark: SparkSession, root: str, trigger: int) -> tuple[int | None, dict[int, int]]:
    """The watermark after a trigger, and the newest event time of each table still of use."""
    path = f"{root}/progress/trigger={trigger}"
    if not is_folder(spark, path):
        return None, {}
    row = spark.read.schema(RECORD).parquet(path).first()
    return row.watermark, {table.trigger: table.newest for table in row.live}


def _per_trigger(root: str, wait_ms: int):
    written: set[int] = set()

    def run(batch: DataFrame, trigger: int) -> None:
        spark = batch.sparkSession
        before, live = _record(spark, root, trigger - 1)
        for old in written - live.keys() - {trigger}:
            delete_folder(spark, f"{root}/steps/trigger={old}")
            written.remove(old)

        everything, steps = Observation(), Observation()
        known = F.col("behavior").isin("cart", "buy") & (F.col("userid") != 0) & (F.col("itemid") != 0)
        (
            batch.observe(everything, F.max("timestamp").alias("latest"))
            .where(known)
            .observe(steps, F.max("timestamp").alias("latest"))
            .select("userid", "itemid", "timestamp", "behavior")
            .sortWithinPartitions("timestamp")
            .write.mode("overwrite")
            .parquet(f"{root}/steps/trigger={trigger}")
        )
        written.add(trigger)
        times = [t for t in (before, everything.get["latest"]) if t is not None]
        after = max(times) if times else None
        if steps.get["latest"] is not None:
            live[trigger] = steps.get["latest"]

        if after is not None and after != before and live:
            events = spark.read.parquet(*[f"{root}/steps/trigger={t}" for t in sorted(live)])
            if before is not None:
                events = events.where(F.col("timestamp") > before - wait_ms)
            due = events.where((F.col("behavior") == "cart") & (F.col("timestamp") <= after - wait_ms))
            found = unsettled(due, events.where("behavior = 'buy'"), wait_ms)
            report = found.withColumn("due", F.col("timestamp") + wait_ms)
            report.write.mode("overwrite").parquet(f"{root}/report/trigger={trigger}")
        kept = [(t, newest) for t, newest in live.items() if newest > after - wait_ms]
        record = spark.createDataFrame([(after, kept)], RECORD)
        record.coalesce(1).write.mode("overwrite").parquet(f"{root}/progress/trigger={trigger}")

    return run


def start_abandoned_carts(events: DataFrame, root: str, checkpoint: str, wait_ms: int = MS_PER_DAY, processing_time: str | None = None) -> StreamingQuery:
    """Starts the stream; reports land below ``root``. Without ``processing_time`` it ends when all events are read."""
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_per_trigger(root, wait_ms))
    return writer.trigger(**trigger).start()


def read_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """``userid, itemid, timestamp, due`` of every cart reported so far."""
    if not is_folder(spark, f"{root}/report"):
        return spark.createDataFrame([], REPORT)
    return spark.read.schema(REPORT).parquet(f"{root}/report").select("userid", "itemid", "timestamp", "due")
