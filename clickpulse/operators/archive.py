"""Operators on archived events (the five event fields plus ``job_start``, ``year``, ``month``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.times import day_start
from clickpulse.schemas import EVENT_COLUMNS, OTHER_BEHAVIORS, PAGE_VIEW
from clickpulse.sources.lake import archive_directory


def layout_counts(events: DataFrame, prefix: str, job_start: int) -> DataFrame:
    """``directory, events``: how many events each archive folder of a run receives."""
    return events.groupBy(archive_directory(prefix, job_start).alias("directory")).agg(
        F.count(F.lit(1)).alias("events")
    )


def month_counts(archived: DataFrame) -> DataFrame:
    """``job_start, year, month, events, page_views`` per archive partition."""
    return archived.groupBy("job_start", "year", "month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == F.lit(PAGE_VIEW)).cast("long").alias("page_views"),
    )


def run_rows(archived: DataFrame, job_start: int | None = None) -> DataFrame:
    """The rows of one run (default the newest), every copy kept.

    With no run given the newest is found by a scalar subquery inside the same
    plan, so the archive is not scanned on the driver's behalf first.
    """
    run = F.lit(int(job_start)) if job_start is not None else archived.agg(F.max("job_start")).scalar()
    return archived.where(F.col("job_start") == run)


def run_overlap(archived: DataFrame) -> DataFrame:
    """Events archived by more than one run.

    Two aggregations, both combined map-side before they shuffle: copies per
    ``(event, run)``, then runs per event. An event repeated a great many times
    therefore never reaches one task as raw rows.
    """
    per_run = archived.groupBy(*EVENT_COLUMNS, "job_start").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_run.groupBy(*EVENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).cast("int").alias("runs"),
            F.min("job_start").alias("first_run"),
            F.max("job_start").alias("last_run"),
            F.sum("_copies").cast("long").alias("copies"),
        )
        .where(F.col("runs") >= 2)
    )


def without_replays(archived: DataFrame) -> DataFrame:
    """``*event fields, copies``: events of all runs, those that a later run archived again counted once.

    An event that a run holds several times was delivered several times, so each
    is kept as often as it occurs in the run that holds it most often.
    """
    per_run = archived.groupBy(*EVENT_COLUMNS, "job_start").agg(F.count("*").alias("_copies"))
    return per_run.groupBy(*EVENT_COLUMNS).agg(F.max("_copies").alias("copies"))


def repeated(events: DataFrame) -> DataFrame:
    """Every event as many times as its ``copies`` say."""
    return events.select(*EVENT_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*EVENT_COLUMNS)


def daily_totals(events: DataFrame) -> DataFrame:
    """``day, itemid, events, page_views, favs, carts, buys, users`` of events with ``copies``.

    ``day`` is the start of a UTC day in epoch ms.
    """
    def copies_of(behavior: str):
        return F.sum(F.when(F.col("behavior") == behavior, F.col("copies")).otherwise(0))

    return events.groupBy(day_start().alias("day"), "itemid").agg(
        F.sum("copies").alias("events"),
        copies_of(PAGE_VIEW).alias("page_views"),
        *[copies_of(behavior).alias(f"{behavior}s") for behavior in OTHER_BEHAVIORS],
        F.count_distinct("userid").alias("users"),
    )
