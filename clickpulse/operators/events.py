"""Row-level operators on typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.times import month_of, year_of
from clickpulse.schemas import EVENT_COLUMNS, PAGE_VIEW


def project_events(df: DataFrame) -> DataFrame:
    """The five event columns in wire order, typed as on the wire."""
    return df.select(
        F.col("userid").cast("long"),
        F.col("itemid").cast("long"),
        F.col("categoryid").cast("long"),
        F.col("behavior").cast("string"),
        F.col("timestamp").cast("long"),
    )


def with_behavior(df: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Rows whose behavior equals ``behavior`` exactly.

    The match is case-sensitive, untrimmed and without Unicode folding, so
    ``PV``, `` pv`` or full-width letters are not page views.
    """
    return df.where(F.col("behavior") == F.lit(behavior))


def page_views(df: DataFrame) -> DataFrame:
    """Page-view events, matched exactly as the leaderboard does."""
    return with_behavior(df, PAGE_VIEW)


def with_year_month(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Adds the UTC ``year`` and ``month`` (INT) of the event time."""
    return df.withColumn("year", year_of(ts)).withColumn("month", month_of(ts))
