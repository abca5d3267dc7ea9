"""Reports on what shoppers do, over the behavior events of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import recommend, shoppers
from clickpulse.sources import tables


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's visits, separated by half an hour without an event."""
    return shoppers.user_sessions(tables.behavior_events(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each category view, then put in the cart, then buy."""
    return shoppers.conversion_funnel(tables.behavior_events(spark, folder))


def also_viewed(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items most often viewed together with each item."""
    return shoppers.also_viewed(tables.behavior_events(spark, folder))


def recommend_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ten items for each user, learned from all their events but the last."""
    _, events = recommend.split_last_events(recommend.known_events(tables.behavior_events(spark, folder)))
    return recommend.recommend(events)


def recommendation_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How often the ten items hold what users did last, beside the ten most popular items."""
    last, events = recommend.split_last_events(recommend.known_events(tables.behavior_events(spark, folder)))
    return recommend.hit_shares(recommend.recommend(events), last, events)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who first came in a given week return in each later week."""
    return shoppers.user_retention(tables.behavior_events(spark, folder))
