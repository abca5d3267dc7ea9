"""What shoppers do over time: visits, steps towards a purchase, and items viewed together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.times import MS_PER_DAY, MS_PER_MINUTE, floor_div
from clickpulse.schemas import PAGE_VIEW

SESSION_GAP = 30 * MS_PER_MINUTE
# Items of one basket that are paired within one group of a join.
BASKET_BLOCK = 256


def user_sessions(events: DataFrame, gap_ms: int = SESSION_GAP) -> DataFrame:
    """Visits of known users, which end where ``gap_ms`` pass without an event.

    Returns ``userid, session_start, session_end, events, items, page_views,
    buys``. Events of one user and one slot of ``gap_ms`` are always in one
    session. They are added up first, so only a user's slots are put in order,
    of which there are at most as many as the covered time holds.
    """
    known = events.where("userid != 0")
    slots = known.groupBy("userid", floor_div(F.col("timestamp"), gap_ms).alias("slot"), "itemid").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count("*").alias("events"),
        F.count_if(F.col("behavior") == PAGE_VIEW).alias("page_views"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
    )
    spans = slots.groupBy("userid", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("userid").orderBy("slot")
    # No gap can be told before the first slot, or across more time than a BIGINT holds.
    pause = F.try_subtract(F.col("first"), F.lag("last").over(in_order))
    starts = spans.select("userid", "slot", F.when(F.coalesce(pause >= gap_ms, F.lit(True)), F.col("first")).alias("start"))
    session = F.last("start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    sessions = starts.select("userid", "slot", session.alias("session_start"))
    return (
        slots.join(sessions, ["userid", "slot"])
        .groupBy("userid", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
            F.count_distinct("itemid").alias("items"),
            F.sum("page_views").alias("page_views"),
            F.sum("buys").alias("buys"),
        )
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """How many users view, then put in the cart, then buy, per category.

    Returns ``categoryid, viewers, carters, buyers``. The earliest view, the
    earliest cart from then on and the latest purchase decide for each user. All
    three are found by aggregates that combine before they shuffle.
    """
    def when(behavior: str) -> Column:
        return F.when(F.col("behavior") == behavior, F.col("timestamp"))

    user = ["categoryid", "userid"]
    steps = events.where("userid != 0").where(F.col("behavior").isin(PAGE_VIEW, "cart", "buy"))
    reached = (
        steps.groupBy(*user)
        .agg(F.min(when(PAGE_VIEW)).alias("viewed"), F.max(when("buy")).alias("bought"))
        .where(F.col("viewed").isNotNull())
    )
    carts = (
        steps.where("behavior = 'cart'")
        .join(reached.select(*user, "viewed"), user)
        .where("timestamp >= viewed")
        .groupBy(*user)
        .agg(F.min("timestamp").alias("carted"))
    )
    return (
        reached.join(carts, user, "left")
        .groupBy("categoryid")
        .agg(
            F.count("*").alias("viewers"),
            F.count("carted").alias("carters"),
            F.count_if(F.col("bought") >= F.col("carted")).alias("buyers"),
        )
    )


def also_viewed(events: DataFrame, n: int = 10, block: int = BASKET_BLOCK) -> DataFrame:
    """The ``n`` items most often viewed by the same users on the same day, for each item.

    Returns ``itemid, rank, other_itemid, together``; ties go to the smaller
    item id. A basket is what one user views on one UTC day. Large baskets are
    cut into blocks of about ``block`` items, and every two blocks are paired in
    a group of their own, so that no task gets all pairs of a heavy user.
    """
    views = events.where((F.col("behavior") == PAGE_VIEW) & (F.col("userid") != 0) & (F.col("itemid") != 0))
    baskets = views.select("userid", floor_div(F.col("timestamp"), MS_PER_DAY).alias("day"), "itemid").distinct()
    large = baskets.groupBy("userid", "day").agg(F.count("*").alias("size")).where(F.col("size") > block)
    blocks = F.coalesce(F.ceil(F.col("size") / block), F.lit(1))
    dealt = baskets.join(large, ["userid", "day"], "left").select(
        "userid", "day", "itemid", blocks.alias("blocks"), F.pmod(F.xxhash64("itemid"), blocks).alias("own")
    )
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = dealt.select("userid", "day", F.col("itemid").alias("a"), F.col("own").alias("i"), others.alias("j"))
    right = dealt.select("userid", "day", F.col("itemid").alias("b"), others.alias("i"), F.col("own").alias("j"))
    pairs = left.join(right, ["userid", "day", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("together"))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "together")
    best = Window.partitionBy("itemid").orderBy(F.desc("together"), "other_itemid")
    ranked = both.select(F.col("pair.a").alias("itemid"), F.col("pair.b").alias("other_itemid"), "together")
    return ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select("itemid", "rank", "other_itemid", "together")


def user_retention(events: DataFrame) -> DataFrame:
    """How many of the users who first came in a week return in each later one.

    Returns ``cohort, weeks_later, cohort_users, active_users``. Weeks start on
    Monday, 00:00 UTC, and are named by that instant. Events are first reduced to
    the weeks in which each user was active.
    """
    # 1970-01-01 was a Thursday.
    to_monday = 3 * MS_PER_DAY
    week = floor_div(F.col("timestamp") + to_monday, 7 * MS_PER_DAY).alias("week")
    active = events.where("userid != 0 AND timestamp != 0").select("userid", week).distinct()
    first = active.groupBy("userid").agg(F.min("week").alias("first"))
    counts = active.join(first, "userid").groupBy("first", "week").agg(F.count("*").alias("active_users"))
    cohorts = first.groupBy("first").agg(F.count("*").alias("cohort_users"))
    return counts.join(cohorts, "first").select(
        (F.col("first") * (7 * MS_PER_DAY) - to_monday).alias("cohort"),
        (F.col("week") - F.col("first")).alias("weeks_later"),
        "cohort_users",
        "active_users",
    )
