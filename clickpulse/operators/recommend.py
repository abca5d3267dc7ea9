"""Items to recommend to each user, learned from what users did before.

What a user does next is taken as a mixture of three habits: coming back to an
item, picking one from a category they like as others do, and picking any
popular item. Users are described by their items and categories, items by how
popular they are in their category and overall. How much each habit counts is
learned by expectation maximization, from events that the counts leave out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.joins import broadcast_if_small
from clickpulse.schemas import OTHER_BEHAVIORS, PAGE_VIEW
from clickpulse.session import new_run_dir

LIST_SIZE = 10
HABITS = ("again", "taste", "popular")
LEARNING_STEPS = 15


def _beside_last(events: DataFrame) -> DataFrame:
    """The events with their user's last one in ``last``, and ``earlier``: whether they are another one.

    The last event has the largest time, then the largest item, then the last
    behavior in text order. One without time or category is not told from others.
    """
    parts = ["timestamp", "itemid", "behavior", "categoryid"]
    last = F.max(F.struct(*parts)).over(Window.partitionBy("userid"))
    same = " AND ".join(f"{part} = last.{part}" for part in parts)
    return events.select("userid", *parts).withColumn("last", last).withColumn("earlier", F.expr(f"NOT coalesce(userid IS NOT NULL AND {same}, false)"))


def split_last_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every user's last event, and all the others. Repeated rows count once."""
    last = events.groupBy("userid").agg(F.max(F.struct("timestamp", "itemid", "behavior", "categoryid")).alias("last")).select("userid", "last.*")
    return last, _beside_last(events).where("earlier").drop("last", "earlier")


def known_events(events: DataFrame) -> DataFrame:
    """Distinct events of known users and items with one of the four behaviors."""
    known = F.col("behavior").isin(PAGE_VIEW, *OTHER_BEHAVIORS) & (F.col("userid") != 0) & (F.col("itemid") != 0)
    # Dealt by user, as all that follows looks at users.
    return events.where(known).select("userid", "itemid", "categoryid", "behavior", "timestamp").repartition("userid").distinct()


def _event_counts(events: DataFrame) -> DataFrame:
    """``userid, itemid, categoryid, n, earlier, newest``: events of each user with each item.

    ``earlier`` leaves out the user's last event, ``newest`` marks the row that has it.
    """
    newest = F.expr("itemid <=> last.itemid AND categoryid <=> last.categoryid")
    return _beside_last(events).groupBy("userid", "itemid", "categoryid").agg(F.count("*").alias("n"), F.count_if("earlier").alias("earlier"), F.bool_or(newest).alias("newest"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once, so that what reads them several times doesn't work them out again."""
    folder = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


@dataclass(frozen=True)
class Tastes:
    """Counts of users and items, kept as tables.

    ``items`` has ``itemid, category, in_category, overall`` (shares of all
    events), ``pairs`` ``userid, itemid, category, again`` and ``users``
    ``userid, category, liking`` (shares of the user's events).
    """

    items: DataFrame
    pairs: DataFrame
    users: DataFrame

    @staticmethod
    def count(counts: DataFrame) -> Tastes:
        """From rows of ``userid, itemid, categoryid, n``."""
        # An item is filed under the category it has most often.
        placed = counts.groupBy("itemid", "categoryid").agg(F.sum("n").alias("n"))
        items = _stored(placed.groupBy("itemid").agg(F.max_by("categoryid", F.struct("n", "categoryid")).alias("category"), F.sum("n").alias("n")), "items")
        categories = items.groupBy("category").agg(F.sum("n").alias("all"))
        total = items.agg(F.sum("n")).scalar()
        shares = items.join(categories, "category").select("itemid", "category", (F.col("n") / F.col("all")).alias("in_category"), (F.col("n") / total).alias("overall"))
        own = counts.repartition("userid").groupBy("userid", "itemid").agg(F.sum("n").alias("n")).withColumn("all", F.sum("n").over(Window.partitionBy("userid")))
        liking = F.sum("n").over(Window.partitionBy("userid", "category")) / F.col("all")
        filed = own.join(broadcast_if_small(items.select("itemid", "category")), "itemid")
        pairs = _stored(filed.select("userid", "itemid", "category", (F.col("n") / F.col("all")).alias("again"), liking.alias("liking")), "pairs")
        return Tastes(_stored(shares, "shares"), pairs, _stored(pairs.select("userid", "category", "liking").distinct(), "users"))

    def habits(self, wanted: DataFrame) -> DataFrame:
        """Rows of ``userid, itemid`` with how likely each habit makes them."""
        liking = wanted.join(self.items, "itemid").join(self.users, ["userid", "category"], "left")
        return liking.join(self.pairs.drop("category", "liking"), ["userid", "itemid"], "left").select(
            "userid",
            "itemid",
            F.coalesce("again", F.lit(0.0)).alias("again"),
            (F.coalesce("liking", F.lit(0.0)) * F.col("in_category")).alias("taste"),
            F.col("overall").alias("popular"),
        )


def learn_weights(events: DataFrame, steps: int = LEARNING_STEPS) -> dict[str, float]:
    """How much each habit counts, from users' last events and the counts of all others."""
    return _weights(_stored(_event_counts(events), "counts"), steps)


def _weights(counts: DataFrame, steps: int = LEARNING_STEPS) -> dict[str, float]:
    others = counts.where("earlier > 0").select("userid", "itemid", "categoryid", F.col("earlier").alias("n"))
    seen = _stored(Tastes.count(others).habits(counts.where("newest").select("userid", "itemid")), "habits")
    weights = dict.fromkeys(HABITS, 1 / len(HABITS))
    for _ in range(steps):
        parts = {habit: F.col(habit) * weights[habit] for habit in HABITS}
        whole = sum(parts.values())
        row = seen.agg(*[F.avg(part / whole).alias(habit) for habit, part in parts.items()]).first()
        if row.popular is None:
            break
        weights = row.asDict()
    return weights


def recommend(events: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """The ``n`` most likely next items of every user: ``userid, rank, itemid, score``.

    Items that a user knows already may come again. Only those, the first items
    of the ``n`` categories whose first item suits the user best and the first
    ``n`` of all can be among the best, so no user is compared with all items.
    """
    counts = _stored(_event_counts(events), "counts")
    weights, tastes = _weights(counts), Tastes.count(counts)
    again, taste, popular = (weights[habit] for habit in HABITS)
    by_category = Window.partitionBy("category").orderBy(F.desc("in_category"), "itemid")
    leading = _stored(tastes.items.withColumn("place", F.row_number().over(by_category)).where(F.col("place") <= n), "leading")
    best = tastes.items.orderBy(F.desc("overall"), "itemid").limit(n).agg(F.collect_list(F.struct("itemid", (F.col("overall") * popular).alias("score")))).scalar()

    liked = F.col("liking") * F.col("in_category") * taste + F.col("overall") * popular
    known = tastes.pairs.join(broadcast_if_small(tastes.items.drop("category")), "itemid")
    # The item at a place of a user's category has all before it there ahead, and the first of each better category.
    by_user = Window.partitionBy("userid").orderBy(liked.desc(), "itemid")
    firsts = tastes.users.join(broadcast_if_small(leading.where("place = 1").drop("place")), "category")
    categories = firsts.withColumn("turn", F.row_number().over(by_user)).where(F.col("turn") <= n).select("userid", "category", "liking", "turn")
    fresh = categories.join(broadcast_if_small(leading), "category").where(F.col("turn") + F.col("place") <= n + 1)
    found = [
        known.select("userid", "itemid", (F.col("again") * again + liked).alias("score")),
        fresh.select("userid", "itemid", liked.alias("score")),
        tastes.users.select("userid").distinct().select("userid", F.inline(best)),
    ]
    # An item found in several ways has its full score in the first of them, which is the highest.
    scored = found[0].unionByName(found[1]).unionByName(found[2]).repartition("userid").groupBy("userid", "itemid").agg(F.max("score").alias("score"))
    order = Window.partitionBy("userid").orderBy(F.desc("score"), "itemid")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("userid", "rank", "itemid", "score")


def hit_shares(recommended: DataFrame, last: DataFrame, events: DataFrame, n: int = LIST_SIZE) -> DataFrame:
    """``users, hit_share, popular_hit_share``: how many last events the lists hold.

    The second share is what everyone would get from the ``n`` items with most ``events``.
    """
    best = events.groupBy("itemid").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "itemid").limit(n)
    held = last.join(events.select("userid").distinct(), "userid").select("userid", "itemid")
    hits = recommended.select("userid", "itemid", F.lit(1).alias("hit"))
    popular = best.select("itemid", F.lit(1).alias("popular"))
    return held.join(hits, ["userid", "itemid"], "left").join(popular, "itemid", "left").agg(
        F.count("*").alias("users"),
        (F.count("hit") / F.count("*")).alias("hit_share"),
        (F.count("popular") / F.count("*")).alias("popular_hit_share"),
    )
