"""Reproducible synthetic events and weighted labels.

Every random draw is a hash, never a generator: for a text key ``k`` the
uniform ``u`` in [0, 1) is the first 32 bits (8 hex digits) of ``md5(k)`` read
as an unsigned integer, divided by 2^32. Keys are ``'<seed>:<column>:<id>'``,
so a row's values depend only on the seed and its id, never on how Spark splits
the work, and the draws can be reproduced in any SQL engine with ``md5``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The project's sample shape: behavior weights, in order, and id pools.
BEHAVIOR_WEIGHTS = (("pv", 8), ("fav", 2), ("cart", 3), ("buy", 1))
USER_POOL = (100, 10_000, 20_000)  # pool size, lowest id, one past the highest
ITEM_POOL = (10, 10_000, 110_000)
CATEGORY_POOL = (5, 10_000, 60_000)
EVENT_SPACING_MS = 10_000
TWO_32 = 1 << 32


def hash32(seed: int, column: str, key: Column) -> Column:
    """The first 32 bits of ``md5('<seed>:<column>:<key>')`` as a BIGINT."""
    text = F.concat(F.lit(f"{seed}:{column}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform(seed: int, column: str, key: Column) -> Column:
    """A uniform draw in [0, 1) for ``key``."""
    return hash32(seed, column, key) / F.lit(float(TWO_32))


def weighted_label(
    ids: Column,
    weights: Sequence[tuple[str, int]] = BEHAVIOR_WEIGHTS,
    seed: int = 42,
    column: str = "behavior",
) -> Column:
    """The first label whose running weight total is strictly above ``u * total``.

    Zero weights are skipped; a negative weight is an error. With integer
    weights the comparison is done exactly in integers.
    """
    if any(w < 0 for _, w in weights):
        raise ValueError("label weights must not be negative")
    kept = [(label, w) for label, w in weights if w > 0]
    if not kept:
        raise ValueError("at least one label needs a positive weight")
    total = sum(w for _, w in kept)
    h = hash32(seed, column, ids)
    exact = all(isinstance(w, int) for _, w in kept)
    expr = None
    running = 0
    for label, w in kept:
        running += w
        cond = (F.lit(running * TWO_32) > h * F.lit(total)) if exact else (
            F.lit(float(running)) > uniform(seed, column, ids) * F.lit(float(total))
        )
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(kept[-1][0]))


def pool_draw(ids: Column, seed: int, column: str, pool: tuple[int, int, int]) -> Column:
    """An id from a pool of ``size`` values drawn with replacement from ``[lo, hi)``.

    The row picks a slot uniformly; the slot's value is itself a hashed draw,
    so the pool never needs to be built or joined.
    """
    size, lo, hi = pool
    slot = F.floor(uniform(seed, column, ids) * F.lit(size)).cast("long")
    value = F.floor(uniform(seed, f"{column}_pool", slot) * F.lit(hi - lo)).cast("long")
    return value + F.lit(lo)


def labelled_ids(spark: SparkSession, n: int, weights=BEHAVIOR_WEIGHTS, seed: int = 42, column: str = "behavior") -> DataFrame:
    """``id, label`` for ids ``0 .. n-1``."""
    ids = spark.range(0, n)
    return ids.select("id", weighted_label(F.col("id"), weights, seed, column).alias("label"))


def synthetic_events(spark: SparkSession, n: int, start_ms: int, seed: int = 42) -> DataFrame:
    """``id, userid, itemid, categoryid, behavior, timestamp`` for ids ``0 .. n-1``.

    One event every ten seconds from ``start_ms``; a time beyond BIGINT fails
    the job. Category is drawn independently of item.
    """
    i = F.col("id")
    return spark.range(0, n).select(
        "id",
        pool_draw(i, seed, "userid", USER_POOL).alias("userid"),
        pool_draw(i, seed, "itemid", ITEM_POOL).alias("itemid"),
        pool_draw(i, seed, "categoryid", CATEGORY_POOL).alias("categoryid"),
        weighted_label(i, BEHAVIOR_WEIGHTS, seed, "behavior").alias("behavior"),
        (F.lit(int(start_ms)) + i * F.lit(EVENT_SPACING_MS)).alias("timestamp"),
    )
