"""Approximate hot items with bounded count error, for very large catalogues.

Exact counts are kept only for each minute's heavy and leading items; the rest
are bounded from above. The guarantee is exact, and the work per minute is
bounded by the error allowance rather than by the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.times import MS_PER_MINUTE, bucket_floor
from clickpulse.operators.ranking import BOARD_SIZE, top_items


def _weighted_segments(panes: DataFrame, value: str, n: int, parts: int) -> DataFrame:
    """Per item, the sum of ``value`` over its panes in each sliding window.

    Returns ``itemid, _end, _sum`` for every window end holding at least one
    of the item's panes, via running sums of steps (as for exact counts), with
    a second running sum counting panes so that sums of zero or below still
    mark a present item.
    """
    steps = panes.select(
        "itemid",
        F.explode(
            F.array(
                F.struct((F.col("_pane") + 1).alias("t"), F.col(value).alias("d"), F.lit(1).alias("k")),
                F.struct((F.col("_pane") + 1 + n).alias("t"), (-F.col(value)).alias("d"), F.lit(-1).alias("k")),
            )
        ).alias("_s"),
    ).select("itemid", "_s.t", "_s.d", "_s.k").repartition(parts, "itemid")
    w = Window.partitionBy("itemid").orderBy("t")
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seg = steps.select(
        "itemid",
        "t",
        F.sum("d").over(upto).alias("_sum"),
        F.sum("k").over(upto).alias("_panes"),
        F.lead("t").over(w).alias("_next"),
    ).where((F.col("_panes") > 0) & (F.col("_next") > F.col("t")))
    return seg.select("itemid", F.explode(F.sequence(F.col("t"), F.col("_next") - 1)).alias("_end"), "_sum")


def pruned_top_items(
    page_views: DataFrame,
    n: int = BOARD_SIZE,
    size_ms: int = 3_600_000,
    slide_ms: int = MS_PER_MINUTE,
    inverse_error: int = 1000,
) -> DataFrame:
    """``rank, itemid, count, windowend``: top ``n`` items per window with error at most ``V / inverse_error``.

    Each minute keeps exact counts only for its heavy items (more than
    ``1 / inverse_error`` of the minute's views) and its own top ``n``; every
    other (item, minute) count is replaced by its upper bound, the minute's
    views divided by ``inverse_error``. An item's estimate in a window,
    computed exactly in integers, is therefore never below its true count and
    never above it by more than the window's views divided by
    ``inverse_error``. Kept rows per minute are bounded by ``inverse_error +
    n`` whatever the catalogue size.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    k = int(inverse_error)
    per_window = size_ms // slide_ms
    parts = int(page_views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    panes = page_views.groupBy(bucket_floor("timestamp", slide_ms).alias("_pane"), "itemid").agg(
        F.count(F.lit(1)).alias("_c")
    )
    minute_views = panes.groupBy("_pane").agg(F.sum("_c").alias("_v"))
    ranked = Window.partitionBy("_pane").orderBy(F.col("_c").desc(), F.col("itemid").asc())
    leaders = panes.withColumn("_r", F.row_number().over(ranked)).where(F.col("_r") <= n).select("_pane", "itemid")
    with_views = panes.join(minute_views, "_pane")
    heavy = with_views.where(F.col("_c") * F.lit(k) > F.col("_v")).select("_pane", "itemid")
    kept = (
        heavy.unionByName(leaders)
        .distinct()
        .join(with_views, ["_pane", "itemid"])
        .select("_pane", "itemid", (F.col("_c") * F.lit(k) - F.col("_v")).alias("_w"))
    )
    sums = _weighted_segments(kept, "_w", per_window, parts)
    # Views per window: minute totals spread over their windows and summed,
    # one small row per minute, aggregated in parallel by window end.
    window_views = (
        minute_views.select(
            F.explode(F.sequence(F.col("_pane") + 1, F.col("_pane") + per_window)).alias("_end"), "_v"
        )
        .groupBy("_end")
        .agg(F.sum("_v").alias("_V"))
    )
    estimates = sums.join(window_views, "_end").select(
        "itemid",
        (F.col("_end") * F.lit(slide_ms)).alias("windowend"),
        F.floor((F.col("_sum") + F.col("_V")) / F.lit(k)).cast("long").alias("count"),
    )
    return top_items(estimates, n)
