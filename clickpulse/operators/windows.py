"""Sliding event-time window counts.

Windows are ``size`` long, start every ``slide``, are aligned to epoch 0 and
half-open ``[start, end)``. An event at ``t`` ms lies in the ``size / slide``
windows whose end is ``(floor(t / slide) + k) * slide`` for ``k = 1 .. size /
slide``. Counts are plain row counts: repeated rows count each time, and no
zero count is ever produced.

Two plan shapes compute the same table:

* *direct*: every event is expanded into its windows and counted with one
  partial + final hash aggregation (one shuffle of per-task distinct
  ``(key, window)`` pairs);
* *panes*: events are first counted per ``(key, slide bucket)``, and only those
  pane counts are expanded and summed. That adds one shuffle of pane rows but
  cuts the expansion from once per event to once per pane, which pays when keys
  get several events per slide, as the hottest items do at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.times import MS_PER_HOUR, MS_PER_MINUTE, bucket_floor

HOUR = MS_PER_HOUR
MINUTE = MS_PER_MINUTE


def windows_per_event(size_ms: int, slide_ms: int) -> int:
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_ms // slide_ms


def _window_end_buckets(bucket: str, n: int):
    return F.explode(F.sequence(F.col(bucket) + F.lit(1), F.col(bucket) + F.lit(n)))


def _segment_counts(pane_counts: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Window counts from pane counts through constant-count segments.

    A pane at bucket ``b`` with ``c`` rows adds ``c`` to the windows ending at
    buckets ``b+1 .. b+n``: a step of ``+c`` at ``b+1`` and ``-c`` at
    ``b+1+n``. A running sum of the steps, per key in bucket order, gives
    segments ``[t, next)`` over which the count is constant; each segment is
    then spread over its window ends, so every ``(key, window)`` row comes out
    exactly once and no aggregation over the expanded rows is needed.

    The running sum is partitioned by key, but rows per key are bounded by
    twice the number of slide buckets in the data's time span, however many
    events the key has, because panes are counted (and combined map-side)
    before anything moves.
    """
    steps = pane_counts.select(
        *keys,
        F.explode(
            F.array(
                F.struct((F.col("_bucket") + 1).alias("t"), F.col("_n").alias("d")),
                F.struct((F.col("_bucket") + 1 + n).alias("t"), (-F.col("_n")).alias("d")),
            )
        ).alias("_s"),
    ).select(*keys, "_s.t", "_s.d")
    # Few step rows spread into many window rows: keep the full partition
    # count instead of letting the small step shuffle be coalesced.
    parts = int(pane_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = steps.repartition(parts, *keys)
    w = Window.partitionBy(*keys).orderBy("t")
    segments = steps.select(
        *keys,
        "t",
        F.sum("d").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_count"),
        F.lead("t").over(w).alias("_next"),
    ).where((F.col("_count") > 0) & (F.col("_next") > F.col("t")))
    return segments.select(*keys, F.col("t").alias("_first"), (F.col("_next") - 1).alias("_last"), F.col("_count").alias("count"))


def _pane_counts(events: DataFrame, keys: list[str], slide_ms: int, ts: str) -> DataFrame:
    slim = events.select(*keys, bucket_floor(ts, slide_ms).alias("_bucket")).where(F.col("_bucket").isNotNull())
    return slim.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))


def runs_by_block(
    events: DataFrame, keys: Sequence[str] = ("itemid",), size_ms: int = HOUR, slide_ms: int = MINUTE, ts: str = "timestamp"
) -> DataFrame:
    """``_block, *keys, _from, _to, count``: runs of windows in which a key has the same count.

    ``_from`` and ``_to`` number the first and last window end in slides. Runs are
    cut at the borders of blocks of windows, and each block is in one task whole.
    """
    n = windows_per_event(size_ms, slide_ms)
    runs = _segment_counts(_pane_counts(events, list(keys), slide_ms, ts), list(keys), n)
    width = max(1, n // 4)
    block = F.col("_block") * width
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = runs.select("*", F.explode(F.sequence(F.floor(F.col("_first") / width), F.floor(F.col("_last") / width))).alias("_block")).repartition(parts, "_block")
    first, last = F.greatest("_first", block), F.least(F.col("_last"), block + (width - 1))
    return dealt.select("_block", *keys, first.alias("_from"), last.alias("_to"), F.col("count").cast("long").alias("count"))


def counts_by_window(
    events: DataFrame, keys: Sequence[str] = ("itemid",), size_ms: int = HOUR, slide_ms: int = MINUTE, ts: str = "timestamp"
) -> DataFrame:
    """The rows of `sliding_counts`, all of a window in one task, with a column ``_block``.

    Runs of windows with the same count travel as one row and are spread over
    their window ends where they arrive. Work by ``_block`` and ``windowend``
    needs no further shuffle.
    """
    runs = runs_by_block(events, keys, size_ms, slide_ms, ts)
    return runs.select("_block", *keys, F.explode(F.sequence("_from", "_to")).alias("_end"), "count").select(
        "_block", *keys, (F.col("_end") * F.lit(slide_ms)).alias("windowend"), "count"
    )


def sliding_counts(
    events: DataFrame,
    keys: Sequence[str] = ("itemid",),
    size_ms: int = HOUR,
    slide_ms: int = MINUTE,
    ts: str = "timestamp",
    panes: bool = True,
    segments: bool = True,
) -> DataFrame:
    """Row counts per ``keys`` and sliding window, labelled by window end in ms.

    Returns ``*keys, windowend BIGINT, count BIGINT``. ``segments`` (the
    default) derives window counts from per-key segments of constant count;
    ``panes`` without segments expands pane counts and sums them; neither
    expands every event.
    """
    n = windows_per_event(size_ms, slide_ms)
    keys = list(keys)
    if segments:
        runs = _segment_counts(_pane_counts(events, keys, slide_ms, ts), keys, n)
        counted = runs.select(*keys, F.explode(F.sequence("_first", "_last")).alias("_end"), "count")
    elif panes:
        counted = (
            _pane_counts(events, keys, slide_ms, ts)
            .select(*keys, _window_end_buckets("_bucket", n).alias("_end"), "_n")
            .groupBy(*keys, "_end")
            .agg(F.sum("_n").alias("count"))
        )
    else:
        slim = events.select(*keys, bucket_floor(ts, slide_ms).alias("_bucket")).where(F.col("_bucket").isNotNull())
        counted = (
            slim.select(*keys, _window_end_buckets("_bucket", n).alias("_end"))
            .groupBy(*keys, "_end")
            .agg(F.count(F.lit(1)).alias("count"))
        )
    return counted.select(
        *keys,
        (F.col("_end") * F.lit(slide_ms)).alias("windowend"),
        F.col("count").cast("long").alias("count"),
    )
