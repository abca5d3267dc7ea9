"""Hot-item window counts, rankings and boards."""

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.ranking import  nest_boards
from clickpulse.operators.windows import sliding_counts
from clickpulse.schemas import EVENT_SCHEMA

B = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch ms

# Window edges, duplicates, ties at the cut, a filtered buy and a case-mismatched PV.
GOLDEN = [
    (10, "pv", 0),
    (10, "pv", 0),
    (10, "pv", 1000),
    (20, "pv", 2000),
    (20, "pv", 3000),
    (60, "pv", 4000),
    (50, "pv", 5000),
    (40, "pv", 6000),
    (70, "buy", 7000),
    (70, "PV", 8000),
    (30, "pv", 59999),
    (60, "pv", 60000),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(1, item, 1, b, B + dt) for item, b, dt in GOLDEN]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_all_window_plans_agree(spark, golden, odd):
    from clickpulse.sources import tables

    for events in (golden, tables.behavior_events(spark, odd)):
        pv = events.where("behavior = 'pv'")
        a = sliding_counts(pv)
        for other in (sliding_counts(pv, segments=False), sliding_counts(pv, segments=False, panes=False)):
            assert a.exceptAll(other).count() == 0 and other.exceptAll(a).count() == 0


def test_daily_windows_plans_agree(spark, odd):
    from clickpulse.sources import tables

    pv = tables.behavior_events(spark, odd).where("behavior = 'pv'")
    a = sliding_counts(pv, size_ms=24 * 3600000, slide_ms=3600000)
    b = sliding_counts(pv, size_ms=24 * 3600000, slide_ms=3600000, segments=False, panes=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nest_boards_keeps_rank_order(spark):
    entries = spark.createDataFrame(
        [(3, 7, 1, 60000), (1, 9, 4, 60000), (2, 8, 2, 60000)],
        "rank int, itemid long, count long, windowend long",
    )
    board = nest_boards(entries).collect()[0].board
    assert [e["rank"] for e in board] == [1, 2, 3]


def _check_bounds(rows, got, n, k, size=60):
    """Brute-force check of the approximate board laws with error V / k."""
    from collections import Counter, defaultdict

    counts = defaultdict(Counter)
    for item, minute in rows:
        for end in range(minute + 1, minute + size + 1):
            counts[end][item] += 1
    boards = defaultdict(list)
    for r in got:
        boards[r.windowend // 60000].append(r)
    assert set(boards) == set(counts)
    for end, c in counts.items():
        v = sum(c.values())
        ordered = sorted(c.values(), reverse=True)
        cn = ordered[n - 1] if len(ordered) >= n else 0
        rep = boards[end]
        assert len(rep) == min(n, len(c))
        assert sorted(r["rank"] for r in rep) == list(range(1, len(rep) + 1))
        for r in rep:
            assert c[r.itemid] <= r["count"] <= c[r.itemid] + v / k
            assert c[r.itemid] >= cn - v / k
        for item, true in c.items():
            if true > cn + v / k:
                assert item in {r.itemid for r in rep}


def test_pruned_board_bounds_with_heavy_pruning(spark):
    from clickpulse.operators.approx import pruned_top_items

    # Made-up skewed views: item 1 is hot, a long tail of items is seen once or twice.
    rows = []
    for minute in range(0, 180):
        rows += [(1, minute)] * 6
        rows += [(2 + (minute * 7 + j) % 40, minute) for j in range(5)]
        if minute % 3 == 0:
            rows.append((100 + minute, minute))
    df = spark.createDataFrame(
        [(1, item, 1, "pv", m * 60000 + 1234) for item, m in rows], EVENT_SCHEMA
    )
    got = pruned_top_items(df, n=3, inverse_error=4).collect()
    _check_bounds(rows, got, n=3, k=4)


def test_each_window_is_ranked_in_one_task_from_few_shuffled_rows(spark, odd):
    from clickpulse.operators.windows import counts_by_window, sliding_counts
    from clickpulse.sources import tables

    events = tables.behavior_events(spark, odd)
    dealt = counts_by_window(events)
    want = sliding_counts(events)
    assert dealt.drop("_block").exceptAll(want).count() == 0 and want.exceptAll(dealt.drop("_block")).count() == 0
    tasks = dealt.select("windowend", F.spark_partition_id().alias("task")).distinct().groupBy("windowend").count()
    assert tasks.where("count > 1").isEmpty()


def test_ranks_go_on_from_batch_to_batch(spark):
    from clickpulse.operators.ranking import rank_items, rank_runs
    from clickpulse.operators.windows import MINUTE, runs_by_block, sliding_counts
    from clickpulse.schemas import EVENT_SCHEMA

    events = spark.createDataFrame([(1, n * n % 23, 1, "pv", n * 41_000) for n in range(300)], EVENT_SCHEMA)
    want = rank_items(sliding_counts(events)).select("rank", "itemid", "count", "windowend")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        ranked = rank_runs(runs_by_block(events), MINUTE)
        assert ranked.exceptAll(want).isEmpty() and want.exceptAll(ranked).isEmpty()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
