"""Streaming boards, landing and the watermark."""

import os
import time

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import messages as pm
from clickpulse.plans import streams as ps
from clickpulse.schemas import EVENT_SCHEMA
from clickpulse.session import new_run_dir, prefer_disk_backed_state
from clickpulse.streaming import hot_items as sh
from clickpulse.streaming import steps as ss

B = 1704067200000


# Event rows streamed by these tests are made up for the test.
def _stream_files(spark, batches):
    """Writes each batch as its own file, oldest first, and streams them one per trigger."""
    folder = new_run_dir(spark, "stream-input")
    os.makedirs(folder)
    for i, batch in enumerate(batches):
        rows = [(1, item, 1, b, B + dt) for item, b, dt in batch]
        pdf = spark.createDataFrame(rows, EVENT_SCHEMA).toPandas()
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pdf.to_parquet(path)
        stamp = time.time() - 1000 + i * 10
        os.utime(path, (stamp, stamp))
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _boards(spark, batches):
    prefer_disk_backed_state(spark)
    run = new_run_dir(spark, "stream-case")
    sh.start_board_stream(_stream_files(spark, batches), f"{run}/boards", f"{run}/cp").awaitTermination()
    rows = sh.read_boards(spark, f"{run}/boards").collect()
    return {r.windowend - B: [(e.itemid, e["count"]) for e in r.board] for r in rows}


def _step_boards(spark, batches):
    run = new_run_dir(spark, "step-case")
    q = ss.start_step_board_stream(_stream_files(spark, batches), f"{run}/out", f"{run}/cp")
    q.awaitTermination()
    assert q.exception() is None
    rows = ss.read_boards(spark, f"{run}/out").collect()
    assert len(rows) == len({r.windowend for r in rows})
    return {r.windowend - B: [(e.itemid, e["count"]) for e in r.board] for r in rows}


def test_steps_a_buy_closes_windows(spark):
    got = _step_boards(spark, [[(1, "pv", 1000), (2, "pv", 2000), (2, "pv", 3000)], [(9, "buy", 120000)]])
    assert got == {60000: [(2, 2), (1, 1)], 120000: [(2, 2), (1, 1)]}


def test_steps_late_view_misses_only_published_windows(spark):
    # Window 60000 is published by the first trigger's watermark (70000), so the
    # view at 5000 arriving next counts only in the windows still open.
    expected = {60000: [(1, 1)], 120000: [(1, 2), (2, 1)], 180000: [(1, 2), (2, 1)]}
    one_late = [[(1, "pv", 1000), (1, "pv", 70000)], [(2, "pv", 5000)], [(9, "buy", 180002)]]
    two_late = [[(1, "pv", 1000), (1, "pv", 70000)], [(9, "buy", 71000)], [(2, "pv", 5000)], [(9, "buy", 180002)]]
    assert _step_boards(spark, one_late) == expected
    assert _step_boards(spark, two_late) == expected


def test_steps_match_window_state_on_ordered_batches(spark, odd):
    from clickpulse.sources import tables

    rows = tables.behavior_events(spark, odd).orderBy("timestamp").limit(1200).collect()
    batches = [[(r.itemid, r.behavior, r.timestamp - B) for r in rows[i:i + 300]] for i in range(0, len(rows), 300)]
    assert _step_boards(spark, batches) == _boards(spark, batches)


def test_a_buy_closes_windows(spark):
    got = _boards(spark, [[(1, "pv", 1000), (2, "pv", 2000), (2, "pv", 3000)], [(9, "buy", 120000)]])
    assert got == {60000: [(2, 2), (1, 1)], 120000: [(2, 2), (1, 1)]}


def test_one_batch_late_still_counts(spark):
    got = _boards(spark, [[(1, "pv", 1000), (1, "pv", 70000)], [(2, "pv", 5000)], [(9, "buy", 180002)]])
    assert got == {60000: [(1, 1), (2, 1)], 120000: [(1, 2), (2, 1)], 180000: [(1, 2), (2, 1)]}


def test_two_batches_late_dropped_from_closed_windows(spark):
    got = _boards(
        spark,
        [[(1, "pv", 1000), (1, "pv", 70000)], [(9, "buy", 71000)], [(2, "pv", 5000)], [(9, "buy", 180002)]],
    )
    assert got == {60000: [(1, 1)], 120000: [(1, 2), (2, 1)], 180000: [(1, 2), (2, 1)]}


def test_hot_items_job_equals_batch_boards(spark, sf001):
    got = ps.hot_items_job(spark, sf001)
    want = pm.closed_board_messages(pm.decode_events(spark, sf001))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("job", [ps.landing_job, ps.landing_parquet_job])
def test_landing_archives_every_accepted_message(spark, odd, job):
    from clickpulse.operators.events import with_year_month

    got = job(spark, odd)
    want = with_year_month(pm.decode_events(spark, odd)).drop("msg_partition", "msg_offset")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_drops_only_closed_windows(spark):
    rows = [(1, 1, 1, "pv", B + 120000), (1, 2, 1, "pv", B + 1000), (1, 3, 1, "buy", B + 500)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1)
    got = ps.dropped_late_views(events.withColumn("arrival", F.monotonically_increasing_id())).collect()
    assert {r.itemid for r in got} == {2}
    assert sorted(r.windowend - B for r in got) == [60000, 120000]


def test_late_views_match_brute_force_in_table_order(spark, odd):
    import os

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(odd, "behavior_events.parquet")).to_pylist()
    want = set()
    latest = None
    for r in table:
        t = r["timestamp"]
        if r["behavior"] == "pv" and latest is not None and t < latest:
            first = (t // 60000 + 1) * 60000
            for k in range(60):
                end = first + k * 60000
                if end <= latest:
                    want.add((r["itemid"], t, latest, end))
        latest = t if latest is None else max(latest, t)
    got = {(r.itemid, r.timestamp, r.watermark, r.windowend) for r in ps.stream_late_events(spark, odd).collect()}
    assert got == want


@pytest.fixture(scope="module")
def split_tables(spark, odd, tmp_path_factory):
    """The event and message tables as folders of several files of different sizes."""
    import os

    import pyarrow.parquet as pq

    folder = tmp_path_factory.mktemp("split")
    for name in ("behavior_events", "topic_messages"):
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        (folder / f"{name}.parquet").mkdir()
        cuts = [0, table.num_rows // 10, table.num_rows // 3, table.num_rows]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            pq.write_table(table.slice(a, b - a), folder / f"{name}.parquet" / f"part-{i}.parquet", coerce_timestamps="us")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [ps.landing_job, ps.landing_parquet_job, ps.hot_items_job, ps.stream_item_view_counts, ps.stream_final_boards, ps.stream_leaderboard_json, ps.stream_watermark, ps.stream_late_events],
)
def test_tables_of_several_files_give_the_same_rows(spark, odd, split_tables, job):
    drop = ["arrival"] if job is ps.stream_late_events else []
    got, want = job(spark, split_tables).drop(*drop), job(spark, odd).drop(*drop)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_stream_gives_no_boards(spark, tmp_path):
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(str(tmp_path / "behavior_events.parquet"))
    assert ps.stream_final_boards(spark, str(tmp_path)).count() == 0
    assert ps.stream_item_view_counts(spark, str(tmp_path)).count() == 0


def test_closed_counts_are_kept_as_runs_of_windows(spark, tmp_path):
    from clickpulse.schemas import EVENT_SCHEMA
    from clickpulse.streaming import steps

    minute = 60_000
    # One view of an item, and a later event that closes all its windows.
    events = spark.createDataFrame([(1, 7, 1, "pv", 5 * minute), (1, 8, 1, "buy", 500 * minute)], EVENT_SCHEMA)
    steps.board_trigger(str(tmp_path), keep_counts=True)(events, 0)
    got = sorted(tuple(r) for r in steps.read_counts(spark, str(tmp_path)).collect())
    assert got == [(7, end * minute, 1) for end in range(6, 66)]
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 1
