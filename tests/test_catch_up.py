"""Working off a backlog from saved offsets, in bounded steps."""

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import messages as m
from clickpulse.plans import messages as pm
from clickpulse.session import new_run_dir
from clickpulse.sources import lake, tables
from clickpulse.sources.offsets import OffsetStore
from clickpulse.sources.topics import Topic, offsets_json, read_topic
from clickpulse.streaming import catch_up as cu
from clickpulse.streaming.landing import LandingPaths


def expected(spark, folder):
    """The report, from the tables alone."""
    saved = {r.msg_partition: r.committed_offset for r in tables.committed_offsets(spark, folder).collect() if r.group_id == pm.LANDING_GROUP}
    rows = m.classify_messages(tables.topic_messages(spark, folder)).select("msg_partition", "msg_offset", "accepted").collect()
    report = []
    for partition in sorted({r.msg_partition for r in rows}):
        mine = [r for r in rows if r.msg_partition == partition]
        first, end = min(r.msg_offset for r in mine), max(r.msg_offset for r in mine) + 1
        start = saved.get(partition, end)
        start = start if first <= start <= end else end
        read = [r.accepted for r in mine if r.msg_offset >= start]
        report.append((partition, start, end, len(read), sum(read), len(read) - sum(read)))
    return report


@pytest.mark.parametrize("most", [1_000_000, 1500])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_bound_changes_no_row(spark, request, which, most):
    folder = request.getfixturevalue(which)
    got = sorted(map(tuple, pm.landing_catch_up(spark, folder, max_messages=most).collect()))
    assert got == expected(spark, folder)


def test_steps_stay_within_the_bound_and_reach_the_end():
    at, ends, steps = {0: 5, 1: 0, 2: 7}, {0: 6, 1: 100, 2: 7}, 0
    while at != ends:
        stop = cu.next_stop(at, ends, 9)
        assert 0 < sum(stop.values()) - sum(at.values()) <= 9
        at, steps = stop, steps + 1
    assert steps == 12


def test_second_run_reads_nothing_and_other_groups_keep_their_offsets(spark, sf0001):
    run = new_run_dir(spark, "catch-up-test")
    source = Topic("events", path=tables.table_path(sf0001, "topic_messages"))
    clean, store = Topic("clean", path=f"{run}/clean"), OffsetStore(f"{run}/offsets")
    first = {r.msg_partition: r.first_offset for r in cu.partition_ranges(read_topic(spark, source)).collect()}
    store.save(spark, "landing", first)
    store.save(spark, "other", {0: 1, 99: 7})

    def go(job_start):
        paths = LandingPaths(bucket=f"{run}/lake", checkpoints=f"{run}/unused", quarantine=f"{run}/quarantine", fmt="parquet")
        return cu.catch_up(spark, source, store, "landing", clean, paths, job_start, 500).agg(F.sum("messages"), F.sum("accepted"), F.sum("rejected")).first()

    total, accepted, rejected = go(1)
    events = m.decode_messages(tables.topic_messages(spark, sf0001)).drop("msg_partition", "msg_offset")
    landed = lake.read_run(spark, f"{run}/lake/job_start=1", "parquet").drop("year", "month")
    assert total == read_topic(spark, source).count() and accepted == events.count() == read_topic(spark, clean).count()
    assert landed.exceptAll(events).isEmpty() and events.exceptAll(landed).isEmpty()
    assert spark.read.parquet(f"{run}/quarantine").count() == rejected
    assert tuple(go(2)) == (0, 0, 0)
    assert store.positions(spark, "other") == {0: 1, 99: 7}


def test_offsets_as_kafka_takes_them():
    topic = Topic("clicks", servers="broker.example:9092")
    assert offsets_json(topic, {1: 20, 0: 7}) == '{"clicks": {"0": 7, "1": 20}}'
