"""Weighted labels and synthetic events."""

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import synth
from clickpulse.operators.messages import decode_messages
from clickpulse.plans import synthetic as ps


def test_label_counts_with_seed_42(spark):
    counts = {r.label: r["count"] for r in synth.labelled_ids(spark, 10_000).groupBy("label").count().collect()}
    assert counts == {"pv": 5697, "fav": 1462, "cart": 2096, "buy": 745}


def test_labels_ignore_partitioning(spark):
    a = synth.labelled_ids(spark, 5000).collect()
    b = synth.labelled_ids(spark, 5000).repartition(7).orderBy("id").collect()
    assert sorted(a) == b


def test_zero_weight_skipped_negative_rejected(spark):
    got = synth.labelled_ids(spark, 2000, (("a", 0), ("b", 1))).select("label").distinct().collect()
    assert [r.label for r in got] == ["b"]
    with pytest.raises(ValueError):
        synth.weighted_label(F.col("id"), (("a", -1), ("b", 1)))


def test_labels_match_md5_rule(spark):
    import hashlib

    rows = synth.labelled_ids(spark, 300).collect()
    for r in rows:
        u = int(hashlib.md5(f"42:behavior:{r.id}".encode()).hexdigest()[:8], 16) / 2**32
        running, label = 0, None
        for name, w in synth.BEHAVIOR_WEIGHTS:
            running += w
            if running > u * 14:
                label = name
                break
        assert r.label == label


def test_synthetic_shape(spark, sf0001):
    ev = ps.synthetic_events(spark, sf0001)
    assert ev.count() == 10_000
    stats = ev.agg(
        F.countDistinct("userid"), F.countDistinct("itemid"), F.countDistinct("categoryid"),
        F.min("userid"), F.max("userid"), F.min("itemid"), F.max("itemid"),
    ).collect()[0]
    assert stats[0] <= 100 and stats[1] <= 10 and stats[2] <= 5
    assert 10_000 <= stats[3] and stats[4] < 20_000 and 10_000 <= stats[5] and stats[6] < 110_000
    first = ev.orderBy("id").limit(2).collect()
    assert first[1].timestamp - first[0].timestamp == 10_000 and first[0].timestamp % 1000 == 0


def test_overflowing_time_fails(spark):
    with pytest.raises(Exception):
        synth.synthetic_events(spark, 10, 2**63 - 5_000).collect()


@pytest.mark.parametrize(
    "job, sql",
    [(ps.weighted_labels, "weighted_behavior_labels"), (ps.synthetic_events, "synthetic_sample_events")],
)
def test_matches_sql_statement(spark, sf001, job, sql):
    from clickpulse.plans.sql_statements import load_sql
    from tests.conftest import assert_same_rows, duck_for

    assert_same_rows(job(spark, sf001), duck_for(sf001), load_sql(sql))
