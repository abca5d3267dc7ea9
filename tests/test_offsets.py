"""Consumer lag, resuming from saved offsets and late arrivals."""

import pytest

from clickpulse.operators import offsets as o
from clickpulse.plans import messages as pm
from clickpulse.plans.sql_statements import load_sql
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_consumer_lag_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(pm.consumer_lag(spark, folder), duck_for(folder), load_sql("consumer_lag_by_group"))


def _brute_late(rows):
    out = set()
    best = {}
    for p, off, ts in sorted(rows):
        if p in best and ts < best[p]:
            out.add((p, off, ts, best[p], best[p] - ts))
        best[p] = max(best.get(p, ts), ts)
    return out


@pytest.mark.parametrize("block", [7, 1000, 1 << 20])
def test_late_messages_any_block_size(spark, sf001, block):
    decoded = pm.decode_events(spark, sf001)
    rows = [(r.msg_partition, r.msg_offset, r.timestamp) for r in decoded.collect()]
    got = {tuple(r) for r in o.late_messages(decoded, block=block).collect()}
    assert got == _brute_late(rows)
    assert all(r[4] > 0 for r in got)


def test_resume_reads_only_unread(spark, odd):
    from clickpulse.sources import tables

    msgs = tables.topic_messages(spark, odd).collect()
    saved = tables.committed_offsets(spark, odd).where("group_id = 'landing-reader'").collect()
    ranges = {}
    for r in msgs:
        lo, hi = ranges.get(r.msg_partition, (r.msg_offset, r.msg_offset))
        ranges[r.msg_partition] = (min(lo, r.msg_offset), max(hi, r.msg_offset))
    start = {}
    for s in saved:
        lo_hi = ranges.get(s.msg_partition)
        if lo_hi and lo_hi[0] <= s.committed_offset <= lo_hi[1] + 1:
            start[s.msg_partition] = s.committed_offset
    want = {(r.msg_partition, r.msg_offset) for r in msgs if r.msg_partition in start and r.msg_offset >= start[r.msg_partition]}
    got = {(r.msg_partition, r.msg_offset) for r in pm.messages_for_group(spark, odd, "landing-reader").collect()}
    assert got == want
    landed = pm.landing_resume_from_offsets(spark, odd)
    assert {(r.msg_partition, r.msg_offset) for r in landed.collect()} <= want


def test_landing_resume_lands_every_accepted_unread_message(spark, odd):
    from clickpulse.operators.events import with_year_month
    from clickpulse.operators.messages import decode_messages

    got = pm.landing_resume_from_offsets(spark, odd)
    want = with_year_month(decode_messages(pm.messages_for_group(spark, odd, "landing-reader")))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
