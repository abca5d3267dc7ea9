"""Abandoned carts: one trigger over a table, and many with restarts."""

import os
import random

import pytest

from clickpulse.plans import streams
from clickpulse.plans.sql_statements import load_sql
from clickpulse.schemas import EVENT_SCHEMA
from clickpulse.session import new_run_dir
from clickpulse.streaming import carts
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(streams.abandoned_carts(spark, folder), duck_for(folder), load_sql("carts_never_bought"))


def run_stream(spark, root, slices, wait):
    """Delivers each slice as a file of its own and restarts the stream after it."""
    for number, rows in slices:
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{root}/in/slice={number}")
        events = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{root}/in/*")
        query = carts.start_abandoned_carts(events, f"{root}/out", f"{root}/checkpoint", wait)
        query.awaitTermination()
        assert query.exception() is None
    return sorted(map(tuple, carts.read_abandoned_carts(spark, f"{root}/out").collect()))


def test_restarts_report_each_cart_once(spark):
    rng = random.Random(2)
    wait, slices, want, bought, mark = 100, [], set(), [], None
    arrived = []
    for number in range(6):
        rows = [
            (rng.randrange(3), rng.randrange(3), 1, rng.choice(["cart", "cart", "buy", "pv"]), rng.randrange(max(0, 90 * number - 60), 90 * number + 90))
            for _ in range(40)
        ]
        slices.append((number, rows))
        arrived += [r for r in rows if r[3] == "cart" and r[0] and r[1]]
        bought += [r for r in rows if r[3] == "buy"]
        after = max(r[4] for r in rows) if mark is None else max(mark, *(r[4] for r in rows))
        for user, item, _, _, t in arrived:
            if (mark is None or t + wait > mark) and t + wait <= after:
                if not any(b[:2] == (user, item) and t <= b[4] < t + wait for b in bought):
                    want.add((user, item, t, t + wait))
        mark = after
    assert run_stream(spark, new_run_dir(spark, "carts-test"), slices, wait) == sorted(want)


def test_state_of_finished_days_is_dropped(spark):
    root = new_run_dir(spark, "carts-state")
    for number, t in enumerate([0, 50, 200, 400, 600]):
        rows = [(1, number + 1, 1, "cart", t)]
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{root}/in/slice={number}")
    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")
    carts.start_abandoned_carts(events, f"{root}/out", f"{root}/checkpoint", 100).awaitTermination()
    kept = sorted(os.listdir(f"{root}/out/steps"))
    assert kept == ["trigger=3", "trigger=4"]
    assert sorted(r.itemid for r in carts.read_abandoned_carts(spark, f"{root}/out").collect()) == [1, 2, 3, 4]
