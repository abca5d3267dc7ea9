"""Visits, funnels and items viewed together."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from clickpulse.operators import shoppers
from clickpulse.plans import shoppers as ps
from clickpulse.plans.sql_statements import load_sql
from clickpulse.schemas import EVENT_SCHEMA
from tests.conftest import assert_same_rows, duck_for

GAP = 1_800_000
DAY = 86_400_000


@pytest.mark.parametrize(
    "job, sql",
    [
        (ps.user_sessions, "visits_by_user"),
        (ps.conversion_funnel, "funnel_by_category"),
        (ps.also_viewed, "items_viewed_together"),
        (ps.user_retention, "returning_users_by_week"),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_for(folder), load_sql(sql))


def test_sessions_end_at_a_gap_of_exactly_half_an_hour(spark):
    times = [-5, 0, GAP - 1, 2 * GAP - 2, 3 * GAP - 2, 3 * GAP - 2, 9 * GAP, 2**62, -(2**62)]
    rows = [(1, 7, 3, "pv", t) for t in times] + [(0, 1, 1, "pv", 0), (2, 8, 3, "buy", 0), (2, 9, 3, " buy", 1)]
    got = shoppers.user_sessions(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [
        (1, -(2**62), -(2**62), 1, 1, 1, 0),
        (1, -5, 2 * GAP - 2, 4, 1, 4, 0),
        (1, 3 * GAP - 2, 3 * GAP - 2, 2, 1, 2, 0),
        (1, 9 * GAP, 9 * GAP, 1, 1, 1, 0),
        (1, 2**62, 2**62, 1, 1, 1, 0),
        (2, 0, 1, 2, 2, 0, 1),
    ]


def test_sessions_equal_a_pass_over_each_users_events(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(9), 1, rng.choice(["pv", "buy", "x"]), rng.randrange(400 * GAP)) for _ in range(900)]
    want = []
    for user, events in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[4])), key=lambda r: r[0]):
        visit = []
        for event in [*events, None]:
            if visit and (event is None or event[4] - visit[-1][4] >= GAP):
                kinds = Counter(e[3] for e in visit)
                want.append((user, visit[0][4], visit[-1][4], len(visit), len({e[1] for e in visit}), kinds["pv"], kinds["buy"]))
                visit = []
            visit.append(event)
    assert sorted(map(tuple, shoppers.user_sessions(spark.createDataFrame(rows, EVENT_SCHEMA)).collect())) == want


def test_funnel_takes_steps_in_order(spark):
    def user(number, *steps):
        return [(number, i, 5, behavior, t) for i, (behavior, t) in enumerate(steps)]

    rows = user(1, ("pv", 1), ("cart", 1), ("buy", 1)) + user(2, ("cart", 1), ("pv", 2), ("buy", 3))
    rows += user(3, ("cart", 1), ("pv", 2), ("cart", 4), ("buy", 3)) + user(4, ("buy", 9), ("cart", 8), ("pv", 7))
    rows += user(5, ("cart", 1), ("buy", 2)) + user(0, ("pv", 1)) + user(6, ("PV", 1)) + user(7, ("pv", 1), ("pv", 1))
    got = shoppers.conversion_funnel(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(5, 5, 3, 2)]


@pytest.mark.parametrize("block", [256, 3])
def test_large_baskets_are_paired_in_full(spark, block):
    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 1, 2, 3, 0]), rng.randrange(40), 1, rng.choice(["pv", "pv", "buy"]), rng.randrange(-DAY, 2 * DAY)) for _ in range(700)]
    baskets = defaultdict(set)
    for user, item, _, behavior, t in rows:
        if user and item and behavior == "pv":
            baskets[user, t // DAY].add(item)
    together = Counter(pair for items in baskets.values() for pair in itertools.permutations(items, 2))
    want = []
    for item in range(40):
        others = sorted((-n, b) for (a, b), n in together.items() if a == item)[:10]
        want += [(item, rank, b, -n) for rank, (n, b) in enumerate(others, 1)]
    got = shoppers.also_viewed(spark.createDataFrame(rows, EVENT_SCHEMA), block=block).collect()
    assert sorted(map(tuple, got)) == want


def test_weeks_start_on_monday(spark):
    monday = 1704067200000
    rows = [(1, 1, 1, "x", monday - 1), (1, 1, 1, "pv", monday), (2, 1, 1, "pv", monday), (2, 1, 1, "pv", monday + 7 * DAY - 1), (3, 1, 1, "pv", 1), (0, 1, 1, "pv", 5)]
    got = shoppers.user_retention(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(-3 * DAY, 0, 1, 1), (monday - 7 * DAY, 0, 1, 1), (monday - 7 * DAY, 1, 1, 1), (monday, 0, 1, 1)]
