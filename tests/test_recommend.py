"""Recommendations: their form, their scores, and how often they are right."""

import random
from collections import Counter, defaultdict

import pytest

from clickpulse.operators import recommend
from clickpulse.plans import shoppers
from clickpulse.schemas import EVENT_SCHEMA
from clickpulse.sources import tables


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lists_are_whole_and_better_than_half_the_popular_items(spark, request, which):
    folder = request.getfixturevalue(which)
    last, events = recommend.split_last_events(recommend.known_events(tables.behavior_events(spark, folder)))
    found = shoppers.recommend_items(spark, folder).persist()
    lists = defaultdict(list)
    for row in found.orderBy("userid", "rank").collect():
        lists[row.userid].append((row.rank, row.itemid, row.score))
    rows = events.select("userid", "itemid").collect()
    items = {r.itemid for r in rows}
    assert lists.keys() == {r.userid for r in rows}
    for own in lists.values():
        ranks, chosen, scores = zip(*own, strict=True)
        assert ranks == tuple(range(1, 11)) and len(set(chosen)) == 10 and items.issuperset(chosen)
        assert list(scores) == sorted(scores, reverse=True)
    quality = recommend.hit_shares(found, last, events).first()
    assert quality.users == len(lists) and quality.hit_share >= quality.popular_hit_share / 2 > 0
    found.unpersist()


def test_lists_equal_a_comparison_with_all_items(spark):
    rng = random.Random(4)
    rows = list({(rng.randrange(1, 9), rng.randrange(1, 40) ** 2 // 40 + 1, 0, "pv", rng.randrange(10_000)) for _ in range(400)})
    rows = [(u, i, i % 4, b, t) for u, i, _, b, t in rows]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    weights = recommend.learn_weights(events)
    assert abs(sum(weights.values()) - 1) < 1e-9
    pair, item, user = Counter((r[0], r[1]) for r in rows), Counter(r[1] for r in rows), Counter(r[0] for r in rows)
    liking, category = Counter((r[0], r[2]) for r in rows), Counter(r[2] for r in rows)
    got = defaultdict(list)
    for row in recommend.recommend(events, n=3).orderBy("userid", "rank").collect():
        got[row.userid].append(row.score)
    for u in user:
        scores = [
            weights["again"] * pair[u, i] / user[u]
            + weights["taste"] * liking[u, i % 4] / user[u] * item[i] / category[i % 4]
            + weights["popular"] * item[i] / len(rows)
            for i in item
        ]
        assert got[u] == pytest.approx(sorted(scores, reverse=True)[:3])


def test_lists_hold_the_best_of_many_categories(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(1, 5), i, i % 20, "pv", t) for t in range(600) for i in [rng.randrange(1, 90)]]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    weights = recommend.learn_weights(events)
    pair, item, user = Counter((r[0], r[1]) for r in rows), Counter(r[1] for r in rows), Counter(r[0] for r in rows)
    liking, category = Counter((r[0], r[2]) for r in rows), Counter(r[2] for r in rows)
    got = {u: [] for u in user}
    for row in recommend.recommend(events, n=4).orderBy("userid", "rank").collect():
        got[row.userid].append(row.score)
    for u in user:
        parts = ((pair[u, i] / user[u], liking[u, i % 20] / user[u] * item[i] / category[i % 20], item[i] / len(rows)) for i in item)
        scores = sorted((sum(weights[h] * x for h, x in zip(recommend.HABITS, p, strict=True)) for p in parts), reverse=True)
        assert got[u] == pytest.approx(scores[:4])


def test_few_items_and_no_events(spark):
    events = spark.createDataFrame([(1, 5, 1, "pv", 1), (1, 6, 1, "pv", 2), (2, 5, 1, "buy", 3)], EVENT_SCHEMA)
    assert sorted((r.userid, r.itemid) for r in recommend.recommend(events).collect()) == [(1, 5), (1, 6), (2, 5), (2, 6)]
    assert recommend.recommend(events.limit(0)).collect() == []


def test_events_are_dealt_to_their_users_once(spark, capsys):
    rows = [(1, 5, 1, "pv", 1), (1, 5, 1, "pv", 1), (1, 6, 1, "pv", 2), (1, 6, 1, "buy", 2), (2, 5, 1, "buy", 3), (2, 7, 2, "pv", 3), (0, 5, 1, "pv", 9)]
    last, others = recommend.split_last_events(recommend.known_events(spark.createDataFrame(rows, EVENT_SCHEMA)))
    others.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted((r.userid, r.itemid, r.behavior) for r in last.collect()) == [(1, 6, "pv"), (2, 7, "pv")]
    assert sorted((r.userid, r.itemid, r.behavior) for r in others.collect()) == [(1, 5, "pv"), (1, 6, "buy"), (2, 5, "buy")]
