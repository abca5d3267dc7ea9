"""Boards from a raw topic to topics of their own."""

import json
from collections import Counter, defaultdict

from clickpulse.operators.messages import decode_messages
from clickpulse.plans import streams
from clickpulse.session import new_run_dir
from clickpulse.sources import tables
from clickpulse.sources.topics import Topic, publish, stream_topic
from clickpulse.streaming.boards import Board, read_board_topic, start_boards

HOUR, DAY = 3_600_000, 86_400_000


def plain_boards(events, behavior, size, slide, n):
    """``windowend: message`` of every closed window, counted window by window."""
    counts, latest = defaultdict(Counter), max(e.timestamp for e in events)
    for e in events:
        if e.behavior == behavior:
            first = e.timestamp // slide * slide + slide
            for end in range(first, first + size, slide):
                counts[end][e.itemid] += 1
    found = {}
    for end, items in counts.items():
        if end <= latest:
            ranked = sorted(items.items(), key=lambda i: (-i[1], i[0]))[:n]
            board = [{"rank": r, "itemid": i, "count": c, "windowend": end} for r, (i, c) in enumerate(ranked, 1)]
            found[end] = json.dumps({"board": board}, separators=(",", ":"))
    return found


def test_each_board_equals_a_count_of_its_own(spark, odd):
    events = decode_messages(tables.topic_messages(spark, odd)).collect()
    got = defaultdict(dict)
    rows = streams.board_topics_job(spark, odd).collect()
    for row in rows:
        got[row.topic][row.windowend] = row.value
    assert len(rows) == sum(map(len, got.values()))
    assert got["views-hour"] == plain_boards(events, "pv", HOUR, 60_000, 5)
    assert got["views-day"] == plain_boards(events, "pv", DAY, HOUR, 10)
    assert got["buys-day"] == plain_boards(events, "buy", DAY, HOUR, 10)
    assert got["views-hour"] == {r.windowend: r.value for r in streams.hot_items_job(spark, odd).collect()}


def test_boards_go_on_from_topic_to_topic_after_a_restart(spark):
    run = new_run_dir(spark, "board-topic-test")
    source, target = Topic("events", path=f"{run}/events"), Topic("boards", path=f"{run}/out")
    for start in (0, 120_000):
        events = [{"userid": 1, "itemid": 7, "categoryid": 1, "behavior": "pv", "timestamp": start + t} for t in (0, 60_000)]
        publish(spark.createDataFrame([(json.dumps(e),) for e in events], "value string"), source)
        query = start_boards(stream_topic(spark, source), [Board(target, size_ms=120_000)], f"{run}/job")
        query.awaitTermination()
        assert query.exception() is None
    got = read_board_topic(spark, target).orderBy("windowend").collect()
    assert [(r.windowend, json.loads(r.value)["board"][0]["count"]) for r in got] == [(60_000, 1), (120_000, 2), (180_000, 2)]
