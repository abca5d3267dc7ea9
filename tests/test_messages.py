"""Decoding, rejecting and encoding topic messages."""

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import messages as m
from clickpulse.plans import messages as pm
from clickpulse.sources import tables

# A made-up event payload; each case below alters it.
BASE = {"userid": 1, "itemid": 10, "categoryid": 3, "behavior": "pv", "timestamp": 1704067200000}
BASE_TEXT = json.dumps(BASE, separators=(",", ":"))
INT64 = (-(2**63), 2**63 - 1)
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _msgs(spark, payloads):
    rows = [(0, i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, value binary")


def _with_itemid(raw):
    return BASE_TEXT.replace('"itemid":10', f'"itemid":{raw}')


@pytest.mark.parametrize(
    "raw, expected",
    [
        ('"12"', 12),
        ('" 12 "', 12),
        ("1.9", 1),
        ('"1.9"', 1),
        ("true", 1),
        ("-1.9", -1),
        ("1e3", 1000),
        ('"1.99999999999999999999"', 1),
        ("1.99999999999999999999", 1),
        ('" -1.99999999999999999999 "', -1),
        ('"9223372036854775807.9"', 2**63 - 1),
        ('"-.5"', 0),
        ("null", 0),
        ("false", 0),
        ('"x"', 0),
        ('""', 0),
        ('"true"', 0),
        ("[1]", 0),
        ("{}", 0),
        ("9007199254740993", 9007199254740993),
        ("123456789012345678901234567890", 0),
    ],
)
def test_long_coercions(spark, raw, expected):
    got = m.decode_messages(_msgs(spark, [_with_itemid(raw)])).collect()
    assert len(got) == 1 and got[0].itemid == expected


def test_accepted_shapes_encode_back(spark):
    payloads = [
        BASE_TEXT,
        '{"timestamp":1704067200000,"behavior":"pv","categoryid":3,"itemid":10,"userid":1}',
        BASE_TEXT[:-1] + ',"extra":{"a":[1,2]}}',
        BASE_TEXT + " trailing text",
        "  \n" + BASE_TEXT,
        BASE_TEXT.replace('"itemid":10', '"itemid":99,"itemid":10'),
    ]
    decoded = m.decode_messages(_msgs(spark, payloads))
    values = [r.value for r in m.encode_events(decoded).collect()]
    assert values == [BASE_TEXT] * len(payloads)


@pytest.mark.parametrize(
    "raw, expected",
    [("null", "null"), ('["pv"]', ""), ('{"a":1}', ""), ("12", "12"), ("true", "true"),
     ("1.0", "1.0"), ("100.0", "100.0"), ("-1.50", "-1.5"), ("1e3", "1000.0"),
     ('"a\\"b"', 'a"b'), ('"\\u0050V"', "PV"), ('" pv "', " pv ")],
)
def test_behavior_text(spark, raw, expected):
    payload = BASE_TEXT.replace('"behavior":"pv"', f'"behavior":{raw}')
    got = m.decode_messages(_msgs(spark, [payload])).collect()
    assert got[0].behavior == expected


def test_last_of_repeated_behaviors_keeps_its_number_text(spark):
    payload = BASE_TEXT.replace('"behavior":"pv"', '"behavior":"pv","behavior":100.0') + " trailing text"
    assert m.decode_messages(_msgs(spark, [payload])).collect()[0].behavior == "100.0"


def test_quote_in_behavior_encodes_to_valid_json(spark):
    payload = BASE_TEXT.replace('"behavior":"pv"', '"behavior":"a\\"b\\\\c\\n"')
    decoded = m.decode_messages(_msgs(spark, [payload]))
    value = m.encode_events(decoded).collect()[0].value
    assert json.loads(value)["behavior"] == 'a"b\\c\n'


@pytest.mark.parametrize(
    "payload",
    [
        BASE_TEXT.replace('"itemid":10,', ""),
        BASE_TEXT.replace('"itemid"', '"itemId"'),
        "",
        BASE_TEXT[:25],
        BASE_TEXT.replace('"', "'"),
        "[" + BASE_TEXT + "]",
        "null",
        "42",
        None,
    ],
)
def test_rejects(spark, payload):
    msgs = _msgs(spark, [payload])
    assert m.decode_messages(msgs).count() == 0
    rejected = m.rejected_messages(msgs).collect()
    assert len(rejected) == 1 and rejected[0].reason


# A plain-Python decoder of the same rules, used as a brute-force check.
def _long(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if INT64[0] <= v <= INT64[1] else 0
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return 0
        t = math.trunc(v)
        return t if INT64[0] <= t <= INT64[1] else 0
    if isinstance(v, str):
        s = v.strip()
        if re.fullmatch(r"[+-]?\d+", s):
            n = int(s)
            return n if INT64[0] <= n <= INT64[1] else 0
        if NUMBER.match(s):
            return _long(float(s))
        return 0
    return 0


def _text(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (list, dict)):
        return ""
    return json.dumps(v)


def _brute_decode(raw):
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
        obj, _ = json.JSONDecoder(object_pairs_hook=lambda kv: dict(kv)).raw_decode(text.lstrip(" \t\r\n"))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(obj, dict) or any(k not in obj for k in BASE):
        return None
    return (
        _long(obj["userid"]), _long(obj["itemid"]), _long(obj["categoryid"]),
        _text(obj["behavior"]), _long(obj["timestamp"]),
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = tables.topic_messages(spark, folder).select("msg_partition", "msg_offset", "value").collect()
    want = {}
    for r in raw:
        d = _brute_decode(r.value)
        if d is not None:
            want[(r.msg_partition, r.msg_offset)] = d
    got = {
        (r.msg_partition, r.msg_offset): (r.userid, r.itemid, r.categoryid, r.behavior, r.timestamp)
        for r in pm.decode_events(spark, folder).collect()
    }
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in got if got[k] != want[k]]
    assert not bad, bad[:5]
    rejected = pm.reject_malformed(spark, folder)
    assert rejected.count() + len(got) == len(raw)


def test_publish_then_decode_is_identity(spark, sf001):
    clean = pm.publish_clean_events(spark, sf001)
    again = m.decode_messages(clean.withColumn("value", F.col("value").cast("binary")))
    first = pm.decode_events(spark, sf001)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


def test_encode_then_decode_gives_rows_back(spark, odd):
    events = tables.behavior_events(spark, odd)
    enc = m.encode_events(events).withColumn("msg_partition", F.lit(0)).withColumn(
        "msg_offset", F.monotonically_increasing_id()
    )
    back = m.decode_messages(enc.withColumn("value", F.col("value").cast("binary")))
    assert back.drop("msg_partition", "msg_offset").exceptAll(events).count() == 0
    assert back.count() == events.count()


def test_decode_quality_matches_brute_force(spark, odd):
    raw = tables.topic_messages(spark, odd).select("msg_partition", "value").collect()
    want = {}
    for r in raw:
        d = _brute_decode(r.value)
        row = want.setdefault(r.msg_partition, [0, 0, 0, 0, None, None, 0])
        row[0] += 1
        if d is None:
            row[2] += 1
            row[3] += r.value is None
        else:
            row[1] += 1
            row[4] = d[4] if row[4] is None else min(row[4], d[4])
            row[5] = d[4] if row[5] is None else max(row[5], d[4])
            row[6] += d[3] == "pv"
    got = {r.msg_partition: list(r)[1:] for r in pm.decode_quality_by_partition(spark, odd).collect()}
    assert got == want


def test_boards_resumed_from_saved_offsets(spark, odd):
    got = pm.hot_items_resume_from_offsets(spark, odd)
    decoded = m.decode_messages(pm.messages_for_group(spark, odd, "board-reader"))
    want = pm.closed_board_messages(decoded)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_numbers_are_exact_or_zero(spark):
    from clickpulse.functions.json_codec import coerce_long, parse_payload

    want = {
        "9223372036854775807": 9223372036854775807,
        "9223372036854775808": 0,
        "-9223372036854775808": -9223372036854775808,
        "-9223372036854775809": 0,
        '"9223372036854775808"': 0,
        '"9007199254740993.0"': 9007199254740993,
        '"1d"': 0,
        '"0x10p0"': 0,
        "-3.9": -3,
        '" 12 "': 12,
        "true": 1,
        "null": 0,
    }
    rows = spark.createDataFrame([(k, f'{{"v": {k}}}') for k in want], "k string, json string")
    assert dict(rows.select("k", coerce_long(parse_payload("json"), "v")).collect()) == want


def test_year_and_month_of_any_time(spark):
    import datetime

    from clickpulse.functions.times import month_of, year_of

    # The largest time there is, a nanosecond time read as milliseconds, and times around 1970.
    rows = spark.createDataFrame([(t,) for t in (2**63 - 1, -(2**63), 1_740_000_000_000_000_000, -1, 0, 951_782_400_000)], "timestamp long")
    got = {r[0]: (r[1], r[2]) for r in rows.select("timestamp", year_of(), month_of()).collect()}
    for t, found in got.items():
        cycle, day = divmod(t // 86_400_000, 146_097)
        date = datetime.date(1970, 1, 1) + datetime.timedelta(day)
        assert found == (date.year + 400 * cycle, date.month)
