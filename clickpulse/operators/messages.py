"""Decoding raw topic messages into typed events, and back.

A message is accepted when its value is not null and its UTF-8 text holds,
after optional white space, a JSON object with all five event keys spelled
exactly. Field values are coerced leniently (see
:mod:`clickpulse.functions.json_codec`). Rejected messages are kept with a
reason instead of being dropped silently, so accepted + rejected always covers
the input exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.json_codec import (
    all_event_keys,
    decoded_event_columns,
    event_json,
    has_key,
    parse_payload,
)
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.session import allow_repeated_json_keys


def _reason(parsed):
    missing = F.array_compact(
        F.array(*[F.when(~has_key(parsed, k), F.lit(k)) for k in EVENT_COLUMNS])
    )
    return (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(parsed.isNull(), F.lit("not JSON"))
        .when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("not a JSON object"))
        .otherwise(F.concat(F.lit("missing key: "), F.array_join(missing, ", ")))
    )


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Every message with ``accepted`` and, when accepted, its decoded fields.

    Returns ``*keep, value, accepted, reason, userid, itemid, categoryid,
    behavior, timestamp``; the event fields are NULL for rejected messages.
    """
    allow_repeated_json_keys(messages.sparkSession)
    parsed = messages.select(*keep, "value", parse_payload("value").alias("_v"))
    v = F.col("_v")
    ok = F.col("value").isNotNull() & v.isNotNull() & all_event_keys(v)
    out = parsed.select(
        *keep,
        "value",
        ok.alias("accepted"),
        F.when(~ok, _reason(v)).alias("reason"),
        *[F.when(ok, c) for c in decoded_event_columns(v)],
    )
    return out.toDF(*keep, "value", "accepted", "reason", *EVENT_COLUMNS)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Accepted messages as typed events: ``*keep, userid, itemid, categoryid, behavior, timestamp``."""
    allow_repeated_json_keys(messages.sparkSession)
    v = parse_payload("value")
    parsed = messages.select(*keep, "value", v.alias("_v"))
    pv = F.col("_v")
    ok = F.col("value").isNotNull() & pv.isNotNull() & all_event_keys(pv)
    return parsed.where(ok).select(*keep, *decoded_event_columns(pv))


def rejected_messages(messages: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Messages the decoder refuses: ``*keep, value, reason``, value unchanged."""
    allow_repeated_json_keys(messages.sparkSession)
    parsed = messages.select(*keep, "value", parse_payload("value").alias("_v"))
    pv = F.col("_v")
    ok = F.col("value").isNotNull() & pv.isNotNull() & all_event_keys(pv)
    return parsed.where(~ok).select(*keep, "value", _reason(pv).alias("reason"))


def encode_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events as compact JSON messages: ``*keep, value``."""
    return events.select(*keep, event_json().alias("value"))


def decode_quality(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, accepted, rejected, null values, time range, page views.

    One aggregation pass; partial aggregates are combined before the shuffle,
    so a partition holding most of the topic costs no more than any other.
    """
    c = classify_messages(messages)
    acc = F.col("accepted")
    return c.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(acc).cast("long").alias("accepted"),
        F.count_if(~acc).cast("long").alias("rejected"),
        F.count_if(F.col("value").isNull()).cast("long").alias("null_values"),
        F.min(F.when(acc, F.col("timestamp"))).alias("min_time"),
        F.max(F.when(acc, F.col("timestamp"))).alias("max_time"),
        F.count_if(acc & (F.col("behavior") == "pv")).cast("long").alias("page_views"),
    )
