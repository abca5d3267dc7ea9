"""Single job steps run over the tables."""

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import steps
from clickpulse.session import new_run_dir
from clickpulse.sources.topics import Topic, publish, read_topic, read_values


def test_topic_source_reads_every_message(spark, odd):
    from clickpulse.sources import tables

    assert steps.topic_source(spark, odd).count() == tables.topic_messages(spark, odd).count()


def test_topic_sink_round_trip(spark, odd):
    from clickpulse.sources import tables

    assert steps.topic_sink(spark, odd).count() == tables.behavior_events(spark, odd).count()


def test_fan_out_sends_each_accepted_message_to_both(spark, odd):
    from clickpulse.plans.messages import decode_events

    got = {r.output: r.messages for r in steps.fan_out(spark, odd).collect()}
    n = decode_events(spark, odd).count()
    assert got == {"clean-topic": n, "archive": n}


def test_partition_by_item_keeps_items_together(spark, odd):
    df = steps.partition_by_item(spark, odd)
    assert df.groupBy("itemid").agg(F.countDistinct("writer").alias("w")).where("w > 1").count() == 0


def test_format_times(spark):
    from clickpulse.functions.times import format_report_time

    df = spark.createDataFrame([(1704070860000,), (1704070860120,), (0,)], "t long")
    got = [r[0] for r in df.select(format_report_time("t")).collect()]
    assert got == ["2024-01-01 01:01:00.0", "2024-01-01 01:01:00.12", "1970-01-01 00:00:00.0"]


def test_messages_published_later_get_new_offsets(spark):
    topic = Topic("twice", path=new_run_dir(spark, "twice"))
    for values in (["a", "b"], ["c", "d", "e"]):
        publish(spark.createDataFrame([(v,) for v in values], "value string"), topic)
    messages = read_topic(spark, topic)
    assert messages.select("msg_partition", "msg_offset").distinct().count() == 5
    assert sorted(r["value"] for r in read_values(spark, topic).collect()) == list("abcde")
