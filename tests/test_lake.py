"""Archive layout, writers and run operations."""

import os

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import lake as pl
from clickpulse.plans.sql_statements import load_sql
from clickpulse.schemas import EVENT_SCHEMA
from clickpulse.session import new_run_dir
from clickpulse.sources import lake
from tests.conftest import assert_same_rows, duck_for

B = 1704067200000


@pytest.mark.parametrize(
    "job, sql",
    [
        (pl.lake_json, "archived_events_read_back"),
        (pl.lake_parquet, "archived_events_read_back"),
        (pl.lake_layout, "archive_folder_counts"),
        (pl.archive_month_counts, "archive_partition_sizes"),
        (pl.archive_read_run, "newest_run_rows"),
        (pl.archive_run_overlap, "events_in_several_runs"),
        (pl.archive_to_parquet, "all_archived_rows"),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_for(folder), load_sql(sql))


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_folder_names_and_file_contents(spark, fmt):
    rows = [(1, 2, 3, "pv", B - 1), (1, 2, 3, "pv", B), (1, 2, 3, 'a"b', 0)]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    bucket = new_run_dir(spark, "layout-test")
    path = lake.write_run(df, bucket, 1700000000000, "ods/", fmt)
    assert path == f"{bucket}/ods/job_start=1700000000000"
    folders = sorted(
        os.path.relpath(root, bucket)
        for root, _, files in os.walk(bucket)
        if any(f.endswith(fmt) for f in files)
    )
    assert folders == [
        "ods/job_start=1700000000000/year=1970/month=01",
        "ods/job_start=1700000000000/year=2023/month=12",
        "ods/job_start=1700000000000/year=2024/month=01",
    ]
    raw = spark.read.format(fmt).load(f"{path}/year=2024/month=01/*.{fmt}")
    assert sorted(raw.columns) == sorted(["userid", "itemid", "categoryid", "behavior", "timestamp"])
    if fmt == "json":
        lines = [r.value for r in spark.read.text(f"{path}/year=2024/month=01/*.json").collect()]
        assert lines == ['{"userid":1,"itemid":2,"categoryid":3,"behavior":"pv","timestamp":1704067200000}']
    back = lake.read_run(spark, path, fmt)
    assert sorted(back.collect()) == sorted(
        [(1, 2, 3, "pv", B - 1, 2023, 12), (1, 2, 3, "pv", B, 2024, 1), (1, 2, 3, 'a"b', 0, 1970, 1)]
    )


def test_file_sizing_bounds_rows_and_keeps_totals(spark, odd):
    sized = pl.lake_file_sizing(spark, odd, max_rows=1000)
    assert sized.agg(F.max("file_rows")).collect()[0][0] <= 1000
    per_dir = {r.directory: r.n for r in sized.groupBy("directory").agg(F.sum("file_rows").alias("n")).collect()}
    layout = {r.directory: r.events for r in pl.lake_layout(spark, odd).collect()}
    assert per_dir == layout


def test_replay_decodes_to_the_run(spark, odd):
    from clickpulse.operators.messages import decode_messages

    replay = pl.archive_replay(spark, odd)
    msgs = replay.select(
        F.lit(0).alias("msg_partition"), F.lit(0).cast("long").alias("msg_offset"), F.col("value").cast("binary")
    )
    back = decode_messages(msgs).drop("msg_partition", "msg_offset")
    run = pl.archive_read_run(spark, odd).drop("year", "month")
    assert back.exceptAll(run).count() == 0 and run.exceptAll(back).count() == 0


def test_conversion_keeps_run_year_month_folders(spark):
    rows = [(1, 2, 3, "pv", B, 1700000000000, 2024, 1), (4, 5, 6, "buy", 0, 1700000500000, 1970, 1)]
    archived = spark.createDataFrame(
        rows,
        "userid long, itemid long, categoryid long, behavior string, timestamp long, job_start long, year int, month int",
    )
    target = new_run_dir(spark, "convert-test")
    root = lake.write_runs(archived, target, "parquet/", "parquet")
    folders = sorted(
        os.path.relpath(d, target)
        for d, _, files in os.walk(target)
        if any(f.endswith(".parquet") for f in files)
    )
    assert folders == [
        "parquet/job_start=1700000000000/year=2024/month=01",
        "parquet/job_start=1700000500000/year=1970/month=01",
    ]
    assert sorted(lake.read_runs(spark, root).collect()) == sorted(rows)
