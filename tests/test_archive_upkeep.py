"""Merging landing runs, and the summary kept beside the archive."""

import os

import pytest

from clickpulse.functions.times import MS_PER_DAY
from clickpulse.operators import archive
from clickpulse.plans import lake as pl
from clickpulse.plans.sql_statements import load_sql
from clickpulse.session import new_run_dir
from clickpulse.sources import lake
from clickpulse.sources.daily_totals import DailyTotals
from tests.conftest import assert_same_rows, duck_for

ARCHIVED = "userid long, itemid long, categoryid long, behavior string, timestamp long, job_start long, year int, month int"


@pytest.mark.parametrize("job, sql", [(pl.archive_compact, "events_without_replays"), (pl.item_daily_totals, "item_totals_by_day")])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_for(folder), load_sql(sql))


def archived_rows(spark, runs):
    """Events of January 1970, given per run as ``(user, item, behavior, day)``."""
    rows = [(u, i, 1, b, d * MS_PER_DAY + 5, run, 1970, 1) for run, events in runs.items() for u, i, b, d in events]
    return spark.createDataFrame(rows, ARCHIVED)


def test_merging_keeps_redeliveries_and_drops_replays(spark):
    once, twice, other = (1, 2, "pv", 0), (1, 3, "pv", 0), (2, 3, " PV", 1)
    merged = archive.repeated(archive.without_replays(archived_rows(spark, {10: [once, twice, twice], 20: [twice, once], 30: [other]})))
    want = sorted((u, i, 1, b, d * MS_PER_DAY + 5) for u, i, b, d in [once, twice, twice, other])
    assert sorted(map(tuple, merged.collect())) == want
    again = archived_rows(spark, {40: [once, twice, twice, other]})
    assert sorted(map(tuple, archive.repeated(archive.without_replays(again)).collect())) == want


def data_files(path):
    return {(os.path.basename(d), f) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_summary_rewrites_only_days_that_a_run_reaches(spark):
    view, buy, late = (1, 2, "pv", 0), (2, 2, "buy", 1), (3, 2, "fav", 0)
    archived = archived_rows(spark, {10: [view, view, buy], 20: [buy, (1, 2, "pv", 2)], 30: [late]})
    summary = DailyTotals(new_run_dir(spark, "totals-test"))
    assert summary.read(spark).collect() == []
    summary.add_run(archived, 10)
    before = data_files(f"{summary.path}/totals")
    summary.add_run(archived, 20)
    after = data_files(f"{summary.path}/totals")
    assert {day for day, _ in before & after} == {"day=0"} and {day for day, _ in after - before} == {f"day={MS_PER_DAY}", f"day={2 * MS_PER_DAY}"}
    summary.add_run(archived, 30)
    want = [(0, 2, 3, 2, 1, 0, 0, 2), (MS_PER_DAY, 2, 1, 0, 0, 0, 1, 1), (2 * MS_PER_DAY, 2, 1, 1, 0, 0, 0, 1)]
    assert sorted(map(tuple, summary.read(spark).collect())) == want
    summary.add_run(archived, 10)
    assert sorted(map(tuple, summary.read(spark).collect())) == want and sorted(summary.runs(spark)) == [10, 20, 30]


def plain_lines(rows, separator, charset):
    """Rows as text records, one at a time."""
    found = []
    for r in rows:
        behavior = r.behavior
        if any(c in behavior for c in (separator, '"', "\r", "\n")):
            behavior = '"' + behavior.replace('"', '""') + '"'
        line = separator.join([str(r.userid), str(r.itemid), str(r.categoryid), behavior, str(r.timestamp // 1000)])
        found.append((r.job_start, r.year, r.month, line.encode(charset, "replace").decode(charset)))
    return sorted(found)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_as_text_keeps_every_row(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(map(tuple, pl.archive_to_csv(spark, folder).collect()))
    assert got == plain_lines(spark.read.parquet(f"{folder}/lake_events.parquet").collect(), "\t", "iso-8859-1")


@pytest.mark.parametrize("separator, charset", [(",", "UTF-8"), (";", "ISO-8859-1"), ("|", "US-ASCII")])
def test_text_files_survive_line_ends_quotes_and_missing_characters(spark, separator, charset):
    behaviors = ["", " pv ", "a,b", 'say "x"', "two\nlines", "cr\rhere", "é€😀", "a;b|c", '"', "x" * 100_000]
    rows = [(1, 2, 3, b, -1, 10, 1969, 12) for b in behaviors]
    archived = spark.createDataFrame(rows, ARCHIVED)
    root = lake.write_text_runs(archived, new_run_dir(spark, "text-test"), separator, charset)
    assert os.path.isdir(f"{root}/job_start=10/year=1969/month=12")
    got = sorted(map(tuple, lake.read_text_runs(spark, root, charset).collect()))
    assert got == plain_lines(archived.collect(), separator, charset.lower())
