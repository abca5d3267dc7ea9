"""Archive jobs: filing events by run, year and month, and reading runs back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import archive as a
from clickpulse.operators.messages import encode_events
from clickpulse.schemas import EVENT_COLUMNS
from clickpulse.session import new_run_dir, use_utc
from clickpulse.sources import lake, tables
from clickpulse.sources.daily_totals import DailyTotals
from clickpulse.sources.topics import Topic, publish, read_values

# Fixed launch time used when a job is run over the tables without one.
DEFAULT_JOB_START = 1_700_000_000_000
LAYOUT_PREFIX = "archive/"
DEFAULT_MAX_ROWS = 100_000


def archive_table(
    spark: SparkSession,
    events: DataFrame,
    fmt: str,
    prefix: str = "",
    job_start: int = DEFAULT_JOB_START,
    bucket: str | None = None,
) -> DataFrame:
    """Archives ``events`` as one run and returns the run read back."""
    use_utc(spark)
    bucket = bucket or new_run_dir(spark, f"lake-{fmt}")
    path = lake.write_run(events, bucket, job_start, prefix, fmt)
    return lake.read_run(spark, path, fmt)


def lake_json(spark: SparkSession, folder: str) -> DataFrame:
    """Archive behavior events as JSON lines by year and month under a run folder."""
    return archive_table(spark, tables.behavior_events(spark, folder), "json")


def lake_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Archive behavior events as Parquet by year and month under a run folder."""
    return archive_table(spark, tables.behavior_events(spark, folder), "parquet")


def lake_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Which archive folders the behavior events fall into, and how many each receives."""
    use_utc(spark)
    return a.layout_counts(tables.behavior_events(spark, folder), LAYOUT_PREFIX, DEFAULT_JOB_START)


def lake_file_sizing(spark: SparkSession, folder: str, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Archive with at most ``max_rows`` events per file; one row per written file."""
    use_utc(spark)
    bucket = new_run_dir(spark, "lake-sized")
    path = lake.write_run(
        tables.behavior_events(spark, folder),
        bucket,
        DEFAULT_JOB_START,
        LAYOUT_PREFIX,
        "json",
        max_rows_per_file=max_rows,
    )
    return lake.file_sizes(spark, bucket, path, "json")


def archive_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and page views per run, year and month of the archive."""
    return a.month_counts(tables.lake_events(spark, folder))


def archive_read_run(spark: SparkSession, folder: str, job_start: int | None = None) -> DataFrame:
    """One landing run of the archive (default the newest), all its months."""
    rows = a.run_rows(tables.lake_events(spark, folder), job_start)
    return rows.select(*EVENT_COLUMNS, "year", "month")


def archive_run_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Events more than one landing run archived."""
    return a.run_overlap(tables.lake_events(spark, folder))


def archive_to_parquet(spark: SparkSession, folder: str, prefix: str = "parquet/") -> DataFrame:
    """Convert the archive to Parquet under the same run, year and month folders."""
    use_utc(spark)
    target = new_run_dir(spark, "lake-convert")
    root = lake.write_runs(tables.lake_events(spark, folder), target, prefix, "parquet")
    return lake.read_runs(spark, root, "parquet").select(*EVENT_COLUMNS, "job_start", "year", "month")


def archive_replay(spark: SparkSession, folder: str, job_start: int | None = None) -> DataFrame:
    """Replay one archived run (default the newest) onto the event topic as JSON messages."""
    rows = a.run_rows(tables.lake_events(spark, folder), job_start)
    topic = Topic("events", path=new_run_dir(spark, "replay-topic"))
    publish(encode_events(rows), topic)
    return read_values(spark, topic)


def archive_compact(spark: SparkSession, folder: str, job_start: int = DEFAULT_JOB_START) -> DataFrame:
    """Merge the archive's overlapping runs into a new one without replayed events."""
    events = a.repeated(a.without_replays(tables.lake_events(spark, folder)))
    return archive_table(spark, events, "parquet", LAYOUT_PREFIX, job_start)


def item_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary per item after adding every landing run in turn."""
    archived = tables.lake_events(spark, folder)
    summary = DailyTotals(new_run_dir(spark, "daily-totals"))
    for run in archived.select("job_start").distinct().orderBy("job_start").collect():
        summary.add_run(archived, run.job_start)
    return summary.read(spark)


def archive_to_csv(spark: SparkSession, folder: str, separator: str = "\t", charset: str = "ISO-8859-1") -> DataFrame:
    """Hand the archive over as delimited text files, and read them back."""
    target = lake.write_text_runs(tables.lake_events(spark, folder), new_run_dir(spark, "lake-text"), separator, charset)
    return lake.read_text_runs(spark, target, charset)
