"""The event archive ("lake"): events filed by run, year and month.

Layout: ``<bucket>/<prefix>job_start=<ms>/year=YYYY/month=MM/part-*`` where
``job_start`` is the launch time of the run that wrote the rows and ``YYYY`` /
``MM`` are the zero-padded UTC year and month of each event's own time. The
prefix is glued to ``job_start=`` as it is, so a folder prefix ends in ``/``.
Data files hold only the five event fields, as JSON lines (the default) or
Parquet; run, year and month live in the path.

Writers never shuffle: each task files its own rows into the months they
belong to, so a month holding most of the data is still written by every task
in parallel. ``max_rows_per_file`` bounds file sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.times import month_of, year_of
from clickpulse.operators.history import event_line
from clickpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from clickpulse.session import replace_unencodable

FORMATS = ("json", "parquet")

READ_BACK_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
FULL_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [
        T.StructField("job_start", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)


def _check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"archive format must be one of {FORMATS}")
    return fmt


def run_path(bucket: str, job_start: int, prefix: str = "") -> str:
    """The folder of one landing run."""
    return f"{bucket.rstrip('/')}/{prefix}job_start={int(job_start)}"


def padded_year(ts: str = "timestamp") -> Column:
    return F.format_string("%04d", year_of(ts))


def padded_month(ts: str = "timestamp") -> Column:
    return F.format_string("%02d", month_of(ts))


def archive_directory(prefix: str, job_start: int | str, ts: str = "timestamp") -> Column:
    """The archive folder, relative to the bucket, an event is filed under.

    ``job_start`` is a fixed run time, or the name of a column holding it.
    """
    run = F.col(job_start).cast("string") if isinstance(job_start, str) else F.lit(str(int(job_start)))
    return F.concat(
        F.lit(f"{prefix}job_start="), run, F.lit("/year="), padded_year(ts), F.lit("/month="), padded_month(ts)
    )


def write_run(
    events: DataFrame,
    bucket: str,
    job_start: int,
    prefix: str = "",
    fmt: str = "json",
    max_rows_per_file: int | None = None,
    mode: str = "errorifexists",
) -> str:
    """Archives the five event fields of ``events`` as one run; returns the run folder."""
    path = run_path(bucket, job_start, prefix)
    dated = events.select(
        *EVENT_COLUMNS,
        padded_year().alias("year"),
        padded_month().alias("month"),
    )
    writer = dated.write.mode(mode).partitionBy("year", "month").format(_check_format(fmt))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    writer.save(path)
    return path


def read_run(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """One run folder read back: five event fields plus ``year`` and ``month`` as INT."""
    return spark.read.format(_check_format(fmt)).schema(READ_BACK_SCHEMA).load(path)


def write_runs(
    archived: DataFrame,
    target: str,
    prefix: str = "",
    fmt: str = "parquet",
    mode: str = "errorifexists",
) -> str:
    """Writes already-filed rows (``job_start, year, month`` columns) keeping their layout.

    Returns the folder holding the ``<prefix>job_start=`` folders.
    """
    root = f"{target.rstrip('/')}/{prefix}".rstrip("/")
    laid = archived.select(
        *EVENT_COLUMNS,
        F.col("job_start").cast("long").alias("job_start"),
        F.format_string("%04d", F.col("year")).alias("year"),
        F.format_string("%02d", F.col("month")).alias("month"),
    )
    laid.write.mode(mode).partitionBy("job_start", "year", "month").format(_check_format(fmt)).save(root)
    return root


def read_runs(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All runs under ``root``: event fields plus ``job_start``, ``year``, ``month``."""
    return spark.read.format(_check_format(fmt)).schema(FULL_SCHEMA).load(root)


def file_sizes(spark: SparkSession, bucket: str, path: str, fmt: str = "json") -> DataFrame:
    """``directory, file_rows``: events per data file of a run, folders relative to ``bucket``."""
    df = read_run(spark, path, fmt).select(F.col("_metadata.file_path").alias("_file"))
    base = bucket.rstrip("/") + "/"
    rel = F.regexp_extract(F.col("_file"), r"^(?:file:)?/*(.*)$", 1)
    bucket_rel = base.lstrip("/")
    directory = F.regexp_extract(
        F.substring_index(rel, bucket_rel, -1), r"^(.*)/[^/]*$", 1
    )
    return df.groupBy("_file").agg(F.count(F.lit(1)).alias("file_rows")).select(
        directory.alias("directory"), "file_rows"
    )


# Charsets in which line ends and separators are single bytes, as in the files' layout.
TEXT_CHARSETS = ("US-ASCII", "ISO-8859-1", "UTF-8")
# A record ends at a line feed outside quotes.
TEXT_RECORD = r'(?:[^"\n]++|"[^"]*+")*+\n'
TEXT_SCHEMA = "value string, job_start long, year int, month int"


def write_text_runs(archived: DataFrame, target: str, separator: str = ",", charset: str = "UTF-8", max_rows_per_file: int = 1_000_000) -> str:
    """Writes archived rows as headerless delimited text under their run, year and month folders.

    Characters that ``charset`` lacks become ``?``. Files are bounded, since a
    reader that allows for line ends within quotes takes each file whole.
    """
    if charset not in TEXT_CHARSETS:
        raise ValueError(f"charset must be one of {TEXT_CHARSETS}")
    replace_unencodable(archived.sparkSession)
    # The text writer writes a string's bytes as they are.
    encoded = F.encode(event_line(separator=separator), charset).cast("string").alias("value")
    laid = archived.select(encoded, F.col("job_start").cast("long"), F.format_string("%04d", "year").alias("year"), F.format_string("%02d", "month").alias("month"))
    laid.write.partitionBy("job_start", "year", "month").option("maxRecordsPerFile", max_rows_per_file).text(target)
    return target


def read_text_runs(spark: SparkSession, root: str, charset: str = "UTF-8") -> DataFrame:
    """``job_start, year, month, line``: the records of `write_text_runs`, without their line ends."""
    files = spark.read.schema(TEXT_SCHEMA).text(root, wholetext=True)
    text = F.decode(F.col("value").cast("binary"), charset)
    records = files.select("job_start", "year", "month", F.explode(F.regexp_extract_all(text, F.lit(TEXT_RECORD), F.lit(0))).alias("line"))
    return records.withColumn("line", F.expr("left(line, length(line) - 1)"))
