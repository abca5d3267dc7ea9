import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "behavior_events",
    "topic_messages",
    "history_lines",
    "lake_events",
    "committed_offsets",
    "events",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clickpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def sorted_rows(rows):
    return sorted((tuple(normalise(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql):
    """The DataFrame and the SQL give the same multiset of rows (by position)."""
    got = df.toArrow()
    con.register("got_rows", got)
    want_n = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    assert got.num_rows == want_n, (got.num_rows, want_n)
    extra = con.execute(f"SELECT * FROM got_rows EXCEPT ALL ({sql}) LIMIT 5").fetchall()
    missing = con.execute(f"({sql}) EXCEPT ALL SELECT * FROM got_rows LIMIT 5").fetchall()
    assert not extra and not missing, (extra, missing)
