"""Session settings the jobs rely on, and where they keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Read and print instants in UTC, the zone of archive folders and reports."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def allow_repeated_json_keys(spark: SparkSession) -> None:
    """Let JSON parsing keep the last value of a repeated key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def replace_unencodable(spark: SparkSession) -> None:
    """Let encoding write ``?`` for a character that a charset lacks instead of failing."""
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


ARROW_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES = 8_000_000


def small_arrow_batches(spark: SparkSession) -> None:
    """Hand rows to Python a few megabytes at a time, so that wide ones don't fill the workers' memory."""
    spark.conf.set(ARROW_BYTES_KEY, ARROW_BYTES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``; a job that
    needs somewhere to write and was given no explicit location writes below it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_DIR_KEY} is not set: point it at a folder every executor can reach"
            )
        # A single-machine session has no shared storage to name; its own
        # temporary folder is reachable by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB, off the JVM heap, unless a provider is chosen.

    Window state grows with the number of open (item, window) pairs, which the
    default in-memory provider would hold on the heap of each executor. The
    provider is recorded in a query's checkpoint when it first starts.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) in (None, ""):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        # Commit only the changes of each batch instead of a full snapshot.
        spark.conf.set(CHANGELOG_KEY, "true")


CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
