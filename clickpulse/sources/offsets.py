"""Where the consumer groups of a topic keep the offsets they have reached.

Offsets are only ever added, a small file per save; the last save of a group and
partition counts. Groups don't touch each other's offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import is_folder

SCHEMA = "group_id string, msg_partition int, committed_offset long, committed_at timestamp, save long"


@dataclass(frozen=True)
class OffsetStore:
    path: str

    def _saves(self, spark: SparkSession) -> DataFrame:
        if not is_folder(spark, self.path):
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).parquet(self.path)

    def add(self, offsets: DataFrame) -> None:
        """Saves rows of ``group_id, msg_partition, committed_offset, committed_at``."""
        saves = self._saves(offsets.sparkSession)
        save = (saves.agg(F.max("save")).first()[0] or 0) + 1
        columns = ["group_id", "msg_partition", "committed_offset", "committed_at"]
        offsets.select(*columns, F.lit(save).cast("long").alias("save")).coalesce(1).write.mode("append").parquet(self.path)

    def save(self, spark: SparkSession, group_id: str, positions: dict[int, int]) -> None:
        """Saves the next offset to read of each partition for one group."""
        rows = [(group_id, partition, offset) for partition, offset in positions.items()]
        found = spark.createDataFrame(rows, "group_id string, msg_partition int, committed_offset long")
        self.add(found.withColumn("committed_at", F.current_timestamp()))

    def read(self, spark: SparkSession) -> DataFrame:
        """The offsets that count: ``group_id, msg_partition, committed_offset, committed_at``."""
        last = F.max_by(F.struct("committed_offset", "committed_at"), "save").alias("last")
        return self._saves(spark).groupBy("group_id", "msg_partition").agg(last).select("group_id", "msg_partition", "last.*")

    def positions(self, spark: SparkSession, group_id: str) -> dict[int, int]:
        """The next offset of each partition for which the group has saved one."""
        rows = self.read(spark).where(F.col("group_id") == group_id).collect()
        return {row.msg_partition: row.committed_offset for row in rows}
