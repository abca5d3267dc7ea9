"""A stored summary per item and day that grows with the archive.

``<path>/totals/day=<ms>`` holds one folder per UTC day, ``<path>/runs`` the
landing runs added so far. Adding a run works out again the days for which it
holds events, late ones included, and replaces those folders only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.times import day_start
from clickpulse.operators.archive import daily_totals, run_rows, without_replays
from clickpulse.sources.tables import is_folder

SCHEMA = "day long, itemid long, events long, page_views long, favs long, carts long, buys long, users long"


@dataclass(frozen=True)
class DailyTotals:
    path: str

    def runs(self, spark: SparkSession) -> list[int]:
        """The launch times of the runs added so far."""
        if not is_folder(spark, f"{self.path}/runs"):
            return []
        return [row.job_start for row in spark.read.parquet(f"{self.path}/runs").distinct().collect()]

    def add_run(self, archived: DataFrame, job_start: int) -> None:
        """Brings the summary up to date with one run of the archive.

        Events that earlier runs hold too count once. Runs may come in any order
        and again; a call that failed half-way is made good by the next one.
        """
        spark = archived.sparkSession
        known = sorted({*self.runs(spark), job_start})
        # The archive is filed by year and month, so only months that the run reaches are read.
        filed = archived.withColumn("day", day_start())
        days = run_rows(filed, job_start).select("year", "month", "day").distinct()
        touched = filed.where(F.col("job_start").isin(known)).join(days, ["year", "month", "day"], "left_semi")
        totals = daily_totals(without_replays(touched)).hint("rebalance", "day")
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.path}/totals")
        spark.createDataFrame([(job_start,)], "job_start long").coalesce(1).write.mode("append").parquet(f"{self.path}/runs")

    def read(self, spark: SparkSession) -> DataFrame:
        if not is_folder(spark, f"{self.path}/totals"):
            return spark.createDataFrame([], SCHEMA)
        columns = [field.split()[0] for field in SCHEMA.split(", ")]
        return spark.read.schema(SCHEMA).parquet(f"{self.path}/totals").select(*columns)
