"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.session import new_run_dir


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every id with a link; the component is its smallest id.

    Links are turned into stars step by step: each id hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise, until
    nothing changes. The number of steps grows with the logarithm of the
    longest chain. Links with a null end and links to itself count for nothing.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    # Every link runs from the larger to the smaller id.
    down = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    step, before = 0, None
    while True:
        path = f"{folder}/{step}"
        down.write.parquet(path)
        down = spark.read.parquet(path)
        now = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return down.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
                down.select("v", "v").distinct()
            )
        before, step = now, step + 1
        both = down.unionAll(down.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        root = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(root, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        down = smaller.unionAll(root.select("u", F.col("m").alias("v"))).distinct()
