"""Exact duplicates by most-significant-byte radix partitioning.

Documents are split by their leading bytes, every group that still holds more
than one document is split again by the bytes that follow, and so on until a
group is down to one document or its texts have ended. Texts whose bytes have
all agreed are equal, so no digest decides anything. Each round compares a
longer run of bytes than the last, so even a text of many megabytes needs only
a handful of rounds, and only documents that still have a twin take part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import new_run_dir

FIRST_BYTES = 32
GROWTH = 128


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    first_bytes: int = FIRST_BYTES,
    growth: int = GROWTH,
) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after `one_space`. Of equal texts the
    smallest id stays (nulls sort last); where several rows have it, one of
    them does. Every row comes back and is judged by its own text, also where
    ids are repeated or null. Null texts are empty texts; an empty table gives
    no rows. Other columns are ignored. ``text_sha256`` describes the text and
    tells groups apart whose smallest ids are the same; it plays no part in
    finding duplicates.

    A group holding a large share of all rows is counted before it is shuffled,
    and its members join their count in as many tasks as adaptive execution
    cuts the skewed partition into.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "radix")
    body = one_space(F.col(text_col))
    level = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.sha2(body.cast("binary"), 256).alias("sha"),
        body.cast("binary").alias("rest"),
    ).withColumn("group", F.when(F.lit(False), _name()))
    width, done, rounds = first_bytes, [], 0
    while True:
        path = f"{folder}/{rounds}"
        _split(level, width).write.parquet(path)
        split = spark.read.parquet(path)
        done.append(split.where("settled").select("id", "row", "group", "size", "sha"))
        level = split.where("NOT settled").select("id", "row", "group", "sha", "rest")
        if level.isEmpty():
            break
        rounds += 1
        width *= growth
    found = reduce(DataFrame.unionAll, done)
    smallest = found.where(F.col("id").eqNullSafe(F.col("group.id")) & (F.col("size") > 1))
    # Where several rows of a group have its smallest id, the first of them stays.
    tied = smallest.groupBy("group").agg(F.min("row").alias("first"), F.count("*").alias("ties")).where("ties > 1")
    tied.select("group", "first").write.parquet(f"{folder}/tied")
    f, t = found.alias("f"), spark.read.parquet(f"{folder}/tied").alias("t")
    alone = F.col("f.size") == 1
    return f.join(t, F.col("f.group") == F.col("t.group"), "left").select(
        F.col("f.id").alias(id_col),
        F.when(alone, F.col("f.id")).otherwise(F.col("f.group.id")).alias("keep_id"),
        F.col("f.size").alias("group_size"),
        (alone | (F.col("f.id").eqNullSafe(F.col("f.group.id")) & F.coalesce(F.col("f.row") == F.col("t.first"), F.lit(True)))).alias("kept"),
        F.col("f.sha").alias("text_sha256"),
    )


def _name() -> Column:
    """What a group is called after its first member; null ids come last."""
    return F.struct(F.col("id").isNull().alias("late"), "id", "sha")


def _split(level: DataFrame, width: int) -> DataFrame:
    """Splits every group by its next ``width`` bytes; documents that are alone then have no group."""
    digits = level.select(
        "id",
        "row",
        "group",
        "sha",
        "rest",
        F.substring("rest", 1, width).alias("digit"),
        (F.length("rest") <= width).alias("ended"),
    )
    twins = (
        digits.groupBy("group", "digit", "ended")
        .agg(F.min(_name()).alias("least"), F.count("*").alias("size"))
        .where("size > 1")
    )
    d, t = digits.alias("d"), twins.alias("t")
    same = (
        F.col("d.group").eqNullSafe(F.col("t.group"))
        & (F.col("d.digit") == F.col("t.digit"))
        & (F.col("d.ended") == F.col("t.ended"))
    )
    settled = F.col("t.size").isNull() | F.col("d.ended")
    return d.join(t, same, "left").select(
        "d.id",
        "d.row",
        F.col("t.least").alias("group"),
        F.coalesce("t.size", F.lit(1).cast("long")).alias("size"),
        "d.sha",
        settled.alias("settled"),
        F.when(~settled, F.expr(f"substring(d.rest, {width + 1})")).alias("rest"),
    )
