"""A manifest that lets anyone check a row of a dataset against one digest.

Every row is a leaf of its group's tree, leaves ascending by id. Three
neighbours make one node of the next level until one node is left; the groups'
last nodes make one more tree, whose root stands for the whole dataset. A row's
proof lists the digests beside its way to the root: whoever holds the row and
its proof can work out the root.

The trees are climbed with lag and lead windows. On each level a node's row
finds its siblings a fixed number of rows away, masked by its slot in the run
and the run's length, and the row of a run's first child becomes the parent.
A window covers a block of 3^7 leaves, so a group of any size is spread over
many tasks; the blocks' tops are the leaves of the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.session import new_run_dir

RUN = 3
LEVELS = 7
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """The digest of a row: every field with its length in bytes, ``-`` for null."""
    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """The rows with their ``place`` in their ``tree`` and the tree's ``total`` of rows.

    Rows are sorted over all tasks; a row's place is its place within its task
    plus what earlier tasks hold of its tree.
    """
    keys = ["tree", *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    # The high bits of the number name the task that wrote the row.
    rows = rows.sparkSession.read.parquet(f"{folder}/rows").withColumn("task", F.shiftright("at", 33))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("size")).select(
        "tree",
        "task",
        (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(whole).alias("total"),
    )
    shares.write.parquet(f"{folder}/shares")
    shares = rows.sparkSession.read.parquet(f"{folder}/shares")
    return rows.join(shares, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _whole(number: str, size: int) -> Column:
    return F.expr(f"{number} div {size}")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Adds to every node the siblings on its way up its block, and the block's top to its first node."""
    window = Window.partitionBy("tree", "block").orderBy("place")
    nodes = nodes.withColumn("block", _whole("place", BLOCK)).withColumn("node0", F.col("digest"))
    for level in range(LEVELS):
        step, node = RUN**level, f"node{level}"
        count = _whole(f"(total + {step - 1})", step)
        index = _whole("place", step)
        slot = index % RUN
        length = F.least(F.lit(RUN), count - index + slot)
        sides = [F.lag(node, 2 * step), F.lag(node, step), F.lead(node, step), F.lead(node, 2 * step)]
        present = [slot >= 2, slot >= 1, slot + 1 < length, slot + 2 < length]
        nodes = nodes.select("*", *[side.over(window).alias(f"side{i}") for i, side in enumerate(sides)])
        left, right = (
            F.concat(*[F.when(present[i], F.col(f"side{i}")).otherwise("") for i in pair]) for pair in ((0, 1), (2, 3))
        )
        # A tree's single last node has no siblings and no parent.
        going_on = (count > 1) & (F.col("place") % step == 0)
        parent = F.when(count > 1, F.sha2(F.concat(node, right), 256)).otherwise(F.col(node))
        nodes = nodes.select(
            "*",
            F.when(going_on, F.struct(left.alias("left"), right.alias("right"))).alias(f"siblings{level}"),
            F.when(F.col("place") % (RUN * step) == 0, parent).alias(f"node{level + 1}"),
        ).drop("side0", "side1", "side2", "side3")
    return nodes


def _passes(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, up to one node per tree."""
    passes = [nodes]
    while True:
        path = f"{folder}/{len(passes)}"
        _climbed(passes[-1]).where(F.col("place") % BLOCK == 0).select(
            "tree",
            F.col("block").alias("place"),
            _whole(f"(total + {BLOCK - 1})", BLOCK).alias("total"),
            F.col(f"node{LEVELS}").alias("digest"),
        ).write.parquet(path)
        passes.append(nodes.sparkSession.read.parquet(path))
        if (passes[-1].agg(F.max("total")).first()[0] or 1) == 1:
            return passes


def _proved(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first pass with their ``proof``, and what ``above`` holds for each tree.

    ``above`` has ``tree``, the ``proof`` that goes on from the tree's top, and other columns.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(passes[:-1]):
        so_far = Window.partitionBy("tree", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        # The node that a row lies under is the last one at or before it.
        steps = [F.last(f"siblings{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
        below = _climbed(nodes).select(*nodes.columns, "block", F.array(*steps).alias("steps"))
        own = F.filter("steps", lambda step: step.isNotNull())
        joined = below.join(above.withColumnRenamed("proof", "rest"), ["tree", "block"])
        joined = joined.withColumn("proof", F.concat(own, F.col("rest"))).drop("rest", "steps", "block")
        above = joined if nodes is passes[0] else joined.drop("total", "digest").withColumnRenamed("place", "block")
    return above


def manifest(docs: DataFrame, received: Column | None = None, fields: tuple[str, ...] = FIELDS, group: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``id, leaf, subroot, root, proof, received``.

    ``fields`` are what a leaf's digest covers; the first of them is the id.
    Leaves ascend by id within ``group``, nulls first, and rows with one id by
    their digest. Groups ascend too, null before all others. ``subroot`` is the
    top of the group's tree. ``proof`` lists, level by level up to the root, the
    digests to the left and right of the row's way. ``received`` is any digest
    to carry along, such as that of a copy to be checked with `folded`.

    Null fields, empty and long texts each have digests of their own. Equal
    rows each come back, with proofs of their own. An empty table gives no
    rows. Columns other than ``fields`` and ``group`` are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "merkle")
    docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(fields[0]).alias("id"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"),
        (F.lit(None).cast("string") if received is None else received).alias("received"),
        # Tells equal rows apart, so that any number of them can be dealt over tasks.
        F.monotonically_increasing_id().alias("copy"),
    ).write.parquet(f"{folder}/leaves")
    leaves = _numbered(spark.read.parquet(f"{folder}/leaves"), ["id", "digest", "copy"], f"{folder}/placed")
    trees = _passes(leaves, f"{folder}/trees")

    tops = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    forest = _passes(_numbered(tops, ["group"], f"{folder}/groups"), f"{folder}/forest")
    root = forest[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    groups = _proved(forest, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _proved(trees, groups).select("id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "received")


def checked_copies(docs: DataFrame, copied_text: str) -> DataFrame:
    """Checks a copy of every document's text, in column ``copied_text``, against the documents' manifest.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified``: the manifest with a digest of the proof, the root that the copy
    leads to, and whether it is the right one.
    """
    copy = leaf_digest([F.col(copied_text if f == "text" else f) for f in FIELDS])
    digests = F.array_join(F.transform("proof", lambda step: F.concat(step.left, step.right)), "")
    return (
        manifest(docs, copy)
        .withColumn("folded_root", folded(F.col("received"), F.col("proof")))
        .select(
            F.col("id").alias("doc_id"),
            "leaf",
            "subroot",
            "root",
            F.sha2(digests, 256).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
