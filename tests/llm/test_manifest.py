"""The dataset manifest against trees built one node at a time."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import merkle

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a tree and, for every leaf, what stands left and right of its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            run = nodes[i - i % 3 : i - i % 3 + 3]
            way.append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
        at = [i // 3 for i in at]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append((row.doc_id is not None, row.doc_id or 0, leaf(row), row.doc_id))
    trees = [climb([r[2] for r in sorted(groups[k])]) for k in sorted(groups, key=lambda k: (k is not None, (k or "").encode()))]
    root, tops = climb([top for top, _ in trees])
    found = []
    for key, (top, ways), rest in zip(sorted(groups, key=lambda k: (k is not None, (k or "").encode())), trees, tops, strict=True):
        found += [(r[3], r[2], top, root, tuple(way + rest)) for r, way in zip(sorted(groups[key]), ways, strict=True)]
    return sorted(found, key=repr)


@pytest.fixture(params=[7, 1])
def levels(request, monkeypatch):
    """Trees within one block, and trees of many passes."""
    monkeypatch.setattr(merkle, "LEVELS", request.param)
    monkeypatch.setattr(merkle, "BLOCK", 3**request.param)


def test_manifest_equals_plain_trees(spark, levels):
    rows = [(i, f"text {i}\n", "en", "hot", i, "t", 1, "d") for i in range(40)]
    rows += [(i, "é" * i, None, f"s{i % 4}", None, "t", 1, "d") for i in range(40, 50)]
    rows += [(60, None, None, None, None, None, None, None), (None, "", "", "", 0, "", 0, "")]
    rows += [(7, "text 7\n", "en", "hot", 7, "t", 1, "d"), (7, "other", "en", "hot", 7, "t", 1, "d"), (70, "long " * 50_000, "en", "one", 1, "", 0, "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = [(r.id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in merkle.manifest(docs).collect()]
    assert sorted(got, key=repr) == plain_manifest(docs.collect())


def test_odd_documents_equal_plain_trees(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = [(r.id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in merkle.manifest(docs).collect()]
    assert sorted(got, key=repr) == plain_manifest(docs.collect())


def test_altered_copies_are_told_from_true_ones(spark):
    # Texts made up for the test, some of them altered on purpose.
    rows = [(i, "a\nb", "en", "s", 3, None, None, None) for i in range(10)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("copy", F.when(F.col("doc_id") < 4, "ab").otherwise(F.col("text")))
    found = merkle.checked_copies(docs, "copy").collect()
    assert sorted((r.doc_id, r.verified) for r in found) == [(i, i >= 4) for i in range(10)]
    assert merkle.checked_copies(docs.limit(0), "copy").collect() == []
