"""Sketches never hide a similar pair, and few others leave the task."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickpulse.llm.close_pairs import close_pairs, earlier_pairs
from clickpulse.llm.jaccard_join import similar_documents


@pytest.mark.parametrize("part_sets", [2_000, 7])
def test_groups_give_all_similar_pairs_and_few_others(spark, part_sets):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(200)]
    # One family of sets that differ from the same one in 0 to 40 elements.
    sets = {i: {*base[rng.randrange(41) :], *(rng.getrandbits(64) for _ in range(rng.randrange(20)))} for i in range(60)}
    packed = [(i, np.array(sorted(s), np.uint64).tobytes()) for i, s in sets.items()]
    groups = [(key, i, i // 2, None, None) for key in (1, 2) for i in sets if i % 3 != key] + [(3, 0, 0, None, None), (3, 1, 0, None, None)]
    found = close_pairs(
        spark.createDataFrame(groups, "key long, id long, component long, region long, far double"),
        spark.createDataFrame(packed, "id long, shingles binary").repartition(3),
        80,
        part_sets,
    )
    got = [(r.a, r.b) for r in found.collect()]
    met = {(a, b) for a, b in itertools.combinations(sets, 2) if a // 2 != b // 2 and any(a % 3 != key and b % 3 != key for key in (1, 2))}

    def likeness(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    assert len(got) == len(set(got)) and met.issuperset(got)
    assert {p for p in met if likeness(*p) >= 0.8} <= set(got)
    assert all(likeness(*p) >= 0.7 for p in got) and len(got) < len(met)


@pytest.mark.parametrize("part_sets", [2_000, 25])
def test_each_open_set_meets_the_closest_before_it_or_all(spark, part_sets):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(60)]
    # Sets 0 to 79 differ from the same one in one element; the last ones are like no other.
    sets = [{*base, rng.getrandbits(64)} if i < 80 else {rng.getrandbits(64) for _ in range(60)} for i in range(90)]
    packed = spark.createDataFrame([(i, np.array(sorted(s), np.uint64).tobytes()) for i, s in enumerate(sets)], "id long, shingles binary")
    # Every third set is decided already: others are compared with it, but it with none.
    groups = spark.createDataFrame([(1, i, 100 - i, i % 3 > 0) for i in range(90)], "key long, id long, place long, open boolean")
    want = {(a, b) for a in range(80) for b in range(a) if b % 3}
    assert {(r.a, r.b) for r in earlier_pairs(groups, packed, 75, False, part_sets).collect()} == want
    closest = [(r.a, r.b) for r in earlier_pairs(groups, packed, 75, True, part_sets).collect()]
    parts = 90 // part_sets + 1
    assert want.issuperset(closest) and {b for _, b in closest} == {b for _, b in want}
    assert len(closest) <= parts * len({b for _, b in want})


def test_wide_sets_reach_python_in_small_batches(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three")], "doc_id long, text string")
    assert {r.component_id for r in similar_documents(docs).collect()} == {1}

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    wide = spark.range(0, 3_000, 1, 1).select(F.repeat(F.lit("x"), 10_000).cast("binary").alias("shingles"))
    assert max(r.size for r in wide.mapInArrow(sizes, "size long").collect()) < 10_000_000
