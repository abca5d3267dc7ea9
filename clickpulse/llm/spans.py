"""Spans found in texts: kinds, places, and running a finder over a table."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import flat_text, small_batches

# Kind, first character and the one after the last, counted in code points.
Span = tuple[str, int, int]
_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("rule", pa.bool_())]))


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def apart(found: list[Span], spans: list[Span]) -> list[Span]:
    """The found spans that overlap none of the others."""
    if not spans:
        return found
    taken = sorted((a, b) for _, a, b in spans)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reach[before - 1] <= start

    return [f for f in found if free(f[1], f[2])]


def find_spans(
    docs: DataFrame,
    model: Broadcast,
    finder: Callable[[list[str], object], list[tuple[list[Span], list[Span]]]],
    kinds: tuple[str, ...],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """``id, spans`` where ``rule`` tells spans found by rule from those a model adds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 4_000_000):
            data, bounds = flat_text(batch.column(1))
            bounds = bounds.tolist()
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(bounds, bounds[1:], strict=False)]
            rows = []
            for by_rule, added in finder(texts, model.value):
                sure = set(by_rule)
                rows.append([{"kind": k, "start": a, "end": b, "rule": (k, a, b) in sure} for k, a, b in in_order(by_rule + added, kinds)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _TYPE)], names=["id", "spans"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long,rule:boolean>>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def joined(spans: str) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def summary(found: DataFrame, kinds: tuple[str, ...], id_col: str = "doc_id") -> DataFrame:
    """Counts by kind of the spans found by rule, a digest of them, and all spans as text."""
    counts = [F.expr(f"cast(size(filter(spans, s -> s.rule AND s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in kinds]
    return found.select(id_col, *counts, F.sha2(joined("filter(spans, s -> s.rule)"), 256).alias("base_sha256"), joined("spans").alias("spans"))
