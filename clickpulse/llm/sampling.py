"""Bounded training samples that don't depend on how a table is split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, rows: int, where: Column, id_col: str = "doc_id", text_col: str = "text", most_chars: int = 20_000) -> list[str]:
    """Up to ``rows`` whole texts that meet ``where``, in the order of a hash of their id.

    Texts over ``most_chars`` are not drawn, so the sample has a bounded size.
    The last hash to draw is found first, so that tasks hand on numbers and
    only drawn texts leave them.
    """
    fit = docs.where(where & (F.length(text_col) <= most_chars)).select(F.col(text_col).alias("text"), F.xxhash64(id_col).alias("turn"))
    last = fit.select("turn").orderBy("turn").limit(rows).agg(F.max("turn")).first()[0]
    if last is None:
        return []
    return [r["text"] for r in fit.where(F.col("turn") <= last).orderBy("turn", "text").limit(rows).collect()]
