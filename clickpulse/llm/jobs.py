"""The training-data operators over a folder of tables.

Each job takes the Spark session and a folder holding its tables as
``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import collocations, decontamination, exact_dedup, jaccard_join, language, line_dedup, packing, pii, secrets, spans, toxicity, warc
from clickpulse.session import new_run_dir
from clickpulse.sources.tables import read_table


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the web pages to WARC archives, equal ones as revisits, and reads them back."""
    pages = read_table(spark, folder, "pages")
    archives = new_run_dir(spark, "warc")
    warc.write_archives(warc.page_records(pages), archives)
    id_type = pages.schema["page_id"].dataType
    return warc.archived_pages(spark, archives).select(
        F.col("page").try_cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast(id_type).alias("refers_to"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenizes all documents and packs them into sequences of 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.document_pieces(read_table(spark, folder, "documents"), tokenizer))


def held_out(doc_id: str = "doc_id"):
    """Documents kept back from learning: a quarter of them, by checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.learn(language.labelled_sample(docs.where(~held_out())))
    return language.identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and how much of each."""
    found = decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "spans",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 75% or more."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """How severe the abuse in every document is, learned from the toxic labels."""
    docs = read_table(spark, folder, "documents")
    return toxicity.severity(docs, toxicity.learn(docs, read_table(spark, folder, "labels")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document repeat an earlier line of any document."""
    found = line_dedup.repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of what rules find, and all spans."""
    docs = read_table(spark, folder, "documents")
    return spans.summary(secrets.find_secrets(docs, secrets.learn(docs)), secrets.KINDS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what rules find, and all spans."""
    docs = read_table(spark, folder, "documents")
    return spans.summary(pii.find_personal_data(docs, pii.learn(docs)), pii.KINDS)


def strong_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words occur together far more often than apart."""
    return collocations.collocations(read_table(spark, folder, "documents"))
