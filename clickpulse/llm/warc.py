"""Web archives in WARC format: writing pages as segmented records, and reassembling them.

A long record is cut into segments that name the record they continue, their
number and, in the last one, the total length. Reading gathers the segments by
that origin, orders them by number, verifies the total and undoes the chunked
transfer framing of the HTTP response they carry.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.arrow_text import flat_text
from clickpulse.session import new_run_dir

VERSION = b"WARC/1.1\r\n"
GZIP_MARK = b"\x1f\x8b"
# Two empty lines end every record; Spark's text writer puts them between rows.
RECORD_END = "\r\n\r\n"
SEGMENT_BYTES = 32_768
# Records in one archive file; with SEGMENT_BYTES this bounds the file.
FILE_RECORDS = 1_000
CHUNK_BYTES = 8_192
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SEGMENTS = "record_id string, kind string, uri string, digest string, refers_to string, page string, number int, total long, block binary"
PAYLOADS = "record_id string, kind string, uri string, digest string, refers_to string, page string, payload binary, whole boolean"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hex digits at a time become four letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """One record to write per page: ``record, id, uri, payload, digest, refers_to``.

    ``record`` is unique, whatever the ids. Of pages with equal payloads of at
    least ``least_bytes`` bytes the one with the largest id keeps it;
    ``refers_to`` of the others names its record. A null payload is an empty
    one. A page without id never revisits.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    uri = F.col("url") if "url" in pages.columns else F.lit(None).cast("string")
    # Stored, so that a page has the same record name wherever it is read.
    folder = new_run_dir(pages.sparkSession, "pages")
    named = pages.select(F.expr("uuid()").alias("record"), F.col(id_col).alias("id"), uri.alias("uri"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    named.write.option("compression", "zstd").parquet(folder)
    rows = pages.sparkSession.read.parquet(folder)
    shared = (
        (rows.where(F.length("payload") >= least_bytes) if least_bytes else rows)
        .groupBy("digest")
        .agg(F.max(F.struct("id", "record")).alias("keeper"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return rows.join(shared, "digest", "left").select(
        "record", "id", "uri", "payload", "digest", F.when(F.col("keeper.id") != F.col("id"), F.col("keeper.record")).alias("refers_to")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page: ``page, payload_bytes, payload_digest, record_type, refers_to``.

    Pages are ids as text. Length and digest are those of the payload as read
    back; a revisit has those of the page it refers to. Pages that repeat an
    id, or have none, each give a row.
    """
    read = reassemble(read_segments(spark, folder)).select(
        "record_id",
        "page",
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        "refers_to",
    )
    stored = f"{folder}-index"
    read.write.parquet(stored)
    records = spark.read.parquet(stored)
    full = records.where("record_type = 'response'")
    kept = full.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest", F.col("page").alias("origin"))
    revisits = records.where("record_type = 'revisit'").select("page", "record_type", "refers_to").join(kept, "refers_to", "left")
    return full.drop("record_id").unionByName(revisits.drop("refers_to").withColumnRenamed("origin", "refers_to"))


def _record_name(record: str) -> str:
    return f"<urn:uuid:{record}>"


def _head(fields: dict[str, object]) -> bytes:
    # A line break inside a value would end the header early.
    lines = (f"{k}: {re.sub('[\r\n]+', ' ', str(v))}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + "".join(lines).encode("utf-8", "replace") + b"\r\n"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP chunked transfer framing."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undoes chunked framing; raises ValueError where it is broken or cut off."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[line + 2 : line + 2 + size]
        at = line + 4 + size
        if len(part) < size or body[at - 2 : at] != b"\r\n":
            raise ValueError("broken chunk")
        parts.append(part)


def _records_of(
    record: str, id_: object, uri: str | None, payload: bytes, digest: str, refers_to: str | None, segment_bytes: int
) -> Iterator[bytes]:
    name = _record_name(record)
    # Quoted, so that blanks and line breaks of an id survive in a header.
    page = None if id_ is None else quote(str(id_))
    about = {"WARC-Page-ID": page, "WARC-Target-URI": uri or None, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if refers_to is not None:
        same = {"WARC-Type": "revisit", "WARC-Record-ID": name, "WARC-Refers-To": _record_name(refers_to), "WARC-Profile": SAME_PAYLOAD}
        yield _head(same | about | {"Content-Length": len(http)}) + http
        return
    block = http + chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        fields: dict[str, object] = {"WARC-Type": "response", "WARC-Record-ID": name} | about
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Segment-Origin-ID": name}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
            if number == len(parts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield _head(fields | {"Content-Length": len(part)}) + part


def write_archives(records: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, file_records: int = FILE_RECORDS) -> None:
    """Writes the rows of `page_records` as compressed WARC files below ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for record in _records_of(*row, segment_bytes):
                    out.append(record)
                    size += len(record)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
                        out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    (
        records.mapInArrow(run, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", RECORD_END)
        .option("maxRecordsPerFile", file_records)
        .option("compression", "gzip")
        .text(folder)
    )


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``SEGMENTS``."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        start = data.index(b"\r\n", at) + 2
        end = data.index(b"\r\n\r\n", start)
        f = _fields(data[start:end])
        begin = end + 4
        at = begin + int(f["content-length"])
        yield (
            f.get("warc-segment-origin-id", f.get("warc-record-id")),
            f.get("warc-type"),
            f.get("warc-target-uri"),
            f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            f.get("warc-refers-to"),
            unquote(f["warc-page-id"]) if "warc-page-id" in f else None,
            int(f["warc-segment-number"]) if "warc-segment-number" in f else None,
            int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None,
            data[begin:at],
        )


_SEGMENT_TYPES = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
_SEGMENT_NAMES = ["record_id", "kind", "uri", "digest", "refers_to", "page", "number", "total", "block"]


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and continuation record of the WARC files in a folder, compressed or not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat_text(batch.column(0))
            for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
                content = bytes(data[a:b])
                rows = list(parse_archive(gzip.decompress(content) if content.startswith(GZIP_MARK) else content))
                if rows:
                    columns = map(pa.array, map(list, zip(*rows, strict=True)), _SEGMENT_TYPES)
                    yield pa.RecordBatch.from_arrays(list(columns), names=_SEGMENT_NAMES)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("content").mapInArrow(run, SEGMENTS)


def reassemble(segments: DataFrame) -> DataFrame:
    """Whole payloads from records and their continuations.

    Returns ``record_id, kind, uri, digest, refers_to, page, payload, whole``.
    Segments are gathered by the record they continue and joined in order of their
    number. ``whole`` is false, and the payload null, where a segment is
    missing, the total length differs or the chunked framing is broken; a
    segment that occurs twice counts once. Records in one piece are not
    shuffled, and come back as often as they were written.
    """
    single = segments.where("number IS NULL").select(*_SEGMENT_NAMES[:6], "block", F.lit(True).alias("complete"))
    joined = F.expr("array_join(transform(parts, p -> cast(p.block AS string)), '')").cast("binary")
    several = (
        segments.where("number IS NOT NULL")
        .groupBy("record_id")
        .agg(
            F.min(F.when(F.col("number") == 1, F.struct("kind", "uri", "digest", "refers_to", "page"))).alias("first"),
            F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"),
            F.max("total").alias("total"),
        )
        .select("record_id", "first.*", joined.alias("block"), "total", "parts")
        .select(
            *_SEGMENT_NAMES[:6],
            "block",
            F.expr("coalesce(length(block) = total AND element_at(parts, -1).number = size(parts), false)").alias("complete"),
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, block, complete in zip(*(batch.column(i).to_pylist() for i in (1, 6, 7)), strict=True):
                payloads.append(_payload(block) if complete and kind != "revisit" else None)
            kinds = batch.column(1).to_pylist()
            intact = pa.array([p is not None or k == "revisit" for p, k in zip(payloads, kinds, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(payloads, pa.binary()), intact], names=[*_SEGMENT_NAMES[:6], "payload", "whole"]
            )

    return single.unionAll(several).mapInArrow(run, PAYLOADS)


def _payload(block: bytes) -> bytes | None:
    head, _, body = block.partition(b"\r\n\r\n")
    try:
        return unchunked(body) if "chunked" in _fields(head).get("transfer-encoding", "") else body
    except ValueError:
        return None
