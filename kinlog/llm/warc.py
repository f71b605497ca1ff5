"""WARC archives whose repeated payloads are stored once and referred to by revisit records."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.llm.binary_files import read_files, write_blocks
from kinlog.session import materialize, run_dir

_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILE_BYTES = 32 << 20  # a file is read as one row, so it has about this size


def resolve(pages: DataFrame, least: int = 100) -> DataFrame:
    """Decide for each page whether its payload is stored or referred to.

    Takes ``page_id``, ``url``, ``html`` and adds ``payload``, ``payload_digest`` and ``refers_to``. Only
    digests, sizes and ids are shuffled. Of equal payloads of at least ``least`` bytes, the smallest
    ``page_id`` keeps its payload (each of them, if rows repeat it), the others refer to it. A null html
    is an empty payload. Rows without ``page_id`` keep theirs.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    headers = hashed.where(F.octet_length("payload") >= least).groupBy("payload_digest")
    # One row for each payload that occurs again: Spark broadcasts it only while it is small.
    originals = materialize(headers.agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    return hashed.join(originals, "payload_digest", "left").withColumn("refers_to", again).drop("original")


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write one WARC/1.1 record for each resolved page below ``path``, with new headers.

    Record ids hold the page ids. A page without url has the target ``about:blank``; white space in a url
    is percent-encoded.
    """
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(_END),
    )
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("page_id")),
        line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        line("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.lit("about:blank"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id("refers_to")), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(_END),
    )
    mean = resolved.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    write_blocks(resolved, F.concat(head, body), path, _END, per_file=max(1, int(_FILE_BYTES / (mean + 600))))


def _records(content: memoryview) -> Iterator[tuple]:
    """``(page_id, record_type, target, digest, refers_to, payload_bytes, payload)`` of a file's records."""
    at = 0
    while at < len(content):
        window = 1 << 12
        while (end := bytes(content[at : at + window]).find(b"\r\n\r\n")) < 0 and at + window < len(content):
            window *= 2
        if end < 0:
            raise ValueError(f"the record at byte {at} has no end of its headers")
        names = dict(re.findall(r"(?m)^([\w-]+): (.*?)\r?$", bytes(content[at : at + end]).decode()))
        at += end + 4
        block = content[at : at + int(names["Content-Length"])]
        at += len(block) + 4
        split = bytes(block[: 1 << 12]).find(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", bytes(block[:split]))[1])
        page, original = (re.fullmatch(r"<urn:page:(-?\d*)>", names.get(k, "<urn:page:>"))[1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        payload = bytes(block[split + 4 :]) if names["WARC-Type"] == "response" else None
        digest = names["WARC-Payload-Digest"].removeprefix("sha256:")
        yield int(page) if page else None, names["WARC-Type"], names["WARC-Target-URI"], digest, int(original) if original else None, size, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records below ``path``: a revisit has no ``payload``, but its size, digest and original's id."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("target", pa.string()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in _records(memoryview(content.as_buffer())):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return read_files(spark, path).select("content").mapInArrow(
        run, "page_id bigint, record_type string, target string, payload_digest string, refers_to bigint, payload_bytes bigint, payload binary")


def restore_payloads(records: DataFrame) -> DataFrame:
    """Give revisit records their originals' payloads, by digest."""
    stored = records.where("record_type = 'response'").select("payload_digest", F.col("page_id").alias("refers_to"), F.col("payload").alias("original"))
    stored = stored.dropDuplicates(["payload_digest", "refers_to"])
    joined = records.join(stored, ["payload_digest", "refers_to"], "left")
    return joined.withColumn("payload", F.coalesce("payload", "original")).drop("original")


def archive_report(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and report from the archives how each payload is kept."""
    path = run_dir(spark, "warc")
    write_archives(resolve(spark.read.parquet(f"{tables}/pages.parquet")), path)
    records = read_archives(spark, path)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to", "target",
    )
