"""Web archives: writing pages as WARC records, and reading them back whole.

A response that is longer than one record may be is continued in further records.  The reader groups
these segments by the record they continue, puts them in order, verifies their total length and
decodes the chunked transfer framing.  A payload that was already written is a revisit record that
names the first.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.corpus import PAGES, land
from tally.plans.tables import load
from tally.workspace import fresh_dir

#: Longest record block; what exceeds it goes to continuation records.
SEGMENT_BYTES = 16 << 10

#: Payloads shorter than this are always written out.
MIN_REVISIT_BYTES = 100

CHUNK_BYTES = 4 << 10
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

RECORD_FIELDS = {
    "record_type": pa.string(),
    "record_id": pa.string(),
    "segment": pa.int64(),
    "total_bytes": pa.int64(),
    "page_id": pa.string(),
    "refers_to": pa.string(),
    "digest": pa.string(),
    "block": pa.binary(),
}
RECORD_SCHEMA = (
    "record_type string, record_id string, segment long, total_bytes long, page_id string, refers_to string, "
    "digest string, block binary"
)


def to_chunks(payload: bytes) -> bytes:
    parts = (payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises ValueError if it is cut off."""
    stream, parts = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        parts.append(stream.read(size))
        if len(parts[-1]) < size or stream.read(2) != b"\r\n":
            raise ValueError("a chunk is cut off")
    return b"".join(parts)


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record without the two line ends that close it."""
    fields = fields | {"Content-Length": len(block)}
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def page_records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"] is not None:
        head = f"{HTTP_HEAD}Content-Length: {len(page['payload'])}\r\n\r\n"
        more = {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To-Page-ID": page["refers_to"]}
        yield record(fields | more, head.encode())
        return
    block = f"{HTTP_HEAD}Transfer-Encoding: chunked\r\n\r\n".encode() + to_chunks(page["payload"])
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    for number, start in enumerate(range(0, len(block), segment_bytes), 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                "WARC-Date": date,
                "WARC-Target-URI": page["url"],
                "WARC-Segment-Origin-ID": record_id,
            }
        last = start + segment_bytes >= len(block)
        total = {"WARC-Segment-Total-Length": len(block)} if last else {}
        yield record(fields | {"WARC-Segment-Number": number} | total, block[start : start + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, those with the smallest page_id are
    responses and the others revisit it.  A NULL html is an empty payload, and a page without page_id
    is a response unless another page with its payload has one.  Spark's text writer closes each
    record as it would a line, so the folder can be in any storage that Spark reaches.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [r for page in batch.to_pylist() for r in page_records(page, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        hashed.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
    )
    repeated = land(repeated, "repeated-payloads")  # stored, so that Spark can split a payload with many pages
    (
        hashed.join(repeated, "digest", "left")
        .withColumn("refers_to", F.expr("CASE WHEN NOT page_id <=> first_id THEN first_id END"))
        .select("page_id", "url", "payload", "digest", "refers_to")
        .mapInArrow(write, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .text(path)
    )


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one archive file, gzipped as a whole or record by record, or plain."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()) and b":" in line:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        length = int(fields.get("content-length", 0))
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
            "segment": number and int(number),
            "total_bytes": int(total) if total else None if number else length,
            "page_id": fields.get("warc-page-id"),
            "refers_to": fields.get("warc-refers-to-page-id"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
            "block": stream.read(length),
        }


def decode(blocks: list[bytes], total_bytes: int | None) -> tuple[bytes | None, int | None]:
    """The payload of an HTTP response and its size; neither if the response is not whole."""
    message = b"".join(blocks)
    if len(message) != total_bytes:
        return None, None
    head, _, body = message.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if fields.get(b"transfer-encoding", b"").strip() == b"chunked":
        try:
            body = from_chunks(body)
        except ValueError:
            return None, None
        return body, len(body)
    return body, int(fields.get(b"content-length", len(body)))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per response and revisit of the WARC files under ``path``, segments put together.

    Returns page_id, record_type, refers_to, digest (as written), payload_bytes and payload.  Payload
    and size are NULL if a segment is missing or the length is wrong.  A revisit has the size of the
    payload that it stands for, and an empty payload.  Spark hands over each file whole, so a file may have
    2 GB at most.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, held = pa.schema(RECORD_FIELDS.items()), []
        for batch in batches:
            for content in batch.column("content"):
                for found in parse_records(content.as_py()):
                    held.append(found)
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held = []
        yield pa.RecordBatch.from_pylist(held, schema=schema)

    def join_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = ["page_id", "record_type", "refers_to", "digest"]
        for batch in batches:
            joined = zip(batch.column("blocks").to_pylist(), batch.column("total_bytes").to_pylist(), strict=True)
            decoded = [decode(blocks, total) for blocks, total in joined]
            columns = [pa.array([size for _, size in decoded], pa.int64()), pa.array([p for p, _ in decoded], pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), *columns], names=[*kept, "payload_bytes", "payload"]
            )

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)
    columns = ["page_id", "record_type", "refers_to", "digest"]
    whole = records.where("segment IS NULL AND record_type IN ('response', 'revisit')")
    whole = whole.select(*columns, "total_bytes", F.array("block").alias("blocks"))
    in_order = F.sort_array(F.collect_list(F.struct("segment", "block")))["block"]
    joined = (
        records.where("segment IS NOT NULL")
        .groupBy("record_id")
        .agg(
            *(F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in columns),
            F.max("total_bytes").alias("total_bytes"),
            in_order.alias("blocks"),
        )
        .where("record_type = 'response'")
        .drop("record_id")
    )
    return whole.union(joined).mapInArrow(
        join_and_decode,
        "page_id string, record_type string, refers_to string, digest string, payload_bytes long, payload binary",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stored page, read the archives back and describe each page's record.

    The digest of a response is taken from the payload as read.
    """
    path = fresh_dir(spark, "web-archives")
    pages = load(spark, data_dir, PAGES)
    write_archives(pages, path)
    page_id = pages.schema["page_id"].dataType
    digest = F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256))
    return read_archives(spark, path).select(
        F.col("page_id").cast(page_id).alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(page_id).alias("refers_to"),
    )
