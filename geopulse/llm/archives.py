"""Web archives (WARC) of pages in which repeated payloads are stored once and revisited."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.storage import file_system, map_batches, stored
from geopulse.plans.pipeline import new_workspace

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds digest (SHA-1 in hex) and original to page_id, url and payload.

    Of equal payloads with at least min_bytes, the page with the largest page_id is
    the original of all others; original is null where a page keeps its own payload.
    Only digests that occur more than once are joined back to the pages.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    headers = pages.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("original"))
    repeated = stored(headers.where("n > 1").select("digest", "original"), "repeated-payloads")
    joined = pages.join(repeated, "digest", "left")
    return joined.withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One record with fresh headers. The page number and payload length are extension fields."""
    fields = [
        ("WARC-Type", "response" if original is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url or "about:blank")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("X-Page", "" if page_id is None else str(page_id)),
        ("X-Payload-Length", str(len(payload))),
    ]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if original is None:
        block += payload
    else:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(original)), ("X-Refers-To-Page", str(original))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = 0, archive_bytes: int = 1 << 28) -> DataFrame:
    """Writes a gzip member per page into .warc.gz files in folder; returns their paths and record counts.

    A null html is an empty payload; null urls become about:blank. folder must be one
    that all executors share; without it a new one under spark.checkpoint.dir is used.
    A file gets its name when it is complete, so a repeated task replaces its own files.
    """
    target = folder or new_workspace(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(target)
        store.create_dir(base)
        task = TaskContext.get()
        out, size, count, number = io.BytesIO(), 0, 0, 0
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "original")), strict=True))
        for row in itertools.chain(rows, [None]):
            if count and (row is None or size >= archive_bytes):
                name = f"{base}/pages-{task.partitionId():05d}-{number:04d}.warc.gz"
                with store.open_output_stream(f"{name}.{task.taskAttemptId()}") as f:
                    f.write(out.getbuffer())
                store.move(f"{name}.{task.taskAttemptId()}", name)
                yield pa.RecordBatch.from_pylist([{"path": name, "records": count}])
                out, size, count, number = io.BytesIO(), 0, 0, number + 1
            if row is not None:
                size += out.write(gzip.compress(warc_record(*(x.as_py() for x in row), date), 3, mtime=0))
                count += 1

    wanted = resolve_revisits(pages, min_bytes).select("page_id", "url", "payload", "digest", "original")
    return stored(map_batches(wanted, run, "path string, records long"), "archive-list").withColumn("folder", F.lit(target))


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, in order, as rows of RECORDS; a revisit has no payload."""
    while stream.readline():
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(stream.readline, b"\r\n"))
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        payload = block.split(b"\r\n\r\n", 1)[1] if fields["WARC-Type"] == "response" else None
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"])
        if payload is not None and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
        page, original = (int(fields[k]) if fields.get(k) else None for k in ("X-Page", "X-Refers-To-Page"))
        yield {
            "page_id": page,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "payload_digest": digest,
            "payload_bytes": size,
            "refers_to": original,
            "payload": payload,
        }


def read_archives(spark: SparkSession, archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives that write_archives lists, one task per archive; payloads may be left out."""
    files = archives.select("path", "folder").repartition(max(1, archives.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in RECORDS.split(", "))])
        for batch in batches:
            for path, folder in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, size = [], 0
                with file_system(folder)[0].open_input_file(path) as f:
                    for record in parse_archive(gzip.GzipFile(fileobj=f)):
                        rows.append(record if payloads else record | {"payload": None})
                        size += record["payload_bytes"] if payloads else 100
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(files, run, RECORDS)
