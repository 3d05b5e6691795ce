"""Write pages to WARC archives and read them back as a table of payload chunks.

Payloads travel as rows of (record, chunk number) with at most ``CHUNK`` bytes, so neither
the writer nor the reader ever holds a whole record. Every chunk carries the digest of the
payload up to its own end; the last one therefore has the digest of the whole payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import stored, utf8
from tablewright.session import ship_package, work_dir

CHUNK = 1 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Extension field with the length of the payload that a revisit record leaves out.
LENGTH_FIELD = "WARC-Payload-Length"
CHUNK_TABLE = ("record_id string, chunk_no int, n_bytes long, digest string, last boolean, record_type string, "
               "refers_to string, target_uri string, payload_bytes long, payload_digest string, data binary")


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_head(row: dict, date: str) -> bytes:
    """WARC header, and for a response the HTTP header, of the record that ``row`` begins."""
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row['record_id']}>",
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(row['sha1']))}",
        LENGTH_FIELD: row["payload_bytes"], "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP_HEAD) + (0 if revisit else row["payload_bytes"])}
    if row["url"]:
        fields["WARC-Target-URI"] = " ".join(row["url"].split())
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + HTTP_HEAD


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_from: int = 0) -> DataFrame:
    """Write one record per row into gzipped archives under ``folder``; returns (path, records).

    Of the records with equal payloads of at least ``revisit_from`` bytes, the one with the
    largest id keeps the payload and the others refer to it. NULL payloads are empty. Rows that
    repeat the largest id all keep the payload, as do rows without an id. An archive counts only
    if the returned table lists it, so a retried task leaves no double records. ``folder`` must
    be open to all executors.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), utf8(payload_col).alias("payload"))
    rows = rows.withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    large = F.col("payload_bytes") >= revisit_from
    keepers = stored(rows.where(large).groupBy("sha1").agg(F.max("id").alias("keeper"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "responses")
    placed = rows.join(keepers, "sha1", "left").withColumn("refers_to", F.expr("IF(id <> keeper, keeper, NULL)"))
    size = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    chunked = placed.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.greatest(
        F.lit(0), F.floor((size - 1) / CHUNK)).cast("int")))).select(
        F.col("id").cast("string").alias("record_id"), "chunk_no", "url", "sha1", "payload_bytes",
        F.col("refers_to").cast("string").alias("refers_to"),
        F.when(size > 0, F.substring("payload", F.col("chunk_no") * CHUNK + 1, F.lit(CHUNK))).alias("data"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name, records, out = f"{TaskContext.get().partitionId():06d}-{uuid4().hex}.warc.gz", 0, None
        with files.open_output_stream(f"{root}/{name}", compression=None) as raw:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch[c][i].as_py() for c in batch.schema.names}
                    if row["chunk_no"] == 0:
                        if out:
                            out.write(b"\r\n\r\n")
                            out.close()
                        out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)  # a member of its own for each record
                        out.write(record_head(row, date))
                        records += 1
                    out.write(row["data"] or b"")
            if out:
                out.write(b"\r\n\r\n")
                out.close()
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records], pa.int64())],
                                             ["path", "records"])

    return stored(chunked.mapInArrow(run, "path string, records long"), "archives")


def _lines(stream: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the next empty line; the first line is kept under an empty name."""
    fields = {"": stream.readline().decode().strip()}
    while line := stream.readline().decode().strip():
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_chunks(archives: DataFrame, with_data: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The chunk table of the archives in ``archives`` (path), one file at a time per task.

    ``digest`` covers the payload up to the end of the chunk. ``payload_bytes`` and
    ``payload_digest`` are what the record declares for its full payload; a payload that does
    not match them raises an error. A revisit record has one empty chunk.
    """
    ship_package(archives.sparkSession)
    names = [f.strip().split()[0] for f in CHUNK_TABLE.split(",")]

    def records(path: str) -> Iterator[tuple]:
        files, name = FileSystem.from_uri(path)
        with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            while stream.peek(1):
                head = _lines(stream)
                page = lambda field: head[field].removeprefix("<urn:page:").removesuffix(">") if field in head else None
                left = int(head["content-length"]) - len(HTTP_HEAD)
                stream.read(len(HTTP_HEAD))
                declared, running, number = head["warc-payload-digest"].removeprefix("sha1:"), hashlib.sha1(), 0
                while True:
                    data = stream.read(min(chunk, left))
                    left -= len(data)
                    running.update(data)
                    last = left == 0
                    if not last and not data or last and head["warc-type"] == "response" and base32(running.digest()) != declared:
                        raise ValueError(f"damaged record {head['warc-record-id']} in {path}")
                    yield (page("warc-record-id"), number, len(data), base32(running.digest()), last, head["warc-type"],
                           page("warc-refers-to"), head.get("warc-target-uri"), int(head[LENGTH_FIELD.lower()]), declared,
                           data if with_data else None)
                    number += 1
                    if last:
                        break
                stream.read(4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            for row in records(path):
                held.append(row)
                size += 200 + len(row[-1] or b"")
                if size > 8 * CHUNK:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), types)), names)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), types)), names)

    types = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string(), pa.string(),
             pa.int64(), pa.string(), pa.binary()]
    tasks = max(1, min(archives.count(), 10_000))
    return archives.select("path").repartition(tasks).mapInArrow(run, CHUNK_TABLE)


def archive_pages(pages: DataFrame, folder: str | None = None, **columns) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` (default: the session's shared work folder) and read them back.

    Returns one row per record without payloads: record_id, record_type, refers_to, payload_bytes
    and payload_digest, all as found in the archives.
    """
    archives = write_archives(pages, folder or work_dir(pages.sparkSession, "warc"), **columns)
    return read_chunks(archives, with_data=False).where("last").select(
        "record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "target_uri")
