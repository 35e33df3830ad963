"""WARC archives with an index first: write, select in the index, read byte ranges.

Every task writes its pages as gzipped WARC records to archives of its own and
returns one index row per record: archive, offset, length, URL and digest. Only
archives named in the committed index count, so a task that is lost and run
again does no harm. A reader selects index rows, sorts them by archive and
offset, and fetches neighbouring records with one read.
"""

from __future__ import annotations

import base64
import gzip
import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.frames import saved
from starhouse.session import new_work_dir

INDEX = ("archive string, offset bigint, length bigint, page_id bigint, url string, payload_digest string, "
         "payload_bytes bigint, record_type string, refers_to bigint")
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_ARCHIVE_BYTES = 1 << 30
_SLICE_BYTES = 1 << 25  # archives are read in slices of this size, by different tasks
_READ_BYTES, _GAP_BYTES = 1 << 22, 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style path, and the path on it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _record(page: dict, date: str) -> bytes:
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    block = http + (b"" if revisit else (page["html"] or "").encode())
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    url = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _parse(record: bytes) -> dict:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda field: None if (x := fields.get(field, "<urn:page:None>")[10:-1]) == "None" else int(x)
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(http.decode().rsplit("Content-Length: ", 1)[1]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", revisit_bytes: int = 1000) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``; return their index.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest id is written in full and the others as revisits that refer to it.
    A null ``html`` is an empty payload, a null ``url`` an empty one. A page
    without an id can refer to another, but none refers to it. Repeated rows of
    one page are each written in full.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    large = pages.where(F.col("payload_bytes") >= revisit_bytes).select("page_id", "payload_digest")
    shared = large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(shared, "payload_digest").where("not page_id <=> refers_to").distinct().toDF("digest", "id", "refers_to")
    marked = pages.join(revisits, F.expr("page_id <=> id and payload_digest = digest"), "left").select(
        "page_id", "url", "payload_digest", "payload_bytes", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for page in batch.to_pylist():
                    if out is None or at >= _ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    record = _record(page, date)
                    out.write(record)
                    index.append({"archive": name, "offset": at, "length": len(record), **page,
                                  "record_type": "response" if page["refers_to"] is None else "revisit"})
                    at += len(record)
                names = [f.split()[0] for f in INDEX.split(", ")]
                yield pa.RecordBatch.from_pylist([{k: r[k] for k in names} for r in index], _INDEX_TYPES)
        finally:
            if out is not None:
                out.close()

    return saved(marked.mapInArrow(run, INDEX), "warc-index")


def _types(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in schema.split(", ")])


_INDEX_TYPES, _RECORD_TYPES = _types(INDEX), _types(RECORD)


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``selected`` (``archive``, ``offset``, ``length``) point to.

    A revisit has no payload of its own; its size and digest are those of the
    payload it refers to. An index row given twice gives its record twice.
    """
    piece = F.expr(f"offset div {_SLICE_BYTES}")
    # The rows are small beside the records they point to, so the number of tasks follows the bytes to read.
    tasks = max(1, math.ceil((selected.agg(F.sum("length")).first()[0] or 0) / _SLICE_BYTES))
    sorted_ranges = selected.select("archive", "offset", "length").repartition(
        tasks, "archive", piece).sortWithinPartitions("archive", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)

        def fetch(name: str, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
            start, end = ranges[0][0], max(a + n for a, n in ranges)
            with store.open_input_file(f"{root}/{name}") as file:
                data = file.read_at(end - start, start)
            return pa.RecordBatch.from_pylist([_parse(data[a - start:a - start + n]) for a, n in ranges], _RECORD_TYPES)

        name, ranges = None, []
        for batch in batches:
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if ranges and (archive != name or offset > sum(ranges[-1]) + _GAP_BYTES or offset + length > ranges[0][0] + _READ_BYTES):
                    yield fetch(name, ranges)
                    ranges = []
                name = archive
                ranges.append((offset, length))
        if ranges:
            yield fetch(name, ranges)

    return sorted_ranges.mapInArrow(run, RECORD)


def archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives and read every record back: its size, digest, type and reference."""
    folder = new_work_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    records = read_records(index, folder)
    response = F.col("record_type") == "response"
    return records.select(
        "page_id", F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
