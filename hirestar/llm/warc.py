"""Web archives (WARC 1.1) of a page table, written in parallel and read back.

Pages are range-sorted by id, so the same table always gives the same archives.
Every task writes its range as gzip members, one per record, and begins a new file
once the current one has reached its compressed size.  Headers and digests are
made anew from the payload.  Of pages with equal payloads the one with the
smallest id is a response; the others are revisits that refer to it and hold
no payload.

Files are written under temporary names and renamed once the manifest of the
whole run is stored, so archives with final names are always complete.

Nulls and odd rows: a null page has an empty payload, a null address an empty
target.  Pages without an id come first and are told apart by their payload.
Rows that repeat an id and a payload are revisits of the first of them.  An empty
table gives no archives and an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.storage import committed, located
from hirestar.session import new_run_dir

FILE_BYTES = 256 << 20
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "temporary string, path string, records long, bytes long, sha1 string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def name(page: int | None, payload_digest: str, repeat: int) -> str:
    """Record id of the ``repeat``-th row, from 0, of a page with this payload."""
    return f"<urn:page:{'' if page is None else page}:{payload_digest}:{repeat}>"


def record(page: int | None, repeat: int, url: str, payload: bytes, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    own = digest(payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page, own, repeat),
        "WARC-Date": date, "WARC-Target-URI": "".join(url.split()),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{own}", "WARC-Block-Digest": f"sha1:{digest(block)}",
    }
    if revisit:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to, own, 0)}
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class RollingFile:
    """Archives of one task, each closed once it has reached its size."""

    def __init__(self, folder: str, part: int, size: int):
        self._folder, self._part, self._size = folder, part, size
        self._attempt, self._number, self._out = uuid.uuid4().hex, 0, None
        self.done: list[tuple] = []

    def add(self, data: bytes) -> None:
        if self._out is None:
            self._name = f"part-{self._part:06d}-{self._number:05d}.warc.gz"
            self._temporary = f"{self._folder}/.{self._name}.{self._attempt}"
            system, path = located(self._temporary)
            self._out, self._hash, self._records, self._bytes = system.open_output_stream(path, compression=None), hashlib.sha1(), 0, 0
        member = gzip.compress(data, 6, mtime=0)
        self._out.write(member)
        self._hash.update(member)
        self._records += 1
        self._bytes += len(member)
        if self._bytes >= self._size:
            self.close()

    def close(self) -> None:
        if self._out is not None:
            self._out.close()
            self.done.append((self._temporary, f"{self._folder}/{self._name}", self._records, self._bytes,
                              self._hash.hexdigest()))
            self._out, self._number = None, self._number + 1


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = DATE,
                   least_revisited: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives under ``folder``.

    Payloads of under ``least_revisited`` bytes are always responses.  Returns
    the manifest.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keys = rows.where(F.octet_length("payload") >= least_revisited).select(
        "page_id", F.sha1("payload").alias("sha1"))
    shared = keys.groupBy("sha1").agg(F.count("*").alias("n"), F.min(F.struct(
        F.col("page_id").isNotNull(), "page_id")).alias("first")).where("n > 1")
    # A note goes ahead of each page that shares its payload, so that pages are shuffled only once.
    notes = keys.join(shared, "sha1").select(
        "page_id", F.lit("").alias("url"), F.lit(None).cast("binary").alias("payload"), "sha1",
        F.col("first.page_id").alias("refers_to")).distinct()
    sorted_rows = (rows.withColumns({"sha1": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")})
                   .unionByName(notes).repartitionByRange("page_id")
                   .sortWithinPartitions("page_id", F.col("sha1").desc_nulls_last(), "payload", "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = RollingFile(folder, TaskContext.get().partitionId(), file_bytes)
        current, latest, repeat, first = object(), None, 0, {}
        for batch in batches:
            for page, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if page != current:
                    current, latest, first = page, None, {}
                if sha1 is not None:
                    first[sha1] = refers_to
                    continue
                # Rows of a page with equal payloads follow each other.
                repeat = repeat + 1 if payload == latest else 0
                latest = payload
                own = hashlib.sha1(payload).hexdigest() if first else None
                revisit = own in first and (first[own] != page or repeat > 0)
                files.add(record(page, repeat, url, payload, first.get(own), revisit, date))
        files.close()
        if files.done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*files.done, strict=True)],
                names=[c.split()[0] for c in MANIFEST.split(", ")])

    located(folder)[0].create_dir(located(folder)[1])
    return committed(sorted_rows.mapInArrow(write, MANIFEST), folder)


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def page_of(record_id: str) -> int | None:
    value = record_id.strip("<>").split(":")[2]
    return int(value) if value else None


def read_archives(manifest: DataFrame) -> DataFrame:
    """The records of a manifest's archives, one file at a time in each task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        kinds = [types[c.split()[1]] for c in RECORDS.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        rows, held = [], 0
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            system, own = located(path)
            with system.open_input_stream(own, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for headers, block in records(io.BufferedReader(stream, 1 << 20)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.lower().rpartition(b"content-length:")[2])
                    kind, checked = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                    if digest(block) != headers["warc-block-digest"].removeprefix("sha1:"):
                        raise ValueError(f"{path}: a record's digest does not match its content")
                    rows.append((page_of(headers["warc-record-id"]), headers["warc-target-uri"], kind,
                                 page_of(headers["warc-refers-to"]) if kind == "revisit" else None,
                                 size, checked, payload if kind == "response" else None))
                    held += len(payload)
                    if len(rows) >= 5000 or held > 16 << 20:
                        yield batch(rows)
                        rows, held = [], 0
        if rows:
            yield batch(rows)

    files = 4 * manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.select("path").repartition(files).mapInArrow(read, RECORDS)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives and read them back: one row per record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    manifest = write_archives(pages, new_run_dir(spark, "archives"))
    return read_archives(manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
