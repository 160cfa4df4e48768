"""WARC archives with per-record Zstandard compression and a shared dictionary.

Each ``.warc.zst`` file starts with a skippable frame that holds a dictionary trained on its own
first records; every record after it is a frame of its own, so any record can be read by itself.
A payload that occurs several times is stored once, and its other records are revisits.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsift.llm.storage import open_store, write_once
from gelsift.session import output_dir, stored
from gelsift.sources.tables import read_table

#: Magic number of the leading skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on the first records of a file, up to this many bytes.
TRAINING_BYTES = 4 << 20
FILE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVED = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    """A URN that carries the page id in the free bits of a version 8 UUID."""
    n = page_id & (1 << 64) - 1
    return f"urn:uuid:{uuid.UUID(int=(n >> 16) << 80 | 8 << 76 | (n >> 4 & 0xFFF) << 64 | 2 << 62 | (n & 0xF))}"


def page_of(urn: str) -> int:
    n = uuid.UUID(urn).int
    n = (n >> 80) << 16 | (n >> 64 & 0xFFF) << 4 | n & 0xF
    return n - (1 << 64) if n >> 63 else n


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit of the response of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{record_id(page_id)}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:  # white space and control characters can't stand in a header
        headers.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<{record_id(refers_to)}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record; header names in lower case."""

    def headers(part: bytes) -> dict[str, str]:
        lines = (line.partition(": ") for line in part.decode().split("\r\n")[1:])
        return {k.lower(): v for k, _, v in lines}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def train_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for ``records``; empty if they are too few or too short for one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 10)
    try:
        return zstd.train_dictionary(size, records, k=1024, d=8).as_bytes()
    except (zstd.ZstdError, ValueError):
        return b""


def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    return zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(dictionary) if dictionary else None)


def read_records(stream) -> Iterator[bytes]:
    """All records of an open ``.warc.zst`` file, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("no dictionary frame at the start of the archive")
    dictionary = stream.read(size)
    reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(dictionary) if dictionary else None)
    data = b""
    while data := data or stream.read(1 << 20):
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := stream.read(1 << 20)):
                raise EOFError("the archive ends inside a record")
        data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: datetime | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder``; returns the list of files.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the smallest id
    is stored, the others revisit it. A null html is an empty payload; a null URL leaves the
    target header out. Rows without a page_id can't be referred to and are not archived. Of
    repeated rows each gets a record, and a page may have several payloads. An empty table gives no files.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), "url", html.alias("html"), F.unhex(F.sha1(html)).alias("digest")
    )
    digests = stored(
        pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "digest"), "payload-digests"
    )
    # Only digests that occur again are joined, and both inputs are plain scans, so that Spark
    # can split the rows of a page that a large part of the table repeats.
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    first = stored(first.where("n > 1").drop("n"), "repeated-payloads")
    revisits = digests.join(first, "digest").where("page_id <> refers_to").distinct()
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pages.join(stored(revisits, "revisits"), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            warc_record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], stamp)
            for batch in batches
            for r in batch.to_pylist()
        )
        for record in records:
            sample, size = [record], len(record)
            while size < TRAINING_BYTES and (record := next(records, None)) is not None:
                sample.append(record)
                size += len(record)
            dictionary = train_dictionary(sample)
            frames = _compressor(dictionary)
            name, store, path = write_once(folder, ".warc.zst")
            with store.open_output_stream(path, compression=None) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                count = len(sample)
                for record in sample:
                    out.write(frames.compress(record))
                while out.tell() < FILE_BYTES and (record := next(records, None)) is not None:
                    out.write(frames.compress(record))
                    count += 1
            yield pa.RecordBatch.from_pylist([{"file": name, "records": count}])

    rows = rows.repartition(partitions, "page_id") if partitions else rows
    return stored(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "file string, records long"), "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """What the listed archives hold: one row per record, columns as in ``ARCHIVED``.

    Sizes and digests are those of the full payload, also for revisits, whose headers keep them.
    A response whose payload doesn't fit its digest fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            rows = []
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for record in read_records(stream):
                    warc, http, payload = parse_record(record)
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    if warc["warc-type"] == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload in {name}: {warc['warc-record-id']}")
                    refers = warc.get("warc-refers-to")
                    rows.append(
                        {
                            "page_id": page_of(warc["warc-record-id"].strip("<>")),
                            "payload_bytes": int(http["content-length"]),
                            "payload_digest": digest,
                            "record_type": warc["warc-type"],
                            "refers_to": refers and page_of(refers.strip("<>")),
                        }
                    )
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            schema = pa.schema(zip(("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"), kinds, strict=True))
            yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, min(files.count(), 16 * files.sparkSession.sparkContext.defaultParallelism))
    return files.select("file").repartition(tasks).mapInArrow(read, ARCHIVED)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages`` in the shared folder and list the records read back."""
    folder = output_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, root, "pages"), folder), folder)
