"""WARC archives of web pages: a writer that stores equal payloads once, and a splittable reader.

Each record is a gzip member of its own, as usual for WARC files. Spark's text
writer puts them into files, so failed tasks leave nothing behind and any file
system that Spark knows will do. It ends every row with a separator; a gzip
member ends with the high byte of its length, which is zero below 16 MB, so
that byte serves as the separator. Larger records are followed by an empty
member that provides it.

The reader cuts files into byte ranges. A task looks for the gzip magic in its
range, takes a place for a record if what follows decompresses to a WARC
header, and owns the records that start inside its range, wherever they end.

Defined cases: a null page is an empty payload; payloads under MIN_SHARED
bytes are always stored; repeated rows with one page_id are all stored; a null
page_id stays null and is never referred to if another page has the payload.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import checkpoint_root, ship_package
from streamtally.sources.tables import read_table

MIN_SHARED = 100
RANGE_BYTES = 8 << 20
PIECE_BYTES = 64 << 10
MAGIC = b"\x1f\x8b\x08"
START = b"WARC/"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "record_type string, page_id long, refers_to long, uri string, payload binary, payload_digest string, payload_bytes long"


def page_urn(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def member(data: bytes) -> bytes:
    """data as a gzip member without its last byte, which is zero."""
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    packed = packer.compress(data) + packer.flush()
    return (packed if packed[-1] == 0 else packed + member(b"") + b"\0")[:-1]


def record(date: str, page_id: int | None, first_id: int | None, shared: bool, uri: str | None, payload: bytes) -> bytes:
    """The bytes of one record; `shared` payloads are left to the record of page first_id."""
    block = b"" if shared else HTTP_HEADER + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if shared else 'response'}", f"WARC-Record-ID: {page_urn(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda c: f'%{ord(c[0]):02X}', uri or '')}",
             f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", f"X-Payload-Length: {len(payload)}"]
    if shared:
        lines += [f"WARC-Refers-To: {page_urn(first_id)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", uri: str = "url", html: str = "html") -> None:
    """Writes a record for each row of pages to new files under path."""
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(uri).alias("uri"),
                        F.coalesce(F.encode(html, "UTF-8"), F.lit(b"")).alias("payload")).withColumn(
        "digest", F.when(F.octet_length("payload") >= MIN_SHARED, F.sha2("payload", 256)))
    first = rows.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where(
        "n > 1").select("digest", "first_id")
    # few payloads are shared, so only their digests meet the pages
    rows = rows.join(first, "digest", "left").select("page_id", "first_id", "uri", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                packed = []
                for own, first_id, address, payload in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                    shared = first_id is not None and own != first_id
                    packed.append(member(record(date, own, first_id, shared, address, payload)))
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])

    rows.mapInArrow(write, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def records(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The contents of all records whose first byte lies in [start, end)."""
    data, at = file.read_at(end - start + len(MAGIC) - 1, start), 0
    while 0 <= (at := data.find(MAGIC, at)) < end - start:
        unpacker, parts, place, head = zlib.decompressobj(31), [], at, b""
        try:
            while not unpacker.eof:
                if place == len(data):
                    data += (more := file.read_at(PIECE_BYTES, start + place))
                    if not more:
                        break
                piece = data[place:place + PIECE_BYTES]
                parts.append(unpacker.decompress(piece))
                place += len(piece)
                if len(head) < len(START):  # the first pieces may be too short to hold a start, or even any text
                    head += parts[-1][:len(START) - len(head)]
                    if not START.startswith(head):
                        break
        except zlib.error:
            pass
        if unpacker.eof and head == START:
            yield b"".join(parts)
            at = place - len(unpacker.unused_data)
        else:
            at += 1


def parse(content: bytes) -> tuple:
    """A record's fields in the order of RECORD."""
    header, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    number = lambda name: int(found[1]) if (found := re.search(r"urn:x-page:(-?\d+)>", fields.get(name, ""))) else None
    block = rest[:int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else block.partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
    return (fields["WARC-Type"], number("WARC-Record-ID"), number("WARC-Refers-To"), fields["WARC-Target-URI"], payload, digest,
            int(fields["X-Payload-Length"]) if revisit else len(payload))


def read_archive(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all files under path. Executors open the files with pyarrow, by the path's URI."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = ranges.repartition(max(1, ranges.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = zip(*(f.split() for f in RECORD.split(", ")))
        types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t] for t in types]
        made = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], list(names))
        for batch in batches:
            for row in batch.to_pylist():
                uri = urlsplit(row["path"])
                system, name = (fs.LocalFileSystem(), unquote(uri.path)) if uri.scheme == "file" else fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(name) as file:
                    rows = []
                    for content in records(file, row["start"], min(row["start"] + range_bytes, row["length"])):
                        rows.append(parse(content))
                        if len(rows) == 256:
                            yield made(rows)
                            rows = []
                    if rows:
                        yield made(rows)

    return ranges.mapInArrow(read, RECORD)


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages in the shared checkpoint folder and lists the records read back."""
    path = os.path.join(checkpoint_root(spark), "archives", uuid.uuid4().hex)
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
