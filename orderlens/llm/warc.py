"""Web archives of Zstandard frames, one per record, with a dictionary up front.

An archive starts with a skippable frame that holds the dictionary of all its
records.  Spark's text writer puts the files in place, so a lost task leaves no
partial archive; frames are parted by empty skippable frames, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_MAGIC[0], 0).decode("ascii")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:page:"
READ_STEP = 1 << 15


def train_dictionary(pages: DataFrame, html_col: str, id_col: str, *, samples: int = 500, size: int = 1 << 16,
                     most_bytes: int = 1 << 16) -> bytes:
    """A dictionary from at most `samples` pages of at most `most_bytes`, those with the smallest hashes of their ids; empty for too few pages."""
    filled = pages.where(F.octet_length(html_col).between(1, most_bytes)).select(F.col(html_col).alias("html"), F.xxhash64(id_col).alias("h"))
    # Only hashes are ranked: ranking whole pages would send some from every task.
    chosen = filled.select("h").orderBy("h").limit(samples)
    rows = filled.join(F.broadcast(chosen), "h", "left_semi").limit(samples).collect()
    try:
        return zstandard.train_dictionary(size, [r.html.encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record: HTTP headers with the payload, or the headers alone for a page that repeats another's payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda i: f"<{URN}{'' if i is None else i}>"
    uri = "".join((url or "").split())
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
            *([f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = 32 << 20, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every page, in archives of about `archive_bytes` that readers can take whole.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the
    largest id is stored in full and the others refer to it; rows that repeat its
    id as well are stored in full too.  A NULL page has an empty payload; pages
    without an id are stored in full.
    """
    dictionary = train_dictionary(pages, html_col, id_col)
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("html"),
                        F.sha1(payload).alias("digest"))
    latest = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"))
    known = rows.join(latest, "digest", "left").drop("digest")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        archive = bytearray(lead)
        for batch in batches:
            for at in range(0, len(batch), 200):
                for r in batch.slice(at, 200).to_pylist():
                    revisit = r["latest"] is not None and r["page_id"] is not None and r["page_id"] != r["latest"]
                    archive += packer.compress(record(r["page_id"], r["url"], r["html"].encode(), r["latest"], revisit, date))
                    if len(archive) >= archive_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)], pa.binary())], ["archive"])
                        archive = bytearray(lead)
        if len(archive) > len(lead):
            yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)], pa.binary())], ["archive"])

    # One row, with the dictionary in front, is one file.
    (known.mapInArrow(frames, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("compression", "none").option("maxRecordsPerFile", 1).text(path))


def frames_of(archive: memoryview) -> Iterator[bytes]:
    """The records of an archive, each from its own frame."""
    at, unpack = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic in SKIPPABLE_MAGIC:
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(archive[8: 8 + size])))
            at += 8 + size
            continue
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("an archive ends inside a record")
            piece = archive[at: at + READ_STEP]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse(data: bytes) -> dict[str, object]:
    """Headers and payload of a record; raises ValueError where its form, length or digest is wrong."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or not mark or len(rest) != int(fields["Content-Length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"broken record {fields.get('WARC-Record-ID')}")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    full = fields["WARC-Type"] == "response"
    if full and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its headers")
    number = lambda name: int(found) if (found := fields.get(name, "<>")[1:-1].removeprefix(URN)) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload if full else None}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """One row per record, checked against its headers; without `payloads` they are checked but not returned."""
    schema = RECORD if payloads else RECORD.remove(len(RECORD) - 1)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for data in frames_of(memoryview(archive.as_buffer())):
                    rows.append(parse(data))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    kind = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(records, kind + (", payload binary" if payloads else "")))
