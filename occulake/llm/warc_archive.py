"""Web pages as WARC files compressed with a shared Zstandard dictionary.

A dictionary is trained on a bounded sample of the pages. Each archive file
starts with it, in a skippable frame that decoders without it in mind pass
over; every record is a frame of its own, so records can be read one by one.
Pages whose payload an earlier page has already brought become ``revisit``
records without a payload.

Spark's own writer commits the files, so a lost executor leaves no half of
one. It ends each row with an empty skippable frame, which decoders ignore.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occulake.llm.staging import written

#: Magic numbers of the skippable frames for the dictionary and between records.
DICTIONARY_FRAME, FILLER_FRAME = 0x184D2A5D, 0x184D2A50

#: Bytes of the dictionary; pages to train it on, and bytes of each used for that.
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_BYTES = 64 << 10, 1000, 32 << 10
LEVEL = 6

#: Shorter payloads are archived again each time.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or for revisits only its header."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC header fields, HTTP header and payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def read_frames(data: bytes) -> Iterator[bytes]:
    """The records of one archive file, by the dictionary that it starts with."""
    view, at, decoder = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic >> 4 == FILLER_FRAME >> 4:
            if magic == DICTIONARY_FRAME:
                decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("an archive file ends within a record")
            piece = view[at:at + (64 << 10)]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archive(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Archive ``pages`` (page_id, url, html) as files in the folder ``path``.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal
    payloads of at least 100 bytes the one with the smallest page_id is the
    response, the others revisit it. Repeated rows are archived again; rows
    without a page_id are left out; other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).where("page_id is not null")
    digests = written(pages.select("page_id", F.sha2(F.encode("html", "UTF-8"), 256).alias("digest"), F.octet_length("html").cast("long").alias("size")), "page-digests")
    original = digests.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("original"))
    records = digests.join(original, "digest", "left").select("page_id", "digest", "size", F.when(F.col("original") < F.col("page_id"), F.col("original")).alias("refers_to"))
    records = written(records.distinct(), "page-records")

    chosen = records.where("refers_to is null and size > 0").orderBy("digest", "page_id").limit(SAMPLE_PAGES).select("page_id")
    sample = pages.join(F.broadcast(chosen), "page_id").select(F.substring(F.encode("html", "UTF-8"), 1, SAMPLE_BYTES).alias("html")).collect()
    dictionary = train_dictionary(sorted(bytes(r["html"]) for r in sample))
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        for batch in batches:
            frames = []
            for r in batch.to_pylist():
                payload = None if r["refers_to"] is not None else r["html"].encode("utf-8", "surrogatepass")
                record = record_bytes(r["page_id"], r["url"], payload, r["size"], r["digest"], r["refers_to"], date)
                frames.append(lead + encoder.compress(record))
                lead = b""
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    filler = struct.pack("<II", FILLER_FRAME, 0).decode("latin-1")
    (pages.join(records, "page_id").select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "digest", "refers_to")
     .mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", filler).option("encoding", "ISO-8859-1").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive folder: page_id, url, payload_bytes and
    payload_digest (of the full payload), record_type, refers_to (the page whose
    payload a revisit repeats) and html (null for revisits).

    A response whose payload does not match its digest raises an error. Files
    are read whole, one per task, and must stay below Spark's 2 GB per value.
    """
    page = lambda field: int(field.rpartition(":")[2].rstrip(">"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in read_frames(content.as_buffer()):
                    fields, http, payload = parse_record(record)
                    digest, revisit = fields["WARC-Payload-Digest"].partition(":")[2], fields["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
                    rows.append({
                        "page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest,
                        "record_type": fields["WARC-Type"], "refers_to": page(fields["WARC-Refers-To"]) if revisit else None, "html": None if revisit else payload.decode("utf-8", "surrogatepass")})
                    held += len(record)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        records, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])
