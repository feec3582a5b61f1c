"""Write web pages to Zstandard-compressed WARC archives and read them back.

An archive starts with a skippable frame that holds a compression dictionary
trained on its own pages; then each record is one frame, so a reader can start at
any record. Spark writes the archives as raw bytes and reads them as binary files,
so any file system it knows will do. The text writer ends each file with a
separator; the one used here is an empty skippable frame, which readers pass over.

Pages with equal payloads are stored once: the page with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 8 << 20
DICTIONARY_BYTES = 32 << 10
_DICTIONARY_FRAME = 0x184D2A5D
_ZSTD_FRAME = 0xFD2FB528
_EMPTY_FRAME = "P*M\x18\0\0\0\0"
_VISIBLE = "".join(map(chr, range(33, 127)))
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record; a revisit of page ``first`` carries no payload."""
    name = "none" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Target-URI: {quote(url, safe=_VISIBLE) if url else f'urn:page:{name}'}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        headers += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Compress records to one archive; few or odd records go without a dictionary."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:4096] for r in records[:1000]], k=200, d=8)
    except zstandard.ZstdError:
        trained = None
    out = []
    if trained is not None:
        content = trained.as_bytes()
        out.append(struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content)
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    return b"".join(out + [packer.compress(record) for record in records])


def _frame_end(data: memoryview, at: int) -> int:
    """Where the compressed frame that starts at ``at`` ends, by its block sizes."""
    checksum = 4 if data[at + 4] & 4 else 0
    at += zstandard.frame_header_size(data[at : at + 18])
    while at + 3 <= len(data):
        head = int.from_bytes(data[at : at + 3], "little")
        at += 3 + (1 if head >> 1 & 3 == 1 else head >> 3)
        if head & 1:
            return at + checksum
    raise ValueError("the archive ends within a frame")


def read_records(content: bytes) -> Iterator[bytes]:
    """The records of an archive, decoded one frame at a time."""
    data, at, reader = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == _DICTIONARY_FRAME and at == 0:
                dictionary = bytes(data[8 : 8 + size])
                if dictionary[:4] == struct.pack("<I", _ZSTD_FRAME):
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
        elif magic == _ZSTD_FRAME:
            end = _frame_end(data, at)
            if end > len(data):
                raise ValueError("the archive ends within a frame")
            yield reader.decompressobj().decompress(data[at:end])
            at = end
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")


def _headers(part: bytes) -> dict[str, str]:
    lines = part.decode("utf-8").split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _page_of(name: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name)
    return int(found[1]) if found else None


def parse_record(record: bytes) -> dict:
    """A record's fields; raises ValueError if a length, digest or header is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        raise ValueError("a record must start with its WARC version")
    fields = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"headers missing: {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("the record's length differs from its Content-Length")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    full_size, digest = int(_headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    whole = fields["warc-type"] == "response"
    if whole and (len(payload) != full_size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError("the payload differs from its length or digest")
    return {
        "page_id": _page_of(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload_bytes": full_size,
        "payload_digest": digest,
        "refers_to": _page_of(fields.get("warc-refers-to", "")),
        "payload": payload if whole else None,
    }


def _archives(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[bytes] = []
        size = 0
        for batch in batches:
            html = batch.column(2).cast(pa.binary())
            ids, urls, digests, firsts = (batch.column(k).to_pylist() for k in (0, 1, 3, 4))
            for row in range(batch.num_rows):
                waiting.append(page_record(ids[row], urls[row], html[row].as_py(), digests[row], firsts[row], date))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([archive(waiting)], pa.binary())], ["archive"])
                    waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array([archive(waiting)], pa.binary())], ["archive"])

    return run


def write_archives(pages: DataFrame, path: str, least_shared_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record below ``path``.

    The folder must not exist. A null html is an empty payload; payloads under
    ``least_shared_bytes`` are never stored as revisits, nor are rows without a page_id.
    Rows that repeat the smallest page_id are all responses. An empty table writes no
    archive. ``date`` is the records' capture time.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html")
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    first = (
        rows.where(F.octet_length("html") >= least_shared_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("first")
    (
        rows.join(first, "digest", "left")
        .select("page_id", "url", "html", "digest", refers)
        .mapInArrow(_archives(date), "archive binary")
        .select(F.col("archive").cast("string"))
        .write.option("lineSep", _EMPTY_FRAME)
        .option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .text(path)
    )


_FIELDS = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ]
)


def _records(with_payload: bool):
    schema = _FIELDS if with_payload else _FIELDS.remove(len(_FIELDS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in read_records(content.as_py()):
                    rows.append(parse_record(record))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``, validated.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` and, unless left out, ``payload`` (null for revisits).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    return files.select("content").mapInArrow(_records(with_payload), schema + ", payload binary" * with_payload)
