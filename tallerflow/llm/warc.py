"""Web archives as seekable Zstandard bundles.

Records are grouped into independent frames of about 256 KB.  A seek table in a skippable frame ends the
archive and lists the size of every frame, so a record is read by its frame and its offset in it, without
the rest.  Any Zstandard tool can decompress the whole file; Spark's writer names it ``.txt``.

Records with equal payloads are stored once: the one with the smallest ``page_id`` is a response, the others
are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallerflow.llm.binary_files import read_files, write_files
from tallerflow.sources.tables import read_table

FRAME_BYTES = 256 << 10
ARCHIVE_BYTES = 64 << 20
LEVEL = 3
#: Pages carry no time of capture.
CAPTURED = "1970-01-01T00:00:00Z"

ENDING = struct.pack("<I", 0x8F92EAB1)
_SKIPPABLE = 0x184D2A5E
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

RECORD_SCHEMA = ("archive string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary, frame int, offset long")


def _record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit (``refers_to`` is set) without."""
    uri = re.sub(r"[^\x21-\x7e]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url) if url else "about:blank"
    block = _HTTP + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_uri(page_id)}",
            f"WARC-Date: {CAPTURED}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_uri(refers_to)}", f"WARC-Payload-Length: {size}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists compressed and plain sizes, but for its last four bytes (``ENDING``)."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", _SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IB", len(frames), 0)


def frame_places(archive: bytes) -> list[tuple[int, int]]:
    """Position and compressed size of each frame, from the seek table."""
    if archive[-4:] != ENDING:
        raise ValueError("the archive has no seek table")
    count, _ = struct.unpack_from("<IB", archive, len(archive) - 9)
    out, at = [], 0
    for size, _ in struct.iter_unpack("<II", archive[len(archive) - 9 - 8 * count : len(archive) - 9]):
        out.append((at, size))
        at += size
    return out


def parse_record(frame: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and payload of the record at an offset of a plain frame, and where the next one begins."""
    end = frame.index(b"\r\n\r\n", offset)
    lines = frame[offset:end].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no record at {offset}")
    head = dict(line.split(": ", 1) for line in lines[1:])
    start, size = end + 4, int(head["Content-Length"])
    block = frame[start : start + size]
    return head, block[block.index(b"\r\n\r\n") + 4 :], start + size + 4


def read_record(archive: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record; decompresses its frame only."""
    at, size = frame_places(archive)[frame]
    return parse_record(zstandard.ZstdDecompressor().decompress(archive[at : at + size]), offset)[:2]


def write_archives(pages: DataFrame, path: str | None = None, frame_bytes: int = FRAME_BYTES,
                   archive_bytes: int = ARCHIVE_BYTES) -> str:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and return the archives' folder.

    A null ``html`` is an empty payload.  Rows that share the smallest ``page_id`` of a payload are all
    responses.  A row without ``page_id`` is a revisit where another row with an id holds its payload, else
    a response.  Other columns are ignored; an empty table gives no archive.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")) \
        .withColumn("digest", F.unhex(F.sha1("html")))
    firsts = pages.select(F.col("page_id").cast("long"), F.unhex(F.sha1(F.coalesce("html", F.lit("")).cast("binary"))).alias("digest")) \
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("rows")).where("rows > 1 and first is not null")
    first = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    ready = rows.join(firsts, "digest", "left").withColumn("refers_to", first) \
        .select("page_id", "url", "digest", F.length("html").alias("size"), "refers_to",
                F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        frames: list[bytes] = []
        sizes: list[tuple[int, int]] = []
        plain = bytearray()

        def flush() -> None:
            if plain:
                frames.append(compressor.compress(bytes(plain)))
                sizes.append((len(frames[-1]), len(plain)))
                plain.clear()

        def close() -> pa.RecordBatch:
            content = b"".join(frames) + seek_table(sizes)
            frames.clear()
            sizes.clear()
            return pa.RecordBatch.from_pydict({"content": pa.array([content], pa.binary())})

        for batch in batches:
            for row in batch.to_pylist():
                digest = base64.b32encode(row["digest"]).decode()
                plain += record(row["page_id"], row["url"], row["html"], digest, row["size"], row["refers_to"])
                if len(plain) >= frame_bytes:
                    flush()
                    if sum(size for size, _ in sizes) >= archive_bytes:
                        yield close()
        flush()
        if frames:
            yield close()

    return write_files(ready.mapInArrow(bundle, "content binary"), ENDING, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, with ``archive``, ``frame`` and ``offset`` to find it again.

    A response's length and digest are taken from its payload, and checked against its header.
    """

    schema = pa.schema([("archive", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary()), ("frame", pa.int32()), ("offset", pa.int64())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                data = content.as_buffer().to_pybytes()
                for frame, (at, size) in enumerate(frame_places(data)):
                    plain, offset, rows = decompressor.decompress(data[at : at + size]), 0, []
                    while offset < len(plain):
                        head, payload, after = parse_record(plain, offset)
                        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        is_response = head["WARC-Type"] == "response"
                        if is_response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
                        rows.append({
                            "archive": archive.as_py(), "page_id": _page_id(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
                            "record_type": head["WARC-Type"], "refers_to": _page_id(head.get("WARC-Refers-To")),
                            "payload_bytes": len(payload) if is_response else int(head["WARC-Payload-Length"]),
                            "payload_digest": digest, "payload": payload if is_response else None, "frame": frame, "offset": offset})
                        offset = after
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return read_files(spark, path).mapInArrow(unpack, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and describe every record as read back."""
    path = write_archives(read_table(spark, data_dir, "pages"))
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "frame", "offset")
