"""WARC archives of web pages, compressed record by record with a shared dictionary.

Pages of one site share most of their markup, which a dictionary trained on a sample
of records captures. Each archive begins with the dictionary in a skippable frame,
followed by every record as a Zstandard frame of its own, so any record can be read
alone and any decoder that knows the format can read the file by itself.

Payloads are stored once: of pages with equal payloads the one with the lowest id is
a response record, and the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donata.llm.text_arrays import small_batches
from donata.plans.workspace import fresh_dir

#: Records that the dictionary is trained on, at most, the longest of them, and the dictionary's size.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 1 << 15, 1 << 16
#: Compressed bytes after which a new archive begins. Readers hold one archive at a time.
ARCHIVE_BYTES = 64 << 20
#: Marks the frame that holds a dictionary.
_DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame. Spark's text writer ends each archive with it, and decoders pass over it.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode()
_ID = "urn:page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One record; ``first_id`` is the page that holds the payload if this one only refers to it."""
    name = lambda i: f"<{_ID}{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if first_id is not None:
        headers += [f"WARC-Refers-To: {name(first_id)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if first_id is not None else http + payload
    headers += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """What the records have in common; plain samples if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def _with_first_page(pages: DataFrame, revisit_from: int) -> DataFrame:
    """Pages with ``first_id``: the lowest page_id of the same payload where that is another page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = pages.where(F.octet_length(payload) >= revisit_from).groupBy(F.sha1(payload).alias("digest"))
    shared = shared.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", first.alias("first_id"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record under ``path``.

    An archive takes up to ``archive_bytes`` of records, or one record that is larger.

    A null page is an empty payload. Payloads under ``revisit_from`` bytes are never
    shared. Rows that repeat the lowest id of a payload are responses too, as are all
    rows of a payload if none has an id. The dictionary comes from a bounded sample.
    """
    columns = pages.select("page_id", "url", "html")
    chosen = columns.where(F.octet_length("html") <= SAMPLE_BYTES).select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(SAMPLE_RECORDS)
    sample = columns.join(F.broadcast(chosen), "page_id", "left_semi").where(F.octet_length("html") <= SAMPLE_BYTES).limit(SAMPLE_RECORDS).collect()
    dictionary = train_dictionary([warc_record(r.page_id, r.url, r.html.encode(), None, date) for r in sample])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        head = struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary
        archive = lambda frames: pa.record_batch([pa.array([b"".join((head, *frames))], pa.binary())], ["archive"])
        frames, size = [], 0
        for batch in small_batches(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                frame = writer.compress(warc_record(*row, date))
                if frames and size + len(frame) > archive_bytes:
                    yield archive(frames)
                    frames, size = [], 0
                frames.append(frame)
                size += len(frame)
        if frames:
            yield archive(frames)

    archives = _with_first_page(columns, revisit_from).mapInArrow(compress, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("lineSep", _SEPARATOR).option("maxRecordsPerFile", 1).text(path)


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one archive, read as a stream."""
    if not archive:
        return
    mark, size = struct.unpack_from("<II", archive)
    known = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if mark == _DICTIONARY_FRAME else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=known).stream_reader(archive, read_across_frames=True), 1 << 16)
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        yield headers, block


def _page_row(headers: dict[str, str], block: bytes) -> tuple:
    page = lambda field: int(value) if (value := headers.get(field, "").strip("<>").removeprefix(_ID)) else None
    http, _, payload = block.partition(b"\r\n\r\n")
    if headers["warc-type"] == "response":
        return page("warc-record-id"), len(payload), payload_digest(payload), "response", None
    size = next(int(h.partition(b":")[2]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
    return page("warc-record-id"), size, headers["warc-payload-digest"].removeprefix("sha1:"), "revisit", page("warc-refers-to")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: its page, the size and digest of the full payload, its type and what it refers to.

    Response payloads are decompressed and their digests taken anew.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = [_page_row(*record) for record in _records(archive.as_py())]
                columns = zip(*rows, strict=True) if rows else [[] for _ in names]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(parse, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page in the shared work folder and list the records that the archives hold."""
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    return read_archives(spark, path)
