"""Web archives (WARC) compressed record by record with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from the archive's own
records; every record follows as a frame of its own, so one record can be read without the
others.  A payload is stored once: the page with the smallest id that has it becomes a response
record, the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import column, stored
from ovenlytics.session import scratch_path
from ovenlytics.sources.tables import table_path

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds a dictionary
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 32 << 20  # records gathered for one archive, before compression
LEVEL = 3
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool, date: str) -> bytes:
    """One record: WARC header, HTTP header, and the payload unless it is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_id(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: {_id(original)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def compress_archive(records: list[bytes]) -> Iterator[bytes]:
    """The frames of an archive: the dictionary, then one per record."""
    import zstandard

    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8, accel=4)
    except zstandard.ZstdError:  # too few records to learn from: the first ones serve as they are
        words = zstandard.ZstdCompressionDict(b"".join(r[:4096] for r in records[:16]), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data = words.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=words).compress
    for r in records:
        yield compress(r)


def read_records(archive) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record of an open archive, in order."""
    import zstandard

    magic, size = struct.unpack("<II", archive.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    words = zstandard.ZstdCompressionDict(archive.read(size))
    text = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(archive, read_across_frames=True), 1 << 20)

    def fields() -> dict[str, str]:
        out = {}
        while (line := text.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            out[name] = value
        return out

    while text.readline():
        warc = fields()
        rest = int(warc["Content-Length"])
        status = text.readline()
        head, http = [status], {}
        while (line := text.readline()) != b"\r\n":
            head.append(line)
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            http[name] = value
        payload = text.read(rest - sum(map(len, head)) - 2)
        text.read(4)
        yield warc, http, payload


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page into archives under ``folder`` (a new folder that all executors reach)
    and return the list of archives: ``archive`` (path) and ``records``.

    Null html counts as empty; null URLs are left out of the record.  Only an archive in the
    returned list is complete: a task that fails or runs twice leaves files that no list names.
    Rows that repeat the smallest id of a payload are responses as well.  Other columns are
    not archived.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(column(page_id).cast("long").alias("page_id"), column(url).cast("string").alias("url"),
                        F.coalesce(column(html).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Only payloads found more than once are listed; Spark sends the list to the pages if it is small.
    shared = stored(rows.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "original"), "shared-payloads")
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("html"), "original",
        F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False)).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _filesystem(folder)
        files.create_dir(base)
        held, size = [], 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{base}/{name}", compression=None) as out:
                for frame in compress_archive(held):
                    out.write(frame)
            return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(held)]})

        for batch in batches:
            for i in range(len(batch)):
                page, link, payload, original, revisit = (c[i].as_py() for c in batch.columns)
                held.append(warc_record(page, link, payload, original, revisit, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    return stored(rows.mapInArrow(write, "archive string, records long"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives: page_id, url, payload (null for revisits),
    payload_bytes, payload_digest, record_type and refers_to.  A payload that does not match its
    digest stops the read."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text[len("<urn:page:"):-1]) if text and text != _id(None) else None
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, base = _filesystem(path)
            rows, size = [], 0
            with files.open_input_stream(base, compression=None) as archive:
                for warc, http, payload in read_records(archive):
                    digest, revisit = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"] == "revisit"
                    if not revisit and sha1_base32(payload) != digest:
                        raise ValueError(f"damaged payload of {warc['WARC-Record-ID']} in {path}")
                    rows.append((number(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), None if revisit else payload,
                                 int(http["Content-Length"]), digest, warc["WARC-Type"], number(warc.get("WARC-Refers-To"))))
                    size += len(payload)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    spread = archives.select("archive").repartition(max(1, min(10_000, archives.count())))
    return spread.mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back: what each page's record holds."""
    archives = write_archives(spark.read.parquet(table_path(folder, "pages")), scratch_path(spark, f"archives-{uuid.uuid4().hex}"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
