"""WARC archives compressed with Zstandard: one frame per record, and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary its records are
compressed with.  Writers run as tasks: each trains a dictionary on the first
records it gets and writes archives under names of their own; only the names in
the returned list count, so a repeated or lost task leaves no trace.  Readers
stream an archive frame by frame and check each record's headers and lengths.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, functions as F

from marketlake.session import materialize, scratch_path

DICTIONARY_MAGIC = 0x184D2A5D        # skippable frame that holds a dictionary
FRAME_MAGIC = 0xFD2FB528
ARCHIVE_BYTES = 256 << 20            # payload after which a writer begins another archive
TRAIN_BYTES, TRAIN_RECORD = 2 << 20, 16 << 10    # a dictionary sees so much, and so much of each record
DICTIONARY_BYTES = 16 << 10
READ_BYTES = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def build_record(row: dict) -> bytes:
    """The bytes of one record: headers, then the captured HTTP response; a revisit has only its headers."""
    payload = row["payload"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{quote(row['record_id'], safe='')}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + sha1(payload),
        "WARC-Profile": REVISIT if revisit else None,
        "WARC-Refers-To": f"<urn:record:{quote(row['refers_to'], safe='')}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Take a record apart; ValueError if a header is missing or a length or digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not found or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['warc-record-id']}: {len(rest) - 4} bytes instead of {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = headers["warc-type"] == "revisit"
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if not revisit and (size and int(size[1]) != len(payload) or digest and digest != sha1(payload)):
        raise ValueError(f"{headers['warc-record-id']}: payload differs from its length or digest")
    name = lambda key: unquote(headers[key].strip("<>").removeprefix("urn:record:")) if key in headers else None
    return {"record_id": name("warc-record-id"), "record_type": headers["warc-type"],
            "url": headers.get("warc-target-uri"), "refers_to": name("warc-refers-to"), "payload_digest": digest,
            "payload_bytes": int(size[1]) if size else len(payload), "payload": None if revisit else payload}


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_archive(rows: list[dict], more: Iterator[dict], folder: str) -> dict:
    """Write the rows, then more until the archive is full; returns its path and record count."""
    samples = [build_record(r)[:TRAIN_RECORD] for r in rows]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:      # too few records to learn from
        dictionary = None
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    system, path = _open(f"{folder}/{uuid.uuid4().hex}.warc.zst")
    count = size = 0
    with system.open_output_stream(path, compression=None) as out:
        if dictionary:
            data = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
        for source in (rows, more):
            for row in source:
                out.write(packer.compress(build_record(row)))
                count, size = count + 1, size + len(row["payload"])
                if source is more and size >= ARCHIVE_BYTES:
                    break
    return {"path": f"{folder}/{path.rsplit('/', 1)[1]}", "records": count}


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records as archives below folder; returns the stored list of archives (path, records).

    records has record_id, url, refers_to (null unless a revisit), payload
    (binary) and date (text).
    """
    system, path = _open(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(0, len(batch), 64) for row in batch.slice(i, 64).to_pylist())
        for row in rows:
            first, held = [row], len(row["payload"])
            while held < TRAIN_BYTES and (row := next(rows, None)):
                first.append(row)
                held += len(row["payload"])
            done = write_archive(first, rows, folder)
            yield pa.RecordBatch.from_pylist([done], pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return materialize(records.mapInArrow(write, "path string, records long"), "archives")


def frame_end(data: bytes | bytearray, at: int) -> int | None:
    """Where the Zstandard frame at a place ends; None if the data stops before."""
    try:
        header = zstandard.frame_header_size(bytes(data[at:at + 18]))
        checksum = zstandard.get_frame_parameters(bytes(data[at:at + 18])).has_checksum
    except zstandard.ZstdError:
        if len(data) - at >= 18:
            raise
        return None
    at += header
    while at + 3 <= len(data):
        block = int.from_bytes(data[at:at + 3], "little")
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)   # a run-length block stores one byte
        if block & 1:
            at += 4 * checksum
            return at if at <= len(data) else None
    return None


def read_archive(path: str) -> Iterator[dict]:
    """Records of an archive, in order; memory holds one frame and one read ahead."""
    system, path = _open(path)
    unpack, data, at = zstandard.ZstdDecompressor(), b"", 0
    with system.open_input_stream(path, compression=None) as file:
        while True:
            magic, length = struct.unpack("<II", data[at:at + 8]) if len(data) - at >= 8 else (None, 0)
            if magic is not None and magic >> 4 == DICTIONARY_MAGIC >> 4:     # a skippable frame
                end = at + 8 + length if len(data) >= at + 8 + length else None
            elif magic not in (None, FRAME_MAGIC):
                raise ValueError(f"{path}: no Zstandard frame where a record should start")
            else:
                end = frame_end(data, at) if len(data) > at else None
            if end is None:
                more = file.read(max(READ_BYTES, len(data) - at))
                if not more:
                    if len(data) > at:
                        raise ValueError(f"{path}: ends within a record")
                    return
                data, at = data[at:] + more, 0
                continue
            frame, at = data[at:end], end
            if magic == DICTIONARY_MAGIC:
                own = frame[8:]
                if own[:4] == struct.pack("<I", FRAME_MAGIC):    # the dictionary itself may be compressed
                    own = zstandard.ZstdDecompressor().decompressobj().decompress(own)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(own))
            elif magic == FRAME_MAGIC:
                yield parse_record(unpack.decompressobj().decompress(frame))


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """All records of the archives listed in column path; without payload that column is null."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for record in read_archive(path):
                    held += len(record["payload"] or b"")
                    rows.append(record if payload else record | {"payload": None})
                    if held >= 4 << 20 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RECORDS.split(", "))])
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return the list of archives.

    Of pages with equal payloads of at least min_bytes bytes, the one with the
    largest id is stored in full and the others refer to it.  A null html has an
    empty payload.  Rows that repeat both payload and id are all stored in full.
    """
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "UTF-8")
    rows = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    full = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
            .agg(F.max("id").alias("full")))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    records = rows.join(full, "digest", "left").select(
        text("id").alias("record_id"), "url", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("full")) & F.col("full").isNotNull(), text("full")).alias("refers_to"),
        F.lit(date).alias("date"))

    return write_archives(records, scratch_path(pages.sparkSession, "warc"))
