"""Read and write WARC 1.1 web archives with one gzip member per record.

Tasks stream one file at a time through Arrow's file systems, so no archive is held in memory.
"""

import gzip
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, spark_partition_id, xxhash64

from topicmill.plans.blocks import arrow_schema
from topicmill.plans.workspace import materialize
from topicmill.sources import folders, tree

SUFFIX = ".warc.gz"
INDEX_SCHEMA = "file string, offset long, length long, url string"
RECORD_SCHEMA = (
    "file string, offset long, length long, sha256 string, is_intact boolean, url string,"
    " payload binary"
)
GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 8 << 10
BUFFER_BYTES = 4 << 20
HEADER_BYTES = 64 << 10
# Per-row memory overhead, excluding string data.
ROW_BYTES = 500


class FileSegment(NamedTuple):
    """A single record, or a corrupt byte range between records, whose ``content`` is None."""

    offset: int
    length: int
    sha256: str
    content: bytes | None


def format_record(url: str | None, payload: bytes, date: datetime) -> bytes:
    """Serialize a ``resource`` record. Its ID is content-derived, so reruns are byte-identical."""
    target_uri = re.sub(
        r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank"
    )
    digest = hashlib.sha256(payload).hexdigest()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, target_uri + digest)}>\r\n"
        f"WARC-Date: {date.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def parse_record(content: bytes) -> tuple[str | None, bytes]:
    """Return a record's target URI (None if absent) and its content block."""
    header, _, body = content.partition(b"\r\n\r\n")
    uri_match = re.search(rb"(?im)^WARC-Target-URI:[ \t]*([^\r\n]*)", header)
    return uri_match and uri_match[1].decode(errors="replace"), body.removesuffix(
        b"\r\n\r\n"
    )


def _read_record(file: BinaryIO, offset: int, keep_bytes: float) -> FileSegment | None:
    """Read the record at ``offset``, or return None if no valid record starts there.

    Content beyond ``keep_bytes`` may be truncated.
    """
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    digest = hashlib.sha256()
    content = bytearray()
    while not decompressor.eof:
        if not (data := file.read(READ_BYTES)):
            return None
        try:
            decompressed = decompressor.decompress(data)
        except zlib.error:
            return None
        digest.update(data[: len(data) - len(decompressor.unused_data)])
        if len(content) < keep_bytes:
            content += decompressed
    if not content.startswith(b"WARC/"):
        return None
    length = file.tell() - len(decompressor.unused_data) - offset
    return FileSegment(offset, length, digest.hexdigest(), bytes(content))


def _read_corrupt_segment(file: BinaryIO, offset: int, file_size: int) -> FileSegment:
    """Return the segment from ``offset`` to the next valid record or the end of the file."""
    digest, end = hashlib.sha256(), offset
    while end < file_size and (
        end == offset or not _read_record(file, end, HEADER_BYTES)
    ):
        file.seek(end)
        data = file.read(READ_BYTES + len(GZIP_MAGIC))
        magic_offset = data.find(GZIP_MAGIC, 1)
        step = min(READ_BYTES if magic_offset < 0 else magic_offset, file_size - end)
        digest.update(data[:step])
        end += step
    return FileSegment(offset, end - offset, digest.hexdigest(), None)


def scan_file(file: BinaryIO, keep_bytes: float = math.inf) -> Iterator[FileSegment]:
    """Yield segments covering each byte of a seekable file once, continuing past corrupt data."""
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    if not file_size:
        yield _read_corrupt_segment(file, 0, 0)
    while offset < file_size:
        segment = _read_record(file, offset, keep_bytes) or _read_corrupt_segment(
            file, offset, file_size
        )
        yield segment
        offset += segment.length


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if n_bytes > BUFFER_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all ``.warc.gz`` files under a folder as ``RECORD_SCHEMA`` rows.

    ``sha256`` is the checksum of the compressed bytes. Corrupt segments and empty files are
    returned as rows with ``is_intact`` false and null ``url`` and ``payload``.
    """
    uri = tree.file_system_uri(spark, folder)
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        file_system, _ = fs.FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            stream = file_system.open_input_file(entry["path"])
            with io.BufferedReader(stream, BUFFER_BYTES) as file:
                for *metadata, content in scan_file(
                    file, math.inf if payloads else HEADER_BYTES
                ):
                    url, payload = parse_record(content) if content else (None, None)
                    payload = payload if payloads else None
                    yield entry[
                        "file_path"
                    ], *metadata, content is not None, url, payload

    archives = tree.list_tree(spark, folder).filter(col("path").endswith(SUFFIX))
    return archives.mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches), schema),
        RECORD_SCHEMA,
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write ``(url, html)`` rows to a new folder as archives of about ``file_bytes`` uncompressed.

    Returns an index with the ``(file, offset, length, url)`` of every record. Each row becomes a
    record, including duplicates. A null ``html`` is written as an empty block and a null ``url``
    as ``about:blank``. Other columns are ignored, and empty input produces an empty folder.
    """
    spark, date = pages.sparkSession, date or datetime.now(timezone.utc)
    if folders.list_child_names(spark, folder):
        raise FileExistsError(folder)
    uri = tree.file_system_uri(spark, folder)
    schema = arrow_schema(INDEX_SCHEMA)
    file_system, root = fs.FileSystem.from_uri(uri)
    file_system.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_number, group in groupby(rows, lambda row: row[0]):
            file_name = f"pages-{file_number:06d}{SUFFIX}"
            offset = 0
            # Write to a temporary file and rename it, so a failed task leaves no partial archive.
            temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as file:
                for _, url, payload in group:
                    member = gzip.compress(
                        format_record(url, payload or b"", date), 6, mtime=0
                    )
                    file.write(member)
                    yield file_name, offset, len(member), url
                    offset += len(member)
            file_system.move(temp_path, f"{root}/{file_name}")

    rows = pages.select(col("url").cast("string"), col("html").cast("binary"))
    n_bytes = (
        rows.agg(F.sum(coalesce(F.length("html"), lit(0)) + ROW_BYTES)).first()[0] or 1
    )
    n_files = math.ceil(n_bytes / file_bytes)
    # Salt the hash with the input partition ID to spread heavily duplicated pages across files.
    salted_hash = xxhash64("url", "html", spark_partition_id())
    partitioned = (
        rows.select(
            pmod(salted_hash, lit(n_files)).cast("int").alias("number"), "url", "html"
        )
        .repartitionById(n_files, "number")
        .sortWithinPartitions("number", "url", "html")
    )
    return materialize(
        partitioned.mapInArrow(
            lambda batches: _to_record_batches(write_partition(batches), schema),
            INDEX_SCHEMA,
        )
    )
