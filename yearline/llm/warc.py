"""Read and write WARC 1.1 files with each record compressed as a separate gzip member.

Executors stream the files through Arrow filesystems, holding one record in memory at a time. Arrow
treats a path without a scheme as local to the executor, so Spark qualifies each folder path first.
"""

import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearline.session import checkpoint_rows
from yearline.sources.folders import Folder

MAX_ARCHIVE_BYTES = 2**30

# Each record's location and the SHA-256 of its compressed bytes. Corrupt ranges are listed too.
_MANIFEST_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**13
_BATCH_BYTES = 2**21
_HEADER_FIELD_PATTERN = re.compile(
    rb"^(WARC-Record-ID|WARC-Target-URI):[ \t]*(.*?)\r?$", re.I | re.M
)


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem for a path or URI, and the path within that filesystem."""
    if folder.startswith("file:") or "://" not in folder:
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", folder)
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))


def _entry(
    archive: str, offset: int, length: int, digest: str, record: bytes | None
) -> dict:
    header, _, block = (record or b"").partition(b"\r\n\r\n")
    fields = {
        name.lower(): value.decode(errors="replace")
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
    return {
        "archive": archive,
        "offset": offset,
        "length": length,
        "digest": digest,
        "readable": record is not None,
        "record_id": fields.get(b"warc-record-id"),
        "url": fields.get(b"warc-target-uri"),
        "payload": None if record is None else block.removesuffix(b"\r\n\r\n"),
    }


def _to_record_batches(
    entries: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += entry["length"] + len(entry["payload"] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _format_resource_record(date: str) -> Column:
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    # A line break in the URL would terminate the header field.
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    html = F.coalesce("html", F.lit(""))
    header_lines = (
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(
            F.lit("WARC-Record-ID: <urn:page:"), F.url_encode(page_id), F.lit(">")
        ),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(html)),
    )
    return F.concat(
        F.concat_ws("\r\n", *header_lines), F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n")
    )


def _write_archives(
    folder: str, records: Iterator[bytes], max_bytes: int
) -> Iterator[dict]:
    """Stage each archive, then move it to a deterministic name so task retries are idempotent."""
    fs, path = resolve_filesystem(folder)
    record = next(records, None)
    for file_index in count():
        if record is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
        staging_path = f"{path}/.{uuid.uuid4().hex}"
        offset = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            staging_path, compression=None, buffer_size=2**20
        ) as stream:
            while record is not None and offset < max_bytes:
                member = zlib.compress(record, 1, _GZIP_WBITS)
                stream.write(member)
                yield _entry(
                    name,
                    offset,
                    len(member),
                    hashlib.sha256(member).hexdigest(),
                    record,
                )
                offset, record = offset + len(member), next(records, None)
        fs.move(staging_path, f"{path}/{name}")


def write_warc(
    pages: DataFrame, folder: str, date: str, max_bytes: int = MAX_ARCHIVE_BYTES
) -> DataFrame:
    """Write `page_id`, `url` and `html` as WARC resource records and return the manifest.

    The manifest has the columns of `read_warc`, without `payload`. Each partition rolls over to a
    new file after `max_bytes`, with no shuffle. The folder must be empty or not exist. Every row
    becomes a record, including duplicates. Null HTML is written as empty, a null URL as
    `about:blank` and a null ID as `<urn:page:>`. Other columns are ignored, and empty input
    produces no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    root = target.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch[0])
        return _to_record_batches(
            _write_archives(root, records, max_bytes), _MANIFEST_SCHEMA
        )

    records = pages.select(_format_resource_record(date).cast("binary").alias("record"))
    return checkpoint_rows(
        records.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def _read_record(stream: BinaryIO) -> bytes | None:
    """Read one record and leave the stream at its end. Return None if no valid one starts here."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    try:
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            parts.append(decompressor.decompress(chunk))
    except zlib.error:
        return None
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    record = b"".join(parts)
    return record if decompressor.eof and record.startswith(b"WARC/") else None


def _find_next_gzip_member(stream: BinaryIO, start: int) -> int:
    """Return the offset of the first gzip magic bytes at or after `start`, or the end of file."""
    while True:
        stream.seek(start)
        chunk = stream.read(_READ_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return start + magic_index
        if len(chunk) < _READ_BYTES:
            return start + len(chunk)
        start += _READ_BYTES - len(_GZIP_MAGIC) + 1


def _scan_archive(folder: str, name: str) -> Iterator[dict]:
    fs, path = resolve_filesystem(folder)
    with fs.open_input_file(posixpath.join(path, name)) as source:
        file_size, stream, offset = source.size(), io.BufferedReader(source, 2**20), 0
        while offset < file_size:
            record = _read_record(stream)
            end = (
                _find_next_gzip_member(stream, offset + 1)
                if record is None
                else stream.tell()
            )
            stream.seek(offset)
            digest = hashlib.sha256()
            for start in range(offset, end, _READ_BYTES):
                digest.update(stream.read(min(_READ_BYTES, end - start)))
            yield _entry(name, offset, end - offset, digest.hexdigest(), record)
            offset = end


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read all `*.warc.gz` files under a folder recursively. A missing folder yields no rows.

    Columns: `archive` (path relative to the folder), `offset`, `length`, `digest` (of the stored
    bytes), `readable`, `record_id`, `url` and, optionally, `payload`. A corrupt byte range becomes
    a row with `readable` set to false and reading resumes at the next record, so the rows cover
    every byte of every file.
    """
    schema = (
        _MANIFEST_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _MANIFEST_SCHEMA
    )
    source = Folder(spark, folder)
    if not source.exists():
        return spark.createDataFrame(schema.empty_table())
    root = source.qualified()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["archive"].to_pylist():
                yield from _to_record_batches(_scan_archive(root, name), schema)

    # Spark lists the files and assigns them to partitions by size without loading their content.
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(root)
    archive_paths = files.select(
        F.substr("path", F.lit(len(f"{root}/") + 1)).alias("archive")
    )
    return archive_paths.mapInArrow(scan_partition, from_arrow_schema(schema))
