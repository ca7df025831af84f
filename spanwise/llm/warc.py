"""Read, write and catalog WARC 1.1 archives with one gzip member per record.

A catalog holds the ``file``, ``offset`` and ``length`` of each record.
"""

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    str_to_map,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spanwise.llm.arrays import text_slices
from spanwise.llm.shared_files import (
    Folder,
    partition_by_file,
    read_byte_ranges,
    shared_uri,
)
from spanwise.sources.scratch import materialize

_LOCATION_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_PAGE_SCHEMA = pa.schema(
    [*_LOCATION_SCHEMA, ("page_id", pa.int64()), ("url", pa.string())]
)
_RECORD_SCHEMA = pa.schema(
    [*_LOCATION_SCHEMA, ("headers", pa.string()), ("content", pa.binary())]
)
_BUFFER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14
_BATCH_ROWS = 10_000
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"


def write_warc(
    pages: DataFrame, location: str, captured_at: datetime, file_bytes: int = 1 << 28
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` as resource records and return the catalog.

    Every row becomes a record, including duplicates. A null ``html`` is written as empty and a null
    ``url`` as ``about:blank``. Files roll over once they reach ``file_bytes``. Each is written
    under a temporary name and renamed using its content hash after it is closed, so a failed task
    leaves no partial ``.warc.gz`` file.
    """
    uri = shared_uri(pages.sparkSession, location)
    Folder.at(uri).make()
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder, file_index = Folder.at(uri), 0
        rows = (row for batch in text_slices(batches) for row in batch.to_pylist())
        row = next(rows, None)
        while row:
            temp_name, content_hash, entries, offset = (
                f".{uuid4().hex}",
                hashlib.sha256(),
                [],
                0,
            )
            with folder.create(temp_name, _BUFFER_BYTES) as file:
                while row and offset < file_bytes:
                    member = gzip.compress(
                        _serialize_record(row.pop("text"), row, warc_date), mtime=0
                    )
                    file.write(member)
                    content_hash.update(member)
                    entries.append(row | {"offset": offset, "length": len(member)})
                    offset, row = offset + len(member), next(rows, None)
            partition_id = TaskContext.get().partitionId()
            file_name, file_index = (
                f"{partition_id:06d}-{file_index}-{content_hash.hexdigest()[:16]}.warc.gz",
                file_index + 1,
            )
            folder.system.move(
                f"{folder.path}/{temp_name}", f"{folder.path}/{file_name}"
            )
            yield pa.RecordBatch.from_pylist(
                [entry | {"file": file_name} for entry in entries], _PAGE_SCHEMA
            )

    normalized_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("text"),
    )
    return materialize(
        normalized_pages.mapInArrow(write_partition, from_arrow_schema(_PAGE_SCHEMA))
    )


def catalog_warc(spark: SparkSession, location: str) -> DataFrame:
    """Build a catalog of the ``*.warc.gz`` files in a folder, failing if any file is corrupt."""
    uri = shared_uri(spark, location)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["file"].to_pylist():
                with Folder.at(uri).open(file_name) as file:
                    for members in batched(_members(file, file_name), _BATCH_ROWS):
                        yield pa.record_batch(
                            list(zip(*members, strict=True)), schema=_LOCATION_SCHEMA
                        )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    file_names = files.select(substring_index("path", "/", -1).alias("file"))
    return materialize(
        file_names.mapInArrow(scan_files, from_arrow_schema(_LOCATION_SCHEMA))
    )


def read_warc(catalog: DataFrame, location: str) -> DataFrame:
    """Read the cataloged records, returning their location, ``headers`` map and ``content``."""
    uri = shared_uri(catalog.sparkSession, location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, members in read_byte_ranges(batches, Folder.at(uri)):
            records = [
                gzip.decompress(member).partition(b"\r\n\r\n") for member in members
            ]
            headers = [
                header.partition(b"\r\n")[2].decode(errors="replace")
                for header, *_ in records
            ]
            contents = [body.removesuffix(b"\r\n\r\n") for *_, body in records]
            yield pa.record_batch(
                [*rows.columns, headers, contents], schema=_RECORD_SCHEMA
            )

    records = partition_by_file(catalog.select(*_LOCATION_SCHEMA.names)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("headers", str_to_map("headers", lit("\r\n"), lit(": *")))


def _serialize_record(html: bytes, page: dict, warc_date: str) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    target_uri = quote(page["url"] or "about:blank", safe=_URI_SAFE_CHARS)
    record_id = uuid5(
        NAMESPACE_URL, f"{target_uri} {page['page_id']} {warc_date} {digest}"
    )
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{record_id.urn}>\r\n"
        f"WARC-Date: {warc_date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(html)}\r\n\r\n"
    )
    return header.encode() + html + b"\r\n\r\n"


def _members(file: pa.NativeFile, file_name: str) -> Iterator[tuple[str, int, int]]:
    """Yield the file name, offset and length of each gzip member, decompressing in small chunks."""
    stream = pa.BufferedInputStream(file, _BUFFER_BYTES)
    decompressor = zlib.decompressobj(31)
    start = position = 0
    while chunk := stream.read(_INFLATE_CHUNK_BYTES):
        position += len(chunk)
        decompressor.decompress(chunk)
        while decompressor.eof:
            remaining = decompressor.unused_data
            decompressor = zlib.decompressobj(31)
            yield file_name, start, position - len(remaining) - start
            start = position - len(remaining)
            decompressor.decompress(remaining)
    if start < position:
        raise ValueError(f"{file_name} ends inside the record at offset {start}")
