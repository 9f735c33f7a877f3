"""A payload-deduplicating writer and a splittable reader for WARC archives with one gzip member per record.

The reader needs no index. Each task scans a byte range for the gzip magic number, and accepts a candidate offset if it
decodes to a WARC record. A task owns the records that start in its range, and reads past the end to finish the last.

Tasks open files with ``pyarrow.fs``, so a folder may be on a shared mount, HDFS, S3 or any other supported filesystem.
"""

import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from io import BufferedReader
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.runtime import split_batch, intermediate_steps, prepare_workers
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 4
_BLANK_LINE = b"\r\n\r\n"
_PAGE_URN_PREFIX = "urn:tallyhouse:page:"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# A payload that is itself an archive is incompressible, so its gzip members may appear verbatim in the file. Deflate
# caps stored blocks at this size, so only top-level members can form a longer contiguous chain.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 8 << 10
_BUFFER_BYTES = 1 << 20
_TASK_BYTES = 64 << 20

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing a WARC record."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> int:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response,
    and pages with higher ids as revisits of it. All other pages, including those without an id, are responses. Null
    html is written as empty, and a null URL as ``about:blank``. Duplicate rows are preserved and extra columns ignored.

    Each task writes one hidden temporary file and then renames it, so retries leave no partial or duplicate output.
    """
    spark = pages.sparkSession
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    prepare_workers(spark)
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    by_digest = hashed_pages.where(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    id_ranges = by_digest.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    warc_date = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with intermediate_steps(spark):
        records = lookup(
            hashed_pages,
            materialize(id_ranges.where("first_id < last_id").drop("last_id")),
            "digest",
        )
        record_counts = records.mapInArrow(
            partial(_write_file, target.absolute_path(), warc_date), "records long"
        )
        count = record_counts.agg(F.sum("records")).first()[0] or 0
    target.add_text("_SUCCESS", "")
    return count


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read the records of all ``.warc.gz`` files at a path, in independent byte ranges of ``range_bytes``.

    Returns ``path``, ``offset``, the WARC ``headers`` and any ``http_headers`` keyed by lowercase name, and the
    ``payload``. Values of a repeated header are joined with commas. Corrupt data fails the job with the file and
    offset; records are never silently skipped.
    """
    prepare_workers(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .select("path", "length")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ranges = files.where("length > 0").select(
        "path", F.explode(start_offsets).alias("start")
    )
    num_partitions = max(
        math.ceil(total_bytes / _TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    return ranges.repartition(num_partitions).mapInArrow(
        partial(_read_ranges, range_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata, and the ``payload`` of responses, from records written by ``write_archives``.

    A response's size and SHA-256 are computed from its payload. A revisit has no payload, so they come from its headers.
    """

    def parse_page_id(header: str) -> Column:
        return F.regexp_extract(
            F.col("headers")[header], rf"^<{_PAGE_URN_PREFIX}(-?\d+)>$", 1
        ).try_cast("long")

    record_type = F.col("headers")["warc-type"]
    declared_size = F.col("http_headers")["content-length"].try_cast("long")
    declared_digest = F.substring_index(
        F.col("headers")["warc-payload-digest"], ":", -1
    )
    return records.where(record_type.isin("response", "revisit")).select(
        parse_page_id("warc-record-id").alias("page_id"),
        F.when(record_type == "revisit", declared_size)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(record_type == "revisit", declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        parse_page_id("warc-refers-to").alias("refers_to"),
        F.col("headers")["warc-target-uri"].alias("url"),
        F.when(record_type == "response", F.col("payload")).alias("payload"),
    )


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[dict]:
    """Yield the records of an open archive whose gzip members start in the byte range ``[start, end)``."""
    offset = (
        next(_find_member_offsets(file, file_size, start, end), file_size)
        if start
        else 0
    )
    while offset < min(end, file_size):
        record, offset = _read_member(file, offset)
        yield record
    # Corruption just past the end of the range would make the next task skip valid records, so report it here.
    _validate_member_chain(file, file_size, offset)


def _find_member_offsets(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[int]:
    for chunk_start in range(start, min(end, file_size), _READ_BYTES):
        file.seek(chunk_start)
        for match in re.finditer(
            _GZIP_MAGIC,
            file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1),
        ):
            try:
                _validate_member_chain(file, file_size, chunk_start + match.start())
            except CorruptArchiveError:
                continue
            yield chunk_start + match.start()


def _validate_member_chain(file: BinaryIO, file_size: int, start: int) -> None:
    offset = start
    while offset < file_size and offset - start <= _MAX_STORED_BLOCK_BYTES:
        _, offset = _read_member(file, offset)


def _read_member(file: BinaryIO, offset: int) -> tuple[dict, int]:
    """Return the record at ``offset`` and the offset of the next record."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    try:
        while (
            not decompressor.eof
            and b"WARC/".startswith(content[:5])
            and (data := file.read(_READ_BYTES))
        ):
            content += decompressor.decompress(data)
    except zlib.error as error:
        raise CorruptArchiveError(
            f"no gzip member at offset {offset}: {error}"
        ) from None
    headers, body = _split_headers(bytes(content))
    length = headers.get("content-length", "")
    is_complete = (
        decompressor.eof
        and length.isdecimal()
        and int(length) <= len(body)
        and not body[int(length) :].strip()
    )
    if not (is_complete and content.startswith(b"WARC/") and "warc-type" in headers):
        raise CorruptArchiveError(
            f"the member at offset {offset} is not one whole WARC record"
        )
    http_headers, payload = {}, body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)
    record = {
        "offset": offset,
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }
    return record, file.tell() - len(decompressor.unused_data)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers and body, skipping the start line. Accepts the bare LF endings some servers send."""
    header_block, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    headers = {}
    for line in re.sub(
        r"\r?\n[ \t]", " ", header_block.decode(errors="replace").rstrip()
    ).split("\n")[1:]:
        name, _, value = line.partition(":")
        headers.setdefault(name.lower(), []).append(value.strip())
    return {name: ", ".join(values) for name, values in headers.items()}, b"".join(body)


def _read_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
        fs, fs_path = _resolve_filesystem(path)
        records, buffered_bytes = [], 0
        with BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES) as file:
            try:
                for record in read_records_in_range(
                    file, file.raw.size(), start, start + range_bytes
                ):
                    records.append(record | {"path": path})
                    buffered_bytes += len(record["payload"]) + 1024
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from None
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in split_batch(batch)
        for page in chunk.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, folder = _resolve_filesystem(folder)
    fs.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for count, page in enumerate(chain([first_page], pages), 1):
            compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
            file.write(
                compressor.compress(_serialize_record(date, **page))
                + compressor.flush()
            )
    fs.move(temp_path, f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [count]})


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
) -> bytes:
    is_revisit = None not in (page_id, first_id) and page_id > first_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<{_PAGE_URN_PREFIX}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **(
            {
                "WARC-Profile": _REVISIT_PROFILE_URI,
                "WARC-Refers-To": f"<{_PAGE_URN_PREFIX}{first_id}>",
            }
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path, which has a scheme but no percent-encoding, to a filesystem and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
