"""Read and write WARC 1.1 archives with one gzip member per record.

Spark's writers cannot control file names, so each task writes its own archives through Arrow's file systems: shared
directories, HDFS, S3, GCS and Azure. Archives are named by partition id and sequence number, and written atomically.
Writes are idempotent: a retried task produces the same bytes under the same names, so it never duplicates records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sha1,
    struct,
    unhex,
    unix_seconds,
    when,
)

from graftwood.folders import Output, qualified_uri
from graftwood.llm.batches import Columns, map_batches, map_partitions, text_slices
from graftwood.llm.in_place import join_preserving_order, ensure_deterministic_order

SUFFIX = ".warc.gz"
MANIFEST = "_manifest"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
UNKNOWN_URL = "about:invalid"
# A task holds an entire archive in memory while reading or writing it.
ARCHIVE_BYTES = 16 * 2**20

_RECORD_BATCH_SIZE = 1_000
_GZIP, _GZIP_LEVEL, _READ_BYTES = 31, 3, 2**14
# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

# On object stores, a file becomes visible only once it is complete, and a rename requires a copy.
_OBJECT_STORES = ("s3", "gcs", "abfs")

_ARCHIVES_SCHEMA = pa.schema(
    {"file": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``folder``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. Among rows with the same payload, those with the
    smallest id (nulls last) become responses. The rest become revisits, which reference one of those responses and
    omit the payload. A duplicate row therefore produces two identical records. Null html is written as an empty
    payload, and a null URL or timestamp as ``UNKNOWN_URL`` or ``UNKNOWN_TIME``. Spaces and control characters in URLs
    are percent-encoded. Other columns are ignored.

    The writer rolls over to a new archive once the current one reaches ``archive_bytes``, regardless of page sizes.
    A page is never split across records. Once all archives are written, they are listed in the Parquet table
    ``MANIFEST`` inside ``folder``.
    """
    output = Output.claim(pages.sparkSession, folder)
    payload = col("payload")
    page_id = col("page_id")
    captures = pages.select(
        page_id,
        coalesce("url", lit(UNKNOWN_URL)).alias("url"),
        unix_seconds(coalesce(lit(captured_at), lit(UNKNOWN_TIME))).alias("seconds"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", unhex(sha1(payload)))
    captures = ensure_deterministic_order(captures)
    capture_key = when(page_id.isNotNull(), struct(page_id, "url", "seconds"))
    originals = (
        captures.filter(F.length(payload) >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(capture_key).alias("original"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    records = join_preserving_order(captures, (originals, ["sha1"]))
    uri = qualified_uri(pages.sparkSession, folder)
    manifest = map_partitions(
        records,
        lambda batches: _write_partition_archives(
            _compress_records(batches), uri, archive_bytes
        ),
        _ARCHIVES_SCHEMA,
    )
    manifest.write.parquet(output.path(MANIFEST))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read all response and revisit records in ``folder``, along with their ``file``, ``offset`` and ``length``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even for revisits. A revisit's
    ``refers_to`` is the ``page_id`` of the original response. ``payload`` is null for revisits and when ``payloads``
    is false. The read fails if a file is truncated or a response does not match its digest.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )

    def parse_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            records = _parse_archive(
                path.rpartition("/")[2], memoryview(content.as_buffer()), payloads
            )
            while chunk := list(islice(records, _RECORD_BATCH_SIZE)):
                yield {
                    name: [record[name] for record in chunk]
                    for name in _RECORDS_SCHEMA.names
                }

    records = map_batches(files.select("path", "content"), parse_batch, _RECORDS_SCHEMA)
    return records.withColumn("captured_at", col("captured_at").try_cast("timestamp"))


def _compress_records(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for part in text_slices(batch["payload"]):
            yield from (
                zlib.compress(_serialize_record(capture), _GZIP_LEVEL, _GZIP)
                for capture in batch[part].to_pylist()
            )


def _write_partition_archives(
    members: Iterator[bytes], uri: str, archive_bytes: int
) -> Iterator[Columns]:
    """Write the current partition's archives and yield a manifest row for each."""
    file_system, folder = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    for archive_no, first_member in enumerate(members):
        content, n_records = bytearray(first_member), 1
        while len(content) < archive_bytes and (member := next(members, None)):
            content += member
            n_records += 1
        name = f"part-{TaskContext.get().partitionId():06}-{archive_no:04}{SUFFIX}"
        _write_atomically(file_system, folder, name, content)
        yield {"file": [name], "n_records": [n_records], "n_bytes": [len(content)]}


def _write_atomically(
    file_system: FileSystem, folder: str, name: str, content: bytearray
) -> None:
    """Write the file atomically, unless another task attempt has already written it."""
    path = f"{folder}/{name}"
    if file_system.get_file_info(path).size == len(content):
        return
    write_path = (
        path
        if file_system.type_name in _OBJECT_STORES
        else f"{folder}/.{name}.{uuid.uuid4().hex}"
    )
    with file_system.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if write_path != path:
        file_system.move(write_path, path)


def _serialize_record(capture: dict) -> bytes:
    digest = base64.b32encode(capture["sha1"]).decode()
    original = capture["original"]
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture["payload"]),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else capture["payload"]
    )
    record_id, url, date = _format_record_identity(capture, digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= dict(
            zip(
                refers_to_fields, _format_record_identity(original, digest), strict=True
            )
        )
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Format a capture's record id, URL and date as header values. The id is deterministic."""
    url = _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), capture["url"])
    date = (
        datetime.fromtimestamp(capture["seconds"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    name = f"{capture['page_id']} {url} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", url, date


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _iter_gzip_members(
    name: str, content: memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed data of each gzip member."""
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        end = start
        while not decompressor.eof:
            if end >= len(content):
                raise ValueError(f"{name} is cut short in the record at byte {start}")
            chunks.append(decompressor.decompress(content[end : end + _READ_BYTES]))
            end = min(end + _READ_BYTES, len(content)) - len(decompressor.unused_data)
        yield start, end - start, b"".join(chunks)
        start = end


def _parse_archive(name: str, content: memoryview, payloads: bool) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(name, content):
        fields, body = _parse_header(record)
        block = body[: int(fields.get("content-length", 0))]
        if record and body[len(block) :] != _BLANK_LINE:
            raise ValueError(
                f"{name} does not hold exactly one record in the member at byte {offset}"
            )
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        http_headers, payload = _parse_header(block)
        is_response = fields["warc-type"] == "response"
        algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        digest = (
            base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if is_response
            else expected_digest
        )
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"{name} has a payload that does not match its digest at byte {offset}"
            )
        yield {
            "file": name,
            "offset": offset,
            "length": length,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "captured_at": fields.get("warc-date"),
            "page_id": _get_int_field(fields, "page-id"),
            "refers_to": _get_int_field(fields, "refers-to-page-id"),
            "payload_bytes": (
                len(payload)
                if is_response
                else _get_int_field(http_headers, "content-length")
            ),
            "payload_digest": digest,
            "payload": payload if is_response and payloads else None,
        }


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None
