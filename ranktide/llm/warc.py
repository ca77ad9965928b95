"""Write pages to WARC archives, and read archives of any size in parallel.

Following crawler convention, each record is a separate gzip member. This makes files splittable: a reader scans its
byte range for the gzip magic bytes, validates each candidate by decoding it, and reads the records that start in the range.

Tasks open the files through PyArrow, so the folder must be on a shared file system, HDFS, S3, GCS or Azure storage.
"""

import base64
import io
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha1,
    struct,
    when,
)

from ranktide.llm.batches import map_records
from ranktide.llm.expressions import encode_utf8
from ranktide.llm.tables import lookup_join
from ranktide.llm.warc_members import (
    CorruptArchiveError,
    Member,
    compress_record,
    members_in_range,
    parse_fields,
    split_http,
)
from ranktide.sources.storage import (
    list_child_names,
    frees_scratch,
    qualify_uri,
    resolve_output_folder,
    stage,
    write_note,
)

RESPONSE, REVISIT = "response", "revisit"

_SUFFIX = ".warc.gz"
# The standard WARC profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SHA1 = re.compile(r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", re.IGNORECASE | re.ASCII)
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, record_id string, date string, url string, "
    "page_id bigint, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
)


@frees_scratch
def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Archive each row of ``pages`` (page_id, url, html) in a folder without archives, and list the files written.

    Of equal payloads of at least ``min_revisit_bytes``, that with the largest page_id is stored in a response, and
    the others are revisits of it. A file gets its name once it is complete, so a task that is lost or repeated
    leaves no partial or second copy, and ``_SUCCESS`` marks the whole folder as complete.

    Null html is an empty payload. A null URL becomes ``about:blank``, and spaces and control characters in one are
    percent-encoded. A null id ranks lowest, and rows that tie for the largest are all responses. An empty table
    makes no archive. A payload of any size is stored whole. Other columns are ignored.
    """
    spark = pages.sparkSession
    if any(name.endswith(_SUFFIX) for name in list_child_names(spark, folder)):
        raise FileExistsError(f"{folder} already holds archives.")
    uri = qualify_uri(spark, resolve_output_folder(spark, folder))
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        file_system, base_path = _file_system(uri)
        file_name = f"part-{TaskContext.get().partitionId():06}{_SUFFIX}"
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.open"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for row in chain([first_row], rows):
                file.write(
                    compress_record(*_build_page_record(date, *row), compression_level)
                )
                record_count += 1
            file_size = file.tell()
        file_system.move(temp_path, f"{base_path}/{file_name}")
        yield file_name, record_count, file_size

    captures = _mark_revisits(pages, min_revisit_bytes)
    files = stage(
        map_records(
            captures, write_partition, "file string, records bigint, bytes bigint"
        )
    )
    write_note(spark, f"{folder}/_SUCCESS")
    return files


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int = 32 << 20
) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files in a folder into one row per record, with one task per ``range_bytes``.

    ``file``, ``offset`` and ``length`` locate the record. ``payload`` is its block without any HTTP header, and is null
    for revisits; ``payload_bytes`` and the declared ``payload_digest`` (hex SHA-1) still describe the full payload.
    ``page_id`` and ``refers_to`` (the original page of a revisit) are null in third-party archives.
    Chunked transfer encoding is decoded, but content encodings such as gzip are not.

    Empty files and folders produce no rows. A corrupt or truncated archive fails with the file name and byte offset.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup="true"
    )
    files = reader.load(folder).select("path", "length").filter(col("length") > 0)
    file_count, total_bytes = files.agg(count("*"), F.sum("length")).first()
    num_partitions = max(
        1,
        math.ceil((total_bytes or 0) / range_bytes),
        min(file_count, spark.sparkContext.defaultParallelism),
    )
    ranges = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    )

    def read_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, file_size, start in rows:
            file_system, fs_path = _file_system(quote(path, safe="/:@"))
            with io.BufferedReader(
                file_system.open_input_file(fs_path), _BUFFER_BYTES
            ) as file:
                try:
                    for member in members_in_range(
                        file, start, min(start + range_bytes, file_size), file_size
                    ):
                        yield path, *_member_to_row(member)
                except CorruptArchiveError as exc:
                    raise CorruptArchiveError(f"{path}: {exc}") from exc

    return map_records(
        ranges.repartitionByRange(num_partitions, "path", "start"),
        read_ranges,
        _RECORD_SCHEMA,
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each page's payload and digest, and set ``original`` on duplicates to be written as revisits."""
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        encode_utf8("html").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    duplicate_digests = stage(
        captures.groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    is_revisit = (length("payload") >= min_revisit_bytes) & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    joined = lookup_join(captures, duplicate_digests, ["digest"], "copies", "left")
    return joined.select(
        *captures.columns, when(is_revisit, col("original")).alias("original")
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for a page. Revisits keep the HTTP header but omit the payload."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if not original:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, http_header


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    """Return a deterministic record id, so a revisit in any task can reference its original response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _member_to_row(member: Member) -> tuple:
    fields = member.fields
    payload = member.block
    http_header = b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, payload = split_http(payload)
    is_revisit = fields.get("warc-type") == REVISIT
    return (
        member.start,
        member.end - member.start,
        *map(
            fields.get, ("warc-type", "warc-record-id", "warc-date", "warc-target-uri")
        ),
        _parse_int64(fields.get("page-id", "")),
        _parse_int64(fields.get("refers-to-page-id", "")),
        _parse_sha1_digest(fields.get("warc-payload-digest", "")),
        (
            _parse_int64(parse_fields(http_header).get("content-length", ""))
            if is_revisit
            else len(payload)
        ),
        None if is_revisit else payload,
    )


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if _INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _parse_sha1_digest(header_value: str) -> str | None:
    if not (match := _SHA1.fullmatch(header_value)):
        return None
    return (
        base64.b32decode(match[1], casefold=True).hex()
        if match[1]
        else match[2].lower()
    )
