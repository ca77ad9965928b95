"""Tests for writing WARC archives and reading them in byte ranges."""

import gzip
import hashlib
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ranktide.llm.warc import read_warc, write_warc
from ranktide.llm.warc_members import (
    GZIP_MAGIC,
    CorruptArchiveError,
    compress_record,
    members_in_range,
)
from tests.llm.support import make_dataframe, generate_prose, with_conflicting_columns
from tests.support.results import collect_records, values


def make_warc_archive(blocks, level):
    return b"".join(
        compress_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(data, range_bytes):
    offsets = range(0, len(data), range_bytes)
    ranges = (
        members_in_range(
            io.BytesIO(data), offset, min(offset + range_bytes, len(data)), len(data)
        )
        for offset in offsets
    )
    return [member.block for members in ranges for member in members]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([GZIP_MAGIC, b"\r\n\r\n", b"WARC/1.1"]) | st.binary()
        ).map(b"".join),
        max_size=8,
    ),
    st.sampled_from([0, 6]),
    st.integers(1, 400),
)
def test_reads_each_record_exactly_once_for_any_range_size(blocks, level, range_bytes):
    assert read_in_ranges(make_warc_archive(blocks, level), range_bytes) == blocks


@pytest.mark.parametrize("range_bytes", [3001, 70_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(range_bytes):
    nested_archive = make_warc_archive(
        [random.Random(n).randbytes(2000) for n in range(80)], 6
    )
    blocks = [
        b"before",
        nested_archive,
        gzip.compress(b"no record"),
        nested_archive[:9000],
        b"after",
    ]
    assert read_in_ranges(make_warc_archive(blocks, 0), range_bytes) == blocks


@pytest.mark.parametrize("range_bytes", [50, 333, 10_000])
def test_corrupt_archive_raises_error(range_bytes):
    # Deliberately corrupt the archive in three ways: truncation, a flipped bit, and garbage between records.
    data = make_warc_archive([generate_prose(n, 20).encode() for n in range(9)], 6)
    for corrupted in (
        data[:-5],
        data[:700] + bytes([data[700] ^ 1]) + data[701:],
        data + b"junk" + data,
    ):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupted, range_bytes)


def test_pages_round_trip_with_revisit_records_for_large_duplicates(
    spark, tmp_path, few_broadcasts
):
    large_texts = [generate_prose(n, 400) for n in range(6)]
    pages = [
        (n, f"http://a.test/{n}", large_texts[n % 6 if n < 12 else 0])
        for n in range(20)
    ]
    pages += [
        (20, "http://a.test/a b\r\nX: y", "small"),
        (21, None, "small"),
        (22, "", None),
        (None, "x:", large_texts[1]),
    ]
    output_dir = f"{tmp_path}/with space%20"
    files_df = write_warc(
        with_conflicting_columns(make_dataframe(spark, pages, "pages")), output_dir
    )
    records_by_id = {
        row["page_id"]: row
        for row in collect_records(read_warc(spark, output_dir, range_bytes=700))
    }

    assert sum(values(files_df, "records")) == len(records_by_id) == len(pages)
    for page_id, _, html in pages:
        row, payload = records_by_id[page_id], (html or "").encode()
        response = (
            records_by_id[row["refers_to"]] if row["record_type"] == "revisit" else row
        )
        assert (response["record_type"], response["payload"]) == ("response", payload)
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
    assert {
        n for n, row in records_by_id.items() if row["record_type"] == "response"
    } == {7, 8, 9, 10, 11, 19, 20, 21, 22}
    assert [records_by_id[n]["url"] for n in (20, 21)] == [
        "http://a.test/a%20b%0D%0AX:%20y",
        "about:blank",
    ]

    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    ).decode()
    assert (
        text.count("WARC/1.1\r\n") == len(pages)
        and f"WARC-Refers-To: {records_by_id[19]['record_id']}" in text
    )
    with pytest.raises(FileExistsError):
        write_warc(make_dataframe(spark, pages, "pages"), output_dir)


def test_reads_third_party_archives_and_reports_corrupt_file_name(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Date:\r\n 2020\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    rows = values(
        read_warc(spark, str(tmp_path)),
        "record_type",
        "date",
        "payload",
        "page_id",
        "offset",
    )
    assert rows == [("warcinfo", "2020", b"info", None, 0)]
    # This file is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-3])
    with pytest.raises(
        PythonException, match="cut.warc.gz: no complete record at byte 0"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_strips_http_headers_and_chunk_framing_from_third_party_payloads(
    spark, tmp_path
):
    # Synthetic HTTP responses.
    chunked_header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    payloads = {
        b"HTTP/1.0 200 OK\nServer: old\n\n<p>bare</p>": b"<p>bare</p>",
        b"HTTP/1.0 200 OK\n\none\r\n\r\ntwo": b"one\r\n\r\ntwo",
        chunked_header
        + b"3\r\n<p>\r\nA;note=1\r\n0\r\n\r\n56789\r\n0\r\n\r\n": b"<p>0\r\n\r\n56789",
        chunked_header + b"face\r\nalready joined": b"face\r\nalready joined",
        b"HTTP/1.1 204 No Content": b"",
    }
    warc_headers = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
    }
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join(compress_record(warc_headers, block, 1) for block in payloads)
    )
    assert values(read_warc(spark, str(tmp_path)), "payload", order=["offset"]) == list(
        payloads.values()
    )
