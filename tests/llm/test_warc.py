"""Tests for reading and writing WARC archives. All pages and corrupt files are synthetic."""

import gzip
import io
import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.warc import (
    CorruptArchiveError,
    extract_pages,
    read_archives,
    read_records_in_range,
    write_archives,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, create_df

PAGE_SCHEMA = "page_id long, url string, html string"


def member(payload, level=6, headers=b""):
    warc_header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bContent-Length: %d\r\n\r\n" % (
        headers,
        len(payload),
    )
    return gzip.compress(warc_header + payload + b"\r\n\r\n", level)


def read_in_ranges(archive, range_bytes):
    ranges = [
        (start, start + range_bytes) for start in range(0, len(archive), range_bytes)
    ]
    file = io.BytesIO(archive)
    return [
        record["payload"]
        for byte_range in ranges
        for record in read_records_in_range(file, len(archive), *byte_range)
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 50, 999, 10**6])
def test_reads_each_record_exactly_once_for_any_range_size(size):
    payloads = [generate_text(seed, seed * 3).encode() for seed in range(12)]
    assert read_in_ranges(b"".join(map(member, payloads)), size) == payloads


@pytest.mark.parametrize("size", [4_001, 30_011, 100_003])
def test_gzip_magic_and_nested_archives_in_payload_are_not_parsed_as_records(size):
    random_bytes = random.Random(0).randbytes
    nested_archive = b"".join(member(random_bytes(3_000)) for _ in range(70))
    payloads = [
        b"\x1f\x8b\x08" * 500,
        nested_archive,
        gzip.compress(b"no record") * 200,
        b"",
        member(b"inner"),
    ]
    assert (
        read_in_ranges(b"".join(member(payload, level=0) for payload in payloads), size)
        == payloads
    )


@pytest.mark.parametrize("size", [100, 10**6])
def test_corrupt_archive_raises_error(size):
    members = [member(generate_text(seed, 40).encode()) for seed in range(9)]
    for archive in (
        b"".join(members)[:-5],
        b"".join([*members[:4], members[4][:-9], *members[5:]]),
        b"plain text",
    ):
        with pytest.raises(CorruptArchiveError, match="offset"):
            read_in_ranges(archive, size)


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
def test_response_preserves_payload_and_repeated_headers_with_crlf_or_lf(line_end):
    payload = b"\n<p>one\r\n\r\ntwo\n\n"
    lines = [
        b"HTTP/1.0 200 OK",
        b"X-Robots-Tag: noindex",
        b"x-robots-tag: nofollow,",
        b"\tnoarchive",
        b"",
        payload,
    ]
    archive = member(
        line_end.join(lines), headers=b"Content-Type: application/http\r\n"
    )
    (record,) = read_records_in_range(
        io.BytesIO(archive), len(archive), 0, len(archive)
    )
    assert (
        record["http_headers"] == {"x-robots-tag": "noindex, nofollow, noarchive"}
        and record["payload"] == payload
    )


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(
    spark, as_if_huge, tmp_path
):
    duplicate_html = "é" * 50
    long_html = generate_text(0, 400_000)
    cases = [
        ((5, "http://a.test/", duplicate_html), "response", None),
        *[
            ((page_id, "http://a.test/", duplicate_html), "revisit", 5)
            for page_id in range(6, 60)
        ],
        ((None, "http://a.test/", duplicate_html), "response", None),
        *[
            ((page_id, "http://a.test/", "x" * 99), "response", None)
            for page_id in (-1, 2, 2)
        ],
        ((60, None, None), "response", None),
        (
            (61, "http://a.test/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\0"),
            "response",
            None,
        ),
        ((62, "http://a.test/", long_html), "response", None),
    ]
    output_dir = str(tmp_path / "an odd 100% name")
    pages_df = with_conflicting_columns(
        create_df(spark, [row for row, _, _ in cases], PAGE_SCHEMA)
    )
    assert write_archives(pages_df, output_dir) == len(cases)
    actual = extract_pages(
        read_archives(spark, output_dir, range_bytes=5_000)
    ).collect()
    assert to_multiset(
        (row.page_id, row.payload_bytes, row.record_type, row.refers_to, row.payload)
        for row in actual
    ) == to_multiset(
        (
            page_id,
            len(payload := (html or "").encode()),
            record_type,
            refers_to,
            None if refers_to else payload,
        )
        for (page_id, _, html), record_type, refers_to in cases
    )
    assert {row.url for row in actual} == {
        "http://a.test/",
        "about:blank",
        "http://a.test/%0D%0AWARC-Type:%20x",
    }
    assert len({row.payload_digest for row in actual}) == 5

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(duplicate_html.encode()) == 2
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_large_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(member(generate_text(seed, 99).encode()) for seed in range(500))
    )
    records_df = read_archives(spark, str(tmp_path), range_bytes=10_000)
    rows = records_df.selectExpr("offset", "spark_partition_id()").collect()
    assert (
        len({offset for offset, _ in rows}) == len(rows) == 500
        and len({partition_id for _, partition_id in rows}) > 1
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none")) == 0
    )
    assert extract_pages(read_archives(spark, str(tmp_path / "none"))).collect() == []


def test_sample_pages_match_reference_sql(spark, small_shop):
    assert_matches_sql(spark, queries.warc_round_trip, small_shop)
