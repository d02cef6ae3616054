"""Test WARC round trips, index lookups and file format using synthetic pages."""

import gzip
import hashlib
import re
from random import Random

import pytest

from tallyguard.llm.capture_index import find_captures, url_key
from tallyguard.llm.gzip_members import write_members
from tallyguard.llm.queries import archive_round_trip
from tallyguard.llm.warc import read_captures, write_archive
from tallyguard.llm.warc_records import build_capture_record, parse_capture
from tests.llm.support import (
    to_dataframe,
    assert_rows_equal,
    generate_text,
    write_corpus,
)

BIG, JUST_SMALL = "é" * 500, "é" * 499 + "x"
PAGES = [
    *[
        (i, f"http://site{i % 7}.test/{i}", generate_text(Random(i), i))
        for i in range(200)
    ],
    *[
        (i, "https://hot.test/?b=1&a=2", BIG if i % 2 else JUST_SMALL)
        for i in range(200, 300)
    ],
    (300, None, None),
    (301, "", ""),
    (
        302,
        "http://a.test/x y\r\nWARC-Type: revisit",
        "WARC/1.1\r\n\r\n\r\nContent-Length: 0",
    ),
    (303, "http://ü.test/\U0001f600" + "x" * 5000, "long " * 1_000_000),
    (299, "https://hot.test/tie", BIG),
    (None, "http://a.test/", BIG),
    (5, "http://site5.test/5", generate_text(Random(5), 5)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    pages_df = to_dataframe(spark, "pages", PAGES, "payload", "digest", "key")
    write_archive(pages_df, str(folder), file_bytes=20_000, block_lines=8)
    return folder


def test_every_page_round_trips_as_response_or_revisit(spark, tmp_path):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 299) if html == BIG and page_id != 299 else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert_rows_equal(
        archive_round_trip(spark, write_corpus(tmp_path, pages=PAGES)), expected
    )


def test_null_id_page_is_deduplicated_only_against_page_with_id(spark, tmp_path):
    shared_html, null_id_html = "a" * 1000, "b" * 1000
    pages = [
        (1, "a.test", shared_html),
        (None, "b.test", shared_html),
        *[(None, "c.test", null_id_html)] * 2,
    ]
    result_df = archive_round_trip(spark, write_corpus(tmp_path, pages=pages))
    expected = [
        (1, "response", None),
        (None, "revisit", 1),
        *[(None, "response", None)] * 2,
    ]
    assert_rows_equal(result_df.select("page_id", "record_type", "refers_to"), expected)


def test_lookup_returns_all_captures_for_requested_urls_only(spark, archive):
    urls = [
        "HTTP://www.hot.test:80/?a=2&b=1#top",
        "site3.test/10",
        "site3.test/1",
        "a",
        "zz.zz",
    ]
    captures_df = read_captures(
        to_dataframe(spark, "pages", [(0, url) for url in urls * 2]), str(archive)
    )
    rows_by_id = {row.page_id: row for row in captures_df.collect()}
    assert sorted(rows_by_id) == [10, *range(200, 300)] and captures_df.count() == len(
        rows_by_id
    )
    assert (rows_by_id[10].url, rows_by_id[10].payload.decode()) == PAGES[10][1:]
    assert (rows_by_id[201].payload, rows_by_id[201].refers_to_url) == (
        None,
        "https://hot.test/tie",
    )


def test_finds_all_captures_when_index_directory_exceeds_broadcast_limit(
    spark, archive
):
    keys_df = to_dataframe(spark, "pages", PAGES).select(url_key("url").alias("key"))
    locations = find_captures(keys_df, f"{archive}/index", directory_rows=15).collect()
    assert len(set(locations)) == len(locations) == len(PAGES)


def test_writes_standard_gzipped_warc_files_and_sorted_index(spark, archive):
    headers = []
    for file in archive.glob("records/*"):
        with gzip.open(file) as stream:
            while line := stream.readline():
                assert line == b"WARC/1.1\r\n"
                header = b"".join(iter(stream.readline, b"\r\n")).decode()
                headers.append(dict(re.findall("(.*?): (.*)\r\n", header)))
                assert stream.read(int(headers[-1]["Content-Length"]) + 4).endswith(
                    b"\r\n\r\n"
                )
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids
    assert sum(header["WARC-Type"] != "warcinfo" for header in headers) == len(PAGES)

    directory = sorted(spark.read.parquet(f"{archive}/index/directory").collect())
    bounds = [key for block in directory for key in block[:2]]
    assert bounds == sorted(bounds) and len(directory) < len(PAGES) / 6


def test_write_members_is_idempotent_on_task_retry(tmp_path):
    attempts = [
        list(write_members(str(tmp_path), ".gz", [(1, b"a"), (2, b"b")], 99))
        for _ in "12"
    ]
    assert attempts[0] == attempts[1] and len(list(tmp_path.iterdir())) == 1


def test_parse_capture_rejects_corrupt_payload():
    record = build_capture_record(
        "2024-01-01T00:00:00Z", 1, "http://a.test/", b"intact", None
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_capture(record.replace(b"intact", b"broken"))
