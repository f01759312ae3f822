"""Tests for WARC archives and the capture index: round trips, lookups and range reads. All pages are synthetic."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sparkspread.llm.capture_index import CaptureIndex, Shard
from sparkspread.llm.shared_files import RangeReader
from sparkspread.llm.urls import target_uri, url_key
from sparkspread.llm.warc import decode_record, read_records, write_archives
from tests.llm.corpus import create_corpus_df, generate_text
from tests.support import assert_same_rows, records, utc, values

CAPTURED_AT = utc("2025-10-01T12:00")
DUPLICATE_HTML = "é" * 50
PAGES = [
    *(
        (n, f"https://site{n % 7}.example.org/{n}", generate_text(n, 40))
        for n in range(100, 300)
    ),
    *((n, "http://www.hot.example/#top", DUPLICATE_HTML) for n in range(399, 299, -1)),
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://example.org/a b\r\nWARC-Type: x",
        "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n\x00",
    ),
    (4, "http://example.org:8080/ü", generate_text(1, 60_000)),
    (5, "http://example.organic/", "x" * 99),
    (6, "http://example.organic/", "x" * 99),
    (6, "http://example.organic/", "x" * 99),
    (None, "no url", DUPLICATE_HTML),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("crawl with space")
    captures = write_archives(
        create_corpus_df(spark, "pages", PAGES),
        f"{root}/archives",
        CAPTURED_AT,
        archive_bytes=5_000,
    )
    CaptureIndex(spark, f"{root}/index").build(captures, n_shards=5, lines_per_block=8)
    return root


def lookup_page_ids(
    spark, folder: Path, column: str, *lookup_values: str | None
) -> list:
    index = CaptureIndex(spark, f"{folder}/index")
    lookup_df = spark.createDataFrame(zip(lookup_values), f"{column} string")
    captures = (
        index.find_urls(lookup_df) if column == "url" else index.find_domains(lookup_df)
    )
    return [
        page_id
        for (page_id,) in values(
            read_records(captures, f"{folder}/archives"), "page_id"
        )
    ]


def expected_records() -> list[tuple]:
    return [
        (
            n,
            *(
                ("revisit", 300)
                if html == DUPLICATE_HTML and n != 300
                else ("response", None)
            ),
            (html or "").encode(),
        )
        for n, _, html in PAGES
    ]


def test_all_pages_round_trip_through_the_index(spark, folder):
    captures = CaptureIndex(spark, f"{folder}/index").find_urls(
        create_corpus_df(spark, "pages", PAGES)
    )
    assert_same_rows(
        values(read_records(captures, f"{folder}/archives").drop("uri")),
        expected_records(),
    )


def test_write_archives_is_idempotent(spark, tmp_path, either_join):
    pages = create_corpus_df(spark, "pages", PAGES)
    listings = []
    for _ in range(2):
        captures = write_archives(pages, str(tmp_path), CAPTURED_AT)
        listings.append(sorted(tmp_path.iterdir()))
    assert listings[0] == listings[1]
    assert_same_rows(
        values(read_records(captures, str(tmp_path)).drop("uri")), expected_records()
    )


def test_archives_parse_sequentially_as_standard_warc(folder):
    warc_records = []
    for path in (folder / "archives").iterdir():
        with gzip.open(path) as archive:
            while version := archive.readline():
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                warc_records.append(
                    (
                        headers,
                        archive.read(int(headers["Content-Length"])).partition(
                            b"\r\n\r\n"
                        )[2],
                    )
                )
                assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    payloads = {headers["WARC-Record-ID"]: payload for headers, payload in warc_records}
    assert (
        len(warc_records) == len(PAGES)
        and list(payloads.values()).count(DUPLICATE_HTML.encode()) == 1
    )
    for headers, _ in warc_records:
        stored_payload = payloads[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(stored_payload).hexdigest()}"
        )
        assert headers["WARC-Date"] == "2025-10-01T12:00:00Z"
        assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", headers["WARC-Record-ID"])


def test_url_lookup_returns_matching_captures_across_blocks_and_shards(spark, folder):
    missing_urls = ("http://site2.example.org/10", "http://aaa.aaa/", "http://zzz.zzz/")
    lookup_urls = (
        "https://HOT.example:443",
        "http://hot.example/",
        "http://site2.example.org/100",
        None,
        *missing_urls,
    )
    assert lookup_page_ids(spark, folder, "url", *lookup_urls) == [
        1,
        2,
        100,
        *range(300, 400),
    ]


def test_domain_lookup_includes_subdomains_but_not_prefix_matches(spark, folder):
    assert lookup_page_ids(
        spark, folder, "domain", "Example.org", "site1.example.org", None
    ) == [3, 4, *range(100, 300)]


def test_lookup_reads_at_most_two_blocks(spark, folder):
    read_ranges, key = [], b"org,example,site3)/199 "

    class SpyRangeReader(RangeReader):
        def read(self, name, *byte_range):
            read_ranges.append(byte_range)
            return super().read(name, *byte_range)

    shards = records(spark.read.parquet(f"{folder}/index/shards"))
    (matching_shard,) = (
        shard for shard in shards if shard["first_key"] <= key <= shard["last_key"]
    )
    with SpyRangeReader((folder / "index").as_uri()) as reader:
        assert (
            len(
                list(
                    Shard(
                        reader, matching_shard["blocks"], matching_shard["directory"]
                    ).lines_starting(key)
                )
            )
            == 1
        )
    assert read_ranges[0] == () and len(read_ranges[1:]) in (1, 2)
    lines = gzip.decompress(
        (folder / "index" / matching_shard["blocks"]).read_bytes()
    ).splitlines()
    assert len(lines) > 40 and lines == sorted(lines)


def test_url_key_reverses_host_labels(spark):
    expected = {
        "HTTPS://user@WWW.News.Example.org:443/A/b?x=1#top": "org,example,news)/A/b?x=1",
        "http://example.org": "org,example)/",
        "http://example.org:8080?q=a b": "org,example:8080)/?q=a%20b",
        "mailto:nobody": "mailto:nobody",
        None: "about:invalid",
    }
    urls = spark.createDataFrame(zip(expected), "url string")
    assert (
        dict(values(urls.select("url", url_key(target_uri(F.col("url")))))) == expected
    )


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="not one whole WARC record"):
        decode_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")


def test_empty_input_produces_empty_index(spark, tmp_path):
    index = CaptureIndex(spark, f"{tmp_path}/index")
    index.build(
        write_archives(
            create_corpus_df(spark, "pages"), f"{tmp_path}/archives", CAPTURED_AT
        )
    )
    assert lookup_page_ids(spark, tmp_path, "url", "http://example.org/") == []
