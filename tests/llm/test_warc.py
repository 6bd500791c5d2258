"""Test WARC archives for lossless round trips, sequential reader compatibility and indexed reads."""

import gzip
import hashlib
from collections import Counter
from http.client import parse_headers

import duckdb
import pytest
from pyspark.sql import functions as F

from basketcast.llm import jobs, jobs_sql
from basketcast.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.corpora import generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic test data, including a URL and a payload that attempt WARC header injection.
ROWS = [
    *[
        (page_id, f"https://example.org/{page_id}", "é" * 50)
        for page_id in (9, 4, 6, None, 4)
    ],
    *[(page_id, None, "x" * 99) for page_id in (10, 11)],
    *[(12, "", None), (13, "https://example.org/ä b\r\nWARC-Type: revisit", "")],
    (14, "https://example.org/long", generate_text(0, 40_000)),
    (
        15,
        "https://example.org/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    *[
        (page_id, "https://example.org/", generate_text(page_id % 20, 50))
        for page_id in range(100, 160)
    ],
]


def expected_page(page_id, html):
    payload = (html or "").encode()
    canonical_id = min(
        other_id
        for other_id, _, other_html in ROWS
        if other_html == html and other_id is not None
    )
    is_revisit = len(payload) >= 100 and page_id not in (None, canonical_id)
    record_type, refers_to = (
        ("revisit", canonical_id) if is_revisit else ("response", None)
    )
    return page_id, record_type, hashlib.sha256(payload).hexdigest(), refers_to, payload


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    write_archives(
        table(spark, ROWS, PAGES_SCHEMA), str(archive_dir), max_file_bytes=5000
    )
    return archive_dir


def test_round_trip(spark, archive):
    pages_df = read_pages(read_index(spark, str(archive)), str(archive))
    expected = [expected_page(page_id, html) for page_id, _, html in ROWS]
    assert Counter(map(tuple, pages_df.drop("url").collect())) == Counter(expected)
    urls = dict(pages_df.select("page_id", "url").collect())
    assert urls[12] == "urn:page:12"
    assert urls[13] == "https://example.org/%C3%A4%20b%0D%0AWARC-Type:%20revisit"


def test_sequential_reader_parses_well_formed_records(archive):
    records = []
    for path in (archive / "archives").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                records.append(headers := parse_headers(stream))
                stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    records_by_id = {headers["WARC-Record-ID"]: headers for headers in records}
    assert len(records_by_id) == len(records)
    assert sum(headers["WARC-Type"] != "warcinfo" for headers in records) == len(ROWS)
    for revisit in (
        headers for headers in records if headers["WARC-Type"] == "revisit"
    ):
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_revisit_resolves_when_its_response_is_filtered_out(spark, archive):
    filtered_index_df = read_index(spark, str(archive)).where(
        "url = 'https://example.org/9'"
    )
    assert [
        row.payload for row in read_records(filtered_index_df, str(archive)).collect()
    ] == [None]
    assert read_pages(filtered_index_df, str(archive)).drop("url").collect() == [
        expected_page(9, "é" * 50)
    ]


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 90), (90, 95), (95, 400)]
    range_groups = list(coalesce_ranges(iter(ranges), max_gap=5, max_read=55))
    assert range_groups == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path):
    write_archives(table(spark, ROWS[-3:], PAGES_SCHEMA).coalesce(1), str(tmp_path))
    index_df = read_index(spark, str(tmp_path))
    entry = index_df.where("page_id = 158").first()
    # Deliberately corrupt one record, for this test only.
    with (tmp_path / "archives" / entry.file).open("r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"\0\0\0\0")
    assert read_records(index_df.where("page_id != 158"), str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="decompressing"):
        read_records(index_df, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_pages(read_index(spark, str(tmp_path)), str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(table(spark, ROWS, PAGES_SCHEMA), str(tmp_path))


def test_archive_pages_job_matches_sql_reference(spark, small_shop):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_shop}/pages.parquet").create_view("pages")
        expected = connection.sql(jobs_sql.ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(jobs.archive_pages(spark, small_shop).collect()) == sorted(expected)


def test_skewed_revisits_are_distributed_across_partitions(spark, tmp_path):
    error_page = "Not found. " * 10
    pages_df = spark.range(100_001).selectExpr(
        "id AS page_id", "'' AS url", f"'{error_page}' AS html"
    )
    write_archives(pages_df, str(tmp_path))
    resolved_df = read_pages(
        read_index(spark, str(tmp_path)), str(tmp_path), slice_bytes=10**6
    )
    partition_stats = (
        resolved_df.groupBy(F.spark_partition_id(), "payload").count().collect()
    )
    assert {bytes(row.payload) for row in partition_stats} == {error_page.encode()}
    counts = [row["count"] for row in partition_stats]
    assert sum(counts) == 100_001 and max(counts) < 40_000
