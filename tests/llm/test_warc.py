import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from drivegauge.llm import queries, warc
from drivegauge.sources.scratch import materialize
from drivegauge.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, run_sql

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including one whose body mimics WARC record framing.
HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    *["é" * 500] * 3,
    *["x" * 999] * 2,
    generate_prose(random.Random(0), 3000),
    *(generate_prose(random.Random(seed)) for seed in range(40)),
]
URLS = [
    None,
    "",
    "http://example.com/a b\r\nWARC-Type: revisit",
    "http://example.com/é",
]
PAGES = [(i - 5, URLS[i % 4], html) for i, html in enumerate(HTML)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "crawl 1"
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, PAGES, SCHEMA), "payload", "offset"
    )
    warc.write_archives(pages_df.coalesce(1), str(path), file_bytes=20_000)
    return path


def test_payloads_and_urls_round_trip(spark, folder):
    records_df = materialize(
        warc.read_records(warc.read_index(spark, folder), range_bytes=5000)
    )
    resolved_df = warc.resolve_revisits(records_df).select("page_id", "url", "payload")
    assert sorted(resolved_df.collect()) == [
        (page_id, url, (html or "").encode()) for page_id, url, html in PAGES
    ]
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to", "payload"
    )
    assert sorted(revisits_df.collect()) == [(7, 9, None), (8, 9, None)]


def test_each_index_entry_points_to_a_standard_gzip_member(spark, folder):
    entries = warc.read_index(spark, folder).collect()
    assert len({entry.file for entry in entries}) > 1
    for entry in entries:
        archive_bytes = (folder / "archives" / Path(entry.file).name).read_bytes()
        record = gzip.decompress(
            archive_bytes[entry.offset : entry.offset + entry.length]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n")
        assert header.count(b"\r\nWARC-Type: ") == 1
        assert f"Content-Length: {len(block) - 4}".encode() in header.split(b"\r\n")
        html = HTML[entry.page_id + 5] or ""
        assert entry.payload_digest == hashlib.sha1(html.encode()).hexdigest()


def test_archive_scan_rebuilds_index(spark, folder):
    rebuilt_index_df = warc.index_archives(spark, str(folder / "archives"))
    assert_same_rows(
        rebuilt_index_df.drop("url"), warc.read_index(spark, folder).drop("url")
    )


def test_reads_coalesce_across_small_gaps_within_a_byte_range(spark):
    offsets = [0, 10, 25, 41, 95, 105]
    entries = [("a", offset, 10, None) for offset in offsets] + [("b", 10, 10, None)]
    index_df = create_local_dataframe(
        spark, entries[::-1], "file string, offset long, length long, url string"
    )
    reads_df = warc.plan_reads(index_df, max_gap_bytes=5, range_bytes=100)
    assert sorted(
        reads_df.select("file", "start", "end", F.col("records.offset")).collect()
    ) == [
        ("a", 0, 35, [0, 10, 25]),
        ("a", 41, 51, [41]),
        ("a", 95, 105, [95]),
        ("a", 105, 115, [105]),
        ("b", 10, 20, [10]),
    ]


def test_reads_only_selected_records_and_reports_file_of_corrupt_record(spark, folder):
    filtered_index_df = warc.read_index(spark, folder).filter("page_id IN (20, 22, 50)")
    assert sorted(
        row.page_id for row in warc.read_records(filtered_index_df).collect()
    ) == [20, 22, 50]
    with pytest.raises(PySparkException, match=r"Damaged record in .*\.warc\.gz"):
        warc.read_records(
            filtered_index_df.withColumn("offset", F.col("offset") + 1)
        ).collect()


def test_write_archives_handles_null_and_duplicate_ids(spark, tmp_path):
    pages_df = create_local_dataframe(
        spark, [(page_id, None, "y" * 1000) for page_id in (None, 1, 2, 2)], SCHEMA
    )
    index_df = warc.write_archives(pages_df, str(tmp_path / "crawl"))
    assert index_df.orderBy("page_id").select(
        "page_id", "record_type", "refers_to"
    ).collect() == [
        (None, "revisit", 2),
        (1, "revisit", 2),
        (2, "response", None),
        (2, "response", None),
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "crawl"))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd pages", "no pages"])
def test_archive_round_trip_matches_reference_sql(spark, tmp_path, pages):
    create_local_dataframe(spark, pages, SCHEMA).coalesce(2).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = run_sql(queries.ARCHIVE_ROUND_TRIP_SQL, tmp_path)
    assert_same_rows(queries.archive_round_trip(spark, str(tmp_path)), expected)
