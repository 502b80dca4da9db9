"""Test that WARC archives round-trip on full and partial reads. All pages are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from sensorlake.llm.warc import read_index, read_pages, read_records, write_archive
from sensorlake.llm.warc_records import coalesce_ranges
from tests.llm.corpus import collect_by_id, make_df, make_text, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (5, "http://a.example/5", "é" * 50),
    (3, "http://a.example/3", "é" * 50),
    (-9, None, "x" * 99),
    (7, "http://a.example/ü 7\r\nWARC-Type: revisit", "x" * 99),
    (8, "", None),
    (9, "http://a.example/9", ""),
    (10, "http://a.example/10", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (11, "http://a.example/11", make_text(400_000, 1)),
    *((n, f"http://b.example/{n}", "é" * 50) for n in range(20, 60)),
]
REFERS_TO = {page_id: 3 for page_id in (5, *range(20, 60))}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    pages_df = with_clashing_columns(
        make_df(spark, [*PAGES, PAGES[0], (None, "x", "y")], SCHEMA)
    )
    write_archive(pages_df, str(archive_dir), file_bytes=2000)
    return archive_dir


def assert_round_trip(pages_df):
    actual = {
        page_id: (row.url, bytes(row.payload), row.refers_to)
        for page_id, row in collect_by_id(pages_df, "page_id").items()
    }
    assert actual == {
        n: (url, (html or "").encode(), REFERS_TO.get(n)) for n, url, html in PAGES
    }


def test_round_trip_ignores_orphan_files_from_failed_tasks(spark, archive):
    (archive / "lost.warc.gz").write_bytes(b"half a record")
    assert_round_trip(read_pages(read_index(spark, str(archive)), str(archive)))


def test_round_trip_with_shuffle_joins_and_uncoalesced_reads(
    spark, tmp_path, no_broadcasts
):
    index_df = write_archive(make_df(spark, PAGES, SCHEMA), tmp_path.as_uri())
    assert_round_trip(read_pages(index_df, tmp_path.as_uri(), gap=0, read_bytes=1))


def test_each_index_row_points_to_one_valid_warc_record(spark, archive):
    html_by_id = {page_id: text or "" for page_id, _, text in PAGES}
    for entry in read_index(spark, str(archive)).collect():
        record = gzip.decompress(
            (archive / entry.file).read_bytes()[entry.offset :][: entry.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and int(fields["Content-Length"]) == len(block) - 4
        )
        assert (
            fields["WARC-Type"]
            == entry.record_type
            == ("revisit" if entry.page_id in REFERS_TO else "response")
        )
        assert (
            entry.digest
            == hashlib.sha256(html_by_id[entry.page_id].encode()).hexdigest()
        )


def test_revisit_payload_is_empty_until_resolved(spark, archive):
    selected_df = read_index(spark, str(archive)).filter("url = 'http://a.example/5'")
    assert [
        row.payload for row in read_records(selected_df, str(archive)).collect()
    ] == [b""]
    pages = read_pages(selected_df, str(archive)).collect()
    assert [(row.record_type, row.payload.decode()) for row in pages] == [
        ("revisit", "é" * 50)
    ]


def test_digest_mismatch_raises_error(spark, archive):
    corrupt_index_df = (
        read_index(spark, str(archive)).limit(1).withColumn("digest", lit("0"))
    )
    with pytest.raises(PythonException, match="another digest"):
        read_records(corrupt_index_df, str(archive)).collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (100, 110, 125, 200, 200, 200, 200, 200)
    ]
    reads = [
        [entry["offset"] for entry in read]
        for read in coalesce_ranges(entries, gap=5, most_bytes=40)
    ]
    assert reads == [[100, 110, 125], [200] * 4, [200]]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    index_df = write_archive(make_df(spark, [], SCHEMA), str(tmp_path))
    assert read_pages(index_df, str(tmp_path)).collect() == []
