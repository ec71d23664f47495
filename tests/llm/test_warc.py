"""Tests for writing, normalising and reading WARC archives. All pages and records are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from dailybars.llm.warc import fetch_records, normalise_archives, read_index
from dailybars.llm.warc_pages import describe_pages, write_pages
from dailybars.llm.warc_records import format_record
from tests.builders import collect_sorted
from tests.llm.corpus import documents, random_text

RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Folded: one\r\n two\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    format_record(
        {"WARC-Type": "resource"},
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x1f\x8b\xff",
    ),
    format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "http://a.example/"},
        bytes(3 << 20),
    ),
]


@pytest.fixture
def normalise(spark, tmp_path):
    def write_and_normalise(sources):
        for name, content in sources.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(content)
        return normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    return write_and_normalise


def test_each_record_is_one_gzip_member_at_its_indexed_offset(
    spark, tmp_path, normalise
):
    warc_bytes = b"".join(RECORDS)
    split_mid_record = gzip.compress(warc_bytes[:100]) + gzip.compress(warc_bytes[100:])
    report = normalise(
        {
            "a/x y%.warc.gz": gzip.compress(warc_bytes),
            "b/x y%.warc.gz": split_mid_record,
        }
    )
    assert collect_sorted(report, "n_records", "error") == [(3, None)] * 2

    index = read_index(spark, str(tmp_path / "out"))
    members = [
        gzip.decompress(
            (tmp_path / "out" / archive).read_bytes()[offset : offset + length]
        )
        for archive, offset, length in collect_sorted(
            index, "archive", "offset", "length"
        )
    ]
    assert members == RECORDS * 2
    fetched = fetch_records(
        index.filter("record_type = 'warcinfo'"), str(tmp_path / "out")
    )
    assert (
        collect_sorted(fetched.select(F.col("fields")["x-folded"], "payload"))
        == [("one two", b"")] * 2
    )


def test_corrupt_source_is_reported_and_writes_no_file(tmp_path, normalise):
    # Deliberately corrupted archives.
    valid = gzip.compress(RECORDS[1])
    corrupt = [
        valid[:-12],
        b"plain text",
        gzip.compress(b"not WARC\n"),
        gzip.compress(RECORDS[0] + RECORDS[1][:-9]),
    ]
    report = normalise(
        {f"{i}.warc.gz": content for i, content in enumerate([valid, *corrupt])}
    )
    assert [
        error is None for _, error in collect_sorted(report, "source", "error")
    ] == [True, False, False, False, False]
    assert len(list((tmp_path / "out").iterdir())) == 2


def test_payloads_of_at_least_100_bytes_are_deduplicated_across_files(spark, tmp_path):
    htmls = [
        "é" * 50,
        "x" * 99,
        *(random_text(seed, 100) for seed in range(6)),
        "x" * 99,
        "é" * 50,
    ]
    pages = (
        documents(spark, htmls)
        .toDF("page_id", "html")
        .withColumn("url", F.lit("http://a.example/"))
    )
    assert write_pages(pages, str(tmp_path / "crawl"), file_bytes=1000).count() > 4
    normalise_archives(spark, str(tmp_path / "crawl"), str(tmp_path / "out"))
    records = fetch_records(
        read_index(spark, str(tmp_path / "out")), str(tmp_path / "out")
    )
    assert sorted(row.payload.decode() for row in records.collect()) == sorted(
        [*htmls[:-1], ""]
    )
    revisits = describe_pages(records).filter("record_type = 'revisit'")
    assert collect_sorted(revisits, "page_id", "payload_bytes", "refers_to") == [
        (9, 100, 0)
    ]
