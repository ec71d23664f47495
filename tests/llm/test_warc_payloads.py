"""Tests for extracting the body from crawled HTTP messages. All messages are synthetic."""

import gzip

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dailybars.llm.warc import fetch_records, normalise_archives, read_index
from dailybars.llm.warc_records import format_record, extract_payload
from tests.builders import collect_sorted

HTTP = {"content-type": "Application/HTTP; msgtype=response"}
CHUNKED = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\nServer: test\r\n\r\n"
BODIES = {
    b"HTTP/1.0 200 OK\nServer: test\n\nbare\r\n\r\nline ends": b"bare\r\n\r\nline ends",
    b"HTTP/1.1 304 Not Modified\r\n": b"",
    b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n0\r\nTransfer-Encoding: chunked": b"1\r\na\r\n0\r\nTransfer-Encoding: chunked",
    CHUNKED
    + b"3;note=1\r\n<p>\r\nA\r\n0123456789\r\n0\r\nExpires: 0\r\n\r\n": b"<p>0123456789",
    CHUNKED + b"<p>joined by the crawler": b"<p>joined by the crawler",
    CHUNKED
    + b"1\nstarts like a chunk\nbut is none": b"1\nstarts like a chunk\nbut is none",
    CHUNKED + b"4\r\ncut \r\nff\r\nshort": b"cut short",
    CHUNKED + b"3\r\ncut\r\nf": b"cut",
}


def test_extracts_body_for_each_message_framing(spark, tmp_path):
    crawl_dir = tmp_path / "crawl"
    archive_dir = str(tmp_path / "archives")
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(
        gzip.compress(b"".join(format_record(HTTP, message) for message in BODIES))
    )
    normalise_archives(spark, str(crawl_dir), archive_dir)
    fetched = collect_sorted(
        fetch_records(read_index(spark, archive_dir), archive_dir), "offset", "payload"
    )
    assert [payload for _, payload in fetched] == list(BODIES.values())


@given(
    st.lists(st.binary(min_size=1) | st.sampled_from([b"\r\n", b"0\r\n\r\n", b"\r"]))
)
def test_chunked_encoding_round_trip(chunks):
    encoded = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    assert extract_payload(HTTP, CHUNKED + encoded) == b"".join(chunks)


@pytest.mark.parametrize("fields", [{}, {"content-type": "text/plain"}])
def test_non_http_block_is_returned_unchanged(fields):
    assert extract_payload(fields, CHUNKED) == CHUNKED
