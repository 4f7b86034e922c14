"""Tests for reading and writing WARC files. All pages and archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc

import pytest

from tabulark.llm.warc import read_warc, build_record_index, write_chunks, write_warc
from tabulark.llm.warc_records import read_chunks, write_records
from tests.support import assert_rows_equal, collect_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string, content int"


def sha1(text: str | None) -> str:
    return hashlib.sha1((text or "").encode()).hexdigest()


def test_deduplicated_payloads_round_trip(spark, tmp_path):
    large_payload = "é" * 500
    small_payload = "x" * 999
    header_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    cases = [
        (1, "http://a/\r\nWARC-Type: x", large_payload, "revisit", 7),
        (7, "http://b/é", large_payload, "response", None),
        (7, "http://b/é", large_payload, "response", None),
        (None, None, large_payload, "revisit", 7),
        (2, "", small_payload, "response", None),
        (3, "http://c", small_payload, "response", None),
        (4, "http://d", None, "response", None),
        (5, "http://e", header_like_payload, "response", None),
    ]
    path = str(tmp_path / "new folder%20")
    write_warc(
        make_df(spark, PAGE_SCHEMA, *((*case[:3], 0) for case in cases)).repartition(3),
        path,
    )
    assert_rows_equal(
        build_record_index(read_warc(spark, path)).drop("record_id", "target_uri"),
        [
            (page_id, len((html or "").encode()), sha1(html), *rest, True)
            for page_id, _, html, *rest in cases
        ],
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert (
        archive_bytes.count(large_payload.encode()) == 2
        and archive_bytes.count(b"WARC-Refers-To: <urn:uuid:") == 2
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGE_SCHEMA), path)


def test_reads_large_payload_in_chunks_with_running_digests(spark, tmp_path):
    html = "".join(map(str, range(700_000)))
    write_warc(
        make_df(spark, PAGE_SCHEMA, (1, "http://a", html, 0)), str(tmp_path / "warc")
    )
    chunks_df = read_warc(spark, str(tmp_path / "warc"), chunk_bytes=500_000)
    chunks = sorted(
        collect_rows(
            chunks_df.select(
                "chunk_no", "is_last", "bytes_so_far", "sha1_so_far", "data"
            )
        )
    )
    assert b"".join(chunk[4] for chunk in chunks) == html.encode()
    assert [chunk[:2] for chunk in chunks] == [
        (chunk_no, chunk_no == 8) for chunk_no in range(9)
    ]
    assert all(digest == sha1(html[:size]) for _, _, size, digest, _ in chunks)


def test_copies_selected_records_from_chunks(spark, tmp_path):
    template = b"WARC/1.0\r\nWARC-Record-ID: %d\r\nOwn: x\r\nContent-Length: 26\r\n\r\n%s\r\n\r\n"
    records = [
        template % (record_id, bytes(range(record_id, record_id + 26)))
        for record_id in range(2)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records * 2))
    selected_df = read_warc(spark, str(tmp_path / "a.warc"), chunk_bytes=5).filter(
        "record_id = '1'"
    )
    write_chunks(selected_df.repartition(4), str(tmp_path / "copy"))
    assert [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("copy/*.warc.gz")
    ] == records[1:]
    chunks = [chunk for _, chunk in read_chunks(io.BytesIO(records[0]), 5)]
    for corrupt_chunks in (
        chunks[1:],
        chunks[:-1],
        [*chunks[:-1], chunks[-1]._replace(data=b"?")],
    ):
        with pytest.raises(ValueError):
            write_records(io.BytesIO(), corrupt_chunks)


def test_streams_large_record_with_bounded_memory(tmp_path):
    size = 30_000_000
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n" % size + bytes(size) + b"\r\n\r\n"
    )
    tracemalloc.start()
    with open(tmp_path / "a.warc", "rb") as stream:
        assert (
            max(chunk.bytes_so_far for _, chunk in read_chunks(stream, 2**16)) == size
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**20


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    warcinfo = (
        b"WARC/1.0\r\nwarc-type:\r\n warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    orphan_revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:x>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(warcinfo + orphan_revisit)
    index_df = build_record_index(read_warc(spark, str(tmp_path))).select(
        "record_type", "payload_digest"
    )
    assert_rows_equal(index_df, [("warcinfo", sha1("hi")), ("revisit", None)])


@pytest.mark.parametrize(
    "damaged",
    [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"WARC/1.1\r\nWARC-Ty", b"<html>"],
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(damaged), 4))
