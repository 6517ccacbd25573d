"""Round-trip tests for ARC-to-WARC conversion, using synthetic valid and corrupt archives."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from martkit.llm.arc import read_arc
from martkit.llm.archive_files import list_archives
from martkit.llm.conversion import convert_arcs
from martkit.llm.warc import read_warc
from martkit.operators.frames import literal_rows
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_by_key, collect_sorted_rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Contains bytes that resemble an ARC header line and a record terminator.
HEADER_LIKE_PAYLOAD = (
    b"\r\n\r\nhttp://fake.test/ 0.0.0.0 19990101000000 text/html 5\n\xff\0" * 3
)


def make_arc_record(
    version: int, url: str, content: bytes, date: str = "19961104142103"
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_archive(version: int, *captures: tuple) -> list[bytes]:
    version_block = make_arc_record(
        version, "filedesc://old.arc", f"{version} 0 test\nlegend\n".encode()
    )
    return [
        version_block,
        *[make_arc_record(version, *capture) for capture in captures],
    ]


@pytest.fixture
def crawl(spark, tmp_path):
    crawl_dir = tmp_path / "old crawl"
    crawl_dir.mkdir()
    v1_records = make_arc_archive(
        1,
        ("http://later.test/a b", HTTP_HEADERS + HEADER_LIKE_PAYLOAD, "200102030405"),
        ("http://small-1.test/", HTTP_HEADERS + b"x" * 99),
        ("http://limit-1.test/", HTTP_HEADERS + b"x" * 100),
        ("dns:later.test", b"later.test. 60 IN A 192.0.2.1"),
    )
    v2_records = make_arc_archive(
        2,
        ("http://earlier.test/", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
        ("http://small-2.test/", HTTP_HEADERS + b"x" * 99),
        ("http://limit-2.test/", HTTP_HEADERS + b"x" * 100),
        ("http://empty.test/", HTTP_HEADERS, "19961399000000"),
        ("http://long.test/", HTTP_HEADERS + b"long" * 3_000_000),
    )
    (crawl_dir / "1.arc").write_bytes(b"".join(v1_records))
    (crawl_dir / "2.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    return list_archives(spark, str(crawl_dir))


def test_round_trips_arc_v1_and_v2(crawl, tmp_path):
    warc_files = convert_arcs(crawl, tmp_path / "new")
    assert collect_sorted_rows(warc_files, "records", "revisits", "problems") == [
        (5, 1, 0),
        (6, 1, 0),
    ]
    records = read_warc(warc_files).collect()
    assert all(row.intact for row in records)
    assert len({row.record_id for row in records}) == len(records) == 13

    by_url = {row.url: row for row in records}
    original = by_url["http://earlier.test/"]
    revisit = by_url["http://later.test/a%20b"]
    assert (original.payload, original.date) == (
        HEADER_LIKE_PAYLOAD,
        "1996-11-04T14:21:03Z",
    )
    assert (revisit.record_type, revisit.refers_to) == ("revisit", original.record_id)
    assert (revisit.payload, revisit.date) == (b"", "2001-02-03T04:05:00Z")
    assert (
        revisit.payload_digest
        == "sha256:" + hashlib.sha256(HEADER_LIKE_PAYLOAD).hexdigest()
    )
    hosts = ("small-1", "small-2", "limit-1", "limit-2")
    record_types = [by_url[f"http://{host}.test/"].record_type for host in hosts]
    assert record_types == ["response", "response", "response", "revisit"]
    assert by_url["dns:later.test"].record_type == "resource"
    assert by_url["filedesc://old.arc"].record_type == "metadata"
    assert by_url["http://empty.test/"].date == "1970-01-01T00:00:00Z"
    assert by_url["http://long.test/"].payload == b"long" * 3_000_000

    warc_bytes = gzip.decompress(
        next((tmp_path / "new").glob("2-*.warc.gz")).read_bytes()
    )
    assert warc_bytes.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and warc_bytes.endswith(b"\r\n\r\n")
    assert b"\r\nARC-Checksum: fac069150613fe55599cc7fa88aa089d\r\n" in warc_bytes


def test_precedence_selects_canonical_response(crawl, tmp_path):
    precedence = F.when(F.col("url").contains("later"), 1)
    by_url = collect_by_key(
        read_warc(convert_arcs(crawl, tmp_path / "new", precedence), False), "url"
    )
    assert (
        by_url["http://earlier.test/"].refers_to
        == by_url["http://later.test/a%20b"].record_id
    )


def test_conversion_is_idempotent_and_ignores_duplicate_null_and_empty_inputs(
    spark, crawl, tmp_path
):
    expected = collect_sorted_rows(convert_arcs(crawl, tmp_path / "new"))
    (tmp_path / "empty.arc").touch()
    extra_paths = literal_rows(
        spark, [(None,), ((tmp_path / "empty.arc").as_uri(),)], "path string"
    )
    input_paths = with_conflicting_columns(crawl.union(crawl).union(extra_paths))
    assert collect_sorted_rows(convert_arcs(input_paths, tmp_path / "new")) == expected
    assert len(list((tmp_path / "new").iterdir())) == 2
    assert (
        collect_sorted_rows(read_warc(convert_arcs(crawl.limit(0), tmp_path / "new")))
        == []
    )


def test_reader_reports_corruption_and_continues():
    version_block, first, second = make_arc_archive(
        2, ("http://one.test/", b"one"), ("http://two.test/", b"two" * 9)
    )
    records = list(
        read_arc(
            io.BytesIO(version_block + b"junk\nmore junk\n" + first + second[:-10])
        )
    )
    assert [r.problem for r in records] == [
        None,
        "unreadable header",
        None,
        "truncated",
    ]
    assert [r.content for r in records[2:]] == [b"one", b"two" * 6]
    truncated_gzip = gzip.GzipFile(
        fileobj=io.BytesIO(gzip.compress(version_block) + gzip.compress(first)[:-20])
    )
    assert [r.problem for r in read_arc(truncated_gzip)] == [
        None,
        "damaged compression",
    ]


def test_modified_payload_fails_integrity_check(spark, crawl, tmp_path):
    convert_arcs(crawl, tmp_path / "new")
    warc_bytes = gzip.decompress(next((tmp_path / "new").glob("1-*")).read_bytes())
    (tmp_path / "changed.warc").write_bytes(warc_bytes.replace(b"60 IN A", b"61 IN A"))
    records = read_warc(list_archives(spark, str(tmp_path), "*.warc"))
    assert collect_sorted_rows(records.where("NOT intact"), "url") == [
        ("dns:later.test",)
    ]
