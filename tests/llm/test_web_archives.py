"""Web archive tests using synthetic captures and some deliberately corrupted files."""

import gzip
import io
import zlib

import pytest
from pyspark.sql import functions as F

from orderloom.llm.archive_records import CorruptArchiveError, read_arc, sha1_base32
from orderloom.llm.web_archives import convert_archives, read_archives, resolve_revisits

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that looks like the end of one record and the start of another.
FAKE_RECORD_HEADERS = b"\n\nhttp://trap.example/ 0.0.0.0 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_record(
    version, url, content, date="19961104142103", content_type="text/html"
):
    v2_fields = "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " * (version == 2)
    return (
        f"{url} 192.0.2.7 {date} {content_type} {v2_fields}{len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version):
    return make_arc_record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address\n".encode(),
        content_type="text/plain",
    )


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_parses_v1_and_v2_headers(version):
    content = make_version_block(version) + make_arc_record(
        version,
        "http://a.example/x y/é",
        HTTP_HEADER + FAKE_RECORD_HEADERS,
        "199611041421",
        "text/html; a=b",
    )
    version_block, page = read_arc(io.BytesIO(content))
    assert version_block.describes_file and page.offset == len(
        make_version_block(version)
    )
    assert (page.url, page.address, page.date) == (
        "http://a.example/x%20y/%C3%A9",
        "192.0.2.7",
        "1996-11-04T14:21:00Z",
    )
    assert (page.content_type, page.head, page.payload) == (
        "text/html; a=b",
        HTTP_HEADER,
        FAKE_RECORD_HEADERS,
    )


@pytest.mark.parametrize(
    "content",
    [
        make_arc_record(1, "http://no-version.example/", b""),
        make_version_block(2)
        + make_arc_record(1, "http://other-version.example/", b""),
        make_version_block(1)
        + make_arc_record(1, "http://cut.example/", b"12345")[:-3],
        make_version_block(1)
        + make_arc_record(1, "http://date.example/", b"", date="19961304142103"),
    ],
)
def test_read_arc_raises_on_corrupt_archive(content):
    with pytest.raises(CorruptArchiveError):
        list(read_arc(io.BytesIO(content)))


def test_sha1_digest_of_empty_payload():
    assert sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.fixture
def legacy(tmp_path):
    folder = tmp_path / "old crawl"
    (folder / "later").mkdir(parents=True)
    v1_records = [
        make_arc_record(
            1, "http://a.example/", HTTP_HEADER + FAKE_RECORD_HEADERS, "19990101000000"
        ),
        make_arc_record(1, "dns:a.example", FAKE_RECORD_HEADERS),
    ]
    v1_records += [make_arc_record(1, "http://empty.example/", HTTP_HEADER)] * 2 + [
        make_arc_record(1, "http://large.example/", HTTP_HEADER + b"x" * 3_000_000)
    ]
    v2_records = [
        make_version_block(2),
        make_arc_record(
            2, "http://b.example/", HTTP_HEADER + FAKE_RECORD_HEADERS, "19980101000000"
        ),
    ]
    (folder / "one.arc").write_bytes(b"".join([make_version_block(1), *v1_records]))
    (folder / "later" / "one.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (folder / "cut.arc").write_bytes(
        make_version_block(1)
        + make_arc_record(1, "http://c.example/", b"no head")
        + b"http://d.exa"
    )
    (folder / "notes.txt").write_text("no archive")
    return str(folder)


def test_round_trip_deduplicates_payloads(spark, legacy, tmp_path):
    report = (
        convert_archives(spark, legacy, str(tmp_path / "new"))
        .drop("warc_path")
        .collect()
    )
    assert sorted((*row[:4], bool(row.fault)) for row in report) == [
        ("cut.arc", 1, 0, 0, True),
        ("later/one.arc.gz", 1, 0, 0, False),
        ("one.arc", 2, 2, 1, False),
    ]
    records = resolve_revisits(
        read_archives(spark, str(tmp_path / "new")), "url", "payload"
    ).collect()
    assert (
        all(row.intact for row in records)
        and len({row.record_id for row in records}) == len(records) == 10
    )
    captures = [row for row in records if row.record_type != "warcinfo"]
    assert all(
        row.payload_digest == sha1_base32((row.original or row).payload)
        for row in captures
    )
    assert sorted(
        (
            row.url,
            row.record_type,
            (row.original or row).url,
            (row.original or row).payload,
        )
        for row in captures
    ) == [
        ("dns:a.example", "resource", "dns:a.example", FAKE_RECORD_HEADERS),
        ("http://a.example/", "revisit", "http://b.example/", FAKE_RECORD_HEADERS),
        ("http://b.example/", "response", "http://b.example/", FAKE_RECORD_HEADERS),
        ("http://c.example/", "response", "http://c.example/", b"no head"),
        ("http://empty.example/", "response", "http://empty.example/", b""),
        ("http://empty.example/", "revisit", "http://empty.example/", b""),
        (
            "http://large.example/",
            "response",
            "http://large.example/",
            b"x" * 3_000_000,
        ),
    ]


def test_conversion_respects_options_and_is_idempotent(spark, legacy, tmp_path):
    def convert():
        report = convert_archives(
            spark,
            legacy,
            str(tmp_path / "new"),
            precedence=F.col("url"),
            min_revisit_bytes=1,
        )
        return (
            dict(report.select("file", "revisits").collect()),
            (tmp_path / "new" / "one.arc.warc.gz").read_bytes(),
        )

    revisits, content = convert()
    assert revisits == {
        "cut.arc": 0,
        "later/one.arc.gz": 1,
        "one.arc": 0,
    } and convert() == (revisits, content)
    first_member = zlib.decompressobj(wbits=31).decompress(content)
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )


def test_directory_without_archives_returns_no_rows(spark, tmp_path):
    assert convert_archives(spark, str(tmp_path), str(tmp_path / "new")).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
