"""Tests for derived WARC records. All pages and responses, valid or malformed, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from email.parser import BytesHeaderParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estiva import filesystem, session
from estiva.llm import warc_format
from estiva.llm.html_text import parse_html
from estiva.llm.warc import build_derivatives
from estiva.llm.warc_files import read_archives, write_archives
from estiva.llm.warc_format import Message, decode_payload
from tests.llm.corpora import table
from tests.support.compare import collect_rows

SCHEMA = "origin bigint, record binary"
SAMPLE_HTML = """<!DOCTYPE html><html lang=pt><head><title>São &amp; Paulo</title><base href="/b/">
<meta name="robots" content='a>b'><style>p{}</style><script src=s.js>var t="</p>"</script></head>
<body><!-- <p>hidden --><h1>Olá</h1><p>one <B>two</B>
three &lt; 4 < 5<br><a href="/x?a=1&amp;b=2" title="a>b">a <i>link</i></a><img src='i.png'>
</body>"""
EXPECTED_TEXT = "Olá\none two three < 4 < 5\na link"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    record_number: int,
    body: bytes,
    content_type: str = "text/html",
    kind: str = "response",
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nVia: a\r\nVia: b\r\n\r\n".encode()
        + body
    )
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:example:{record_number}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: https://example.org/{record_number}\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"X-Note: folded\r\n line\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def parse_and_verify_record(record: bytes) -> tuple[dict, bytes]:
    """Return header fields and block using an independent parser, verifying framing and digest."""
    header, _, remaining = (
        bytes(record).removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
    )
    fields = dict(BytesHeaderParser().parsebytes(header))
    assert remaining[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == sha1(remaining[:-4])
    return fields, remaining[:-4]


def test_conversion_and_metadata_records_preserve_provenance(spark):
    source_df = table(spark, [(7, response(7, SAMPLE_HTML.encode()))], SCHEMA)
    rows = build_derivatives(source_df).orderBy("record_type").collect()
    (conversion, text), (metadata, metadata_json) = (
        parse_and_verify_record(row.record) for row in rows
    )
    assert text.decode() == EXPECTED_TEXT
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    for row, fields in zip(rows, (conversion, metadata)):
        assert (
            fields["WARC-Type"] == row.record_type
            and fields["WARC-Record-ID"] == row.record_id
        )
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:example:7>"
        assert fields["WARC-Target-URI"] == row.target_uri == "https://example.org/7"
        assert (
            fields["WARC-Source-Payload-Digest"]
            == row.source_digest
            == sha1(SAMPLE_HTML.encode())
        )
        assert (fields["WARC-Date"], row.source_intact) == (
            "2024-05-06T07:08:09Z",
            True,
        )
    envelope = json.loads(metadata_json)["Envelope"]
    assert envelope["WARC-Header-Metadata"]["X-Note"] == "folded line"
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {"Content-Type": "text/html", "Via": ["a", "b"]}
    assert http_metadata["Response-Message"]["Status"] == "200"
    meta_tags = [{"name": "robots", "content": "a>b"}]
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "São & Paulo",
            "Lang": "pt",
            "Base": "/b/",
            "Metas": meta_tags,
        },
        "Links": [
            {"path": "SCRIPT@/src", "url": "s.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2", "text": "a link"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


def test_malformed_and_edge_case_records(spark):
    records = [
        None,
        b"",
        response(2, b"<p>cut short")[:-9],
        response(3, b"", kind="request"),
        response(4, b"\x89PNG", "image/png"),
        response(5, b"", "text/html\r\nContent-Encoding: unheard-of"),
        response(6, b"<p>old").replace(b"<p>old", b"<p>new"),
        response(7, b""),
        response(8, b"<p>word " * 200_000),
    ]
    source_df = table(
        spark,
        [*enumerate(records), *[(None, response(9, b"<a>", "text/plain"))] * 2],
        SCHEMA,
    )
    results = build_derivatives(source_df).orderBy("origin", "record_type").collect()
    assert [(r.origin, r.record_type) for r in results if r.error] == [
        (0, None),
        (1, None),
        (2, None),
        (5, "metadata"),
    ]
    assert [r.origin for r in results if r.record_type == "metadata"] == [
        None,
        None,
        4,
        5,
        6,
        7,
        8,
    ]
    assert {r.origin for r in results if r.source_intact is False} == {6}
    texts = [
        parse_and_verify_record(r.record)[1]
        for r in results
        if r.record_type == "conversion"
    ]
    assert texts == [b"<a>", b"<a>", b"new", b"", b"\n".join([b"word"] * 200_000)]
    assert results[0] == results[1]


def test_empty_table(spark):
    assert collect_rows(build_derivatives(table(spark, [], SCHEMA))) == []


@pytest.mark.parametrize(
    "fields, body",
    [
        ({}, "é€".encode()),
        ({"Content-Type": "text/html; charset=ISO-8859-1"}, b"\xe9\x80"),
        ({"Content-Type": "text/html; charset=hex"}, "é€".encode()),
        ({"Content-Type": "text/html; charset=ascii"}, "é€".encode("utf-16")),
        ({"Content-Encoding": "gzip"}, gzip.compress("é€".encode(), mtime=0)),
        ({"Content-Encoding": "deflate"}, zlib.compress("é€".encode(), wbits=-15)),
        (
            {"Transfer-Encoding": "chunked"},
            b"1\r\n\xc3\r\n4;x\r\n\xa9\xe2\x82\xac\r\n0\r\n\r\n",
        ),
        ({"Transfer-Encoding": "chunked"}, "é€".encode()),
    ],
)
def test_payloads_are_decoded(fields, body):
    assert decode_payload(Message("", list(fields.items()), body)) == "é€"


def test_decompressed_payload_over_size_limit_raises(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_PAYLOAD_BYTES", 100)
    with pytest.raises(ValueError, match="inflates"):
        decode_payload(
            Message("", [("Content-Encoding", "gzip")], gzip.compress(bytes(101)))
        )


@pytest.mark.parametrize(
    "opening", ["<a ", '<a b="', "<!--", "<script>", "<", "&#", "<a href=x>"]
)
def test_unclosed_markup_takes_linear_time(opening):
    assert parse_html("kept<p>" + opening * 100_000 + "9" * 10_000).text.startswith(
        "kept"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;#x9", "a", "p", "title", "script", "href", "!--"])
    )
)
def test_parses_arbitrary_markup(tokens):
    assert "\n\n" not in parse_html("".join(tokens)).text


@pytest.mark.parametrize("opens_in_python", [True, False])
def test_archive_round_trip(spark, tmp_path, monkeypatch, opens_in_python):
    monkeypatch.setattr(filesystem, "opens_in_python", lambda *_: opens_in_python)
    warc_like_body = b"<pre>WARC/1.0\r\n\r\nContent-Length: 1\r\n\r\n"
    records = [
        response(n, body)
        for n, body in enumerate(
            [SAMPLE_HTML.encode(), warc_like_body, b"a", b"b", b"c"]
        )
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:3]))
    )
    (tmp_path / "in" / "plain.warc").write_bytes(records[3])
    (tmp_path / "in" / "torn.warc.gz").write_bytes(
        gzip.compress(records[4]) + b"\x1f\x8b\x08"
    )
    source_df = read_archives(spark, str(tmp_path / "in"))
    assert [record for _, record in collect_rows(source_df.orderBy("origin"))] == [
        *records,
        None,
    ]

    derived_df = build_derivatives(source_df)
    write_archives(derived_df, str(tmp_path / "out"))
    for record_type in ("conversion", "metadata"):
        written_df = read_archives(
            spark, str(tmp_path / "out" / f"record_type={record_type}")
        )
        expected = collect_rows(
            derived_df.where(derived_df.record_type == record_type).select("record")
        )
        assert (
            sorted(collect_rows(written_df.select("record"))) == sorted(expected)
            and len(expected) == 5
        )


def test_file_over_binary_file_max_length_is_streamed(spark, tmp_path):
    records = [response(n, b"<p>" + bytes([97 + n]) * 2**20) for n in range(9)]
    (tmp_path / "100% of a+b #1.warc").write_bytes(b"".join(records))
    with session.settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        rows = collect_rows(
            read_archives(spark, f"{tmp_path}/*.warc").orderBy("origin")
        )
    assert [record for _, record in rows] == records


def test_each_record_is_written_as_separate_gzip_member(spark, tmp_path):
    source_rows = [(n, response(n, b"<p>page %d" % n)) for n in range(5)]
    derived_df = build_derivatives(
        table(spark, [*source_rows, (5, None)], SCHEMA).coalesce(1)
    )
    write_archives(derived_df, str(tmp_path / "out"))
    members = []
    for file in (tmp_path / "out").glob("*/*"):
        assert file.name == "part-00000.warc.gz"
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            members.append((decompressor.decompress(remaining),))
            remaining = decompressor.unused_data
    assert sorted(members) == sorted(collect_rows(derived_df.select("record").dropna()))
    assert len(members) == 10 and (tmp_path / "out" / "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        write_archives(derived_df, str(tmp_path / "out"))
