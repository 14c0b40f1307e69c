"""Tests for WARC derivatives. All responses and pages are synthetic, and some are deliberately malformed."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from tallyhouse.llm import warc, web_pages
from tallyhouse.llm.derivatives import build_derivatives, convert_archives
from tallyhouse.llm.web_pages import decode_body, parse_html
from tests.helpers import frame, sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns

SAMPLE_HTML = (
    b'<!DOCTYPE html><html><head><meta name="author" content="A &amp; B"><title>Red\n mugs</title>'
    b'<style>p{margin:0}</style><script>var t="</p>";</script></head><body><!-- <p>hidden</p> -->'
    b"<h1>Caf&eacute;</h1><p>One <b>bo</b>ld <A HREF='/next?a=1&amp;b=2' title=\"x>y\">link</A><br>1 < 2<img src=m.png>"
)
EXPECTED_TEXT = "Café\nOne bold link\n1 < 2"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    payload=SAMPLE_HTML,
    headers="Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b",
    **overrides,
):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload
    fields = {
        "Type": "response",
        "Record_ID": "<urn:uuid:1>",
        "Date": "2024-05-06T07:08:09Z",
        "Target_URI": "https://example.com/é",
        "IP_Address": "192.0.2.1",
        "Block_Digest": sha1(block),
        "Payload_Digest": sha1(payload),
    }
    warc_header = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n"
        for name, value in (fields | overrides).items()
        if value
    )
    return (
        f"WARC/1.0\r\n{warc_header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_valid_record(record):
    """Assert that a WARC record is well formed and return its header fields and content block."""
    warc_header, _, remainder = bytes(record).partition(b"\r\n\r\n")
    version, *lines = warc_header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = remainder[:-4]
    assert (version, remainder[-4:]) == ("WARC/1.1", b"\r\n\r\n")
    assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
        str(len(block)),
        sha1(block),
    )
    return fields, block


def collect_derivatives(spark, *records):
    records_df = with_conflicting_columns(
        frame(spark, "n int, record binary", enumerate(records)), "problem", "refers_to"
    )
    return sorted(build_derivatives(records_df).collect())


def test_derivatives_reference_source_response_and_preserve_headers(spark):
    (row,) = collect_derivatives(spark, response())
    (metadata_fields, envelope), (conversion_fields, text) = parse_valid_record(
        row.metadata_record
    ), parse_valid_record(row.conversion_record)
    for fields, record_type in (
        (metadata_fields, "metadata"),
        (conversion_fields, "conversion"),
    ):
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            record_type,
            row[f"{record_type}_id"],
        )
        assert (fields["WARC-Refers-To"], fields["WARC-Refers-To-Payload-Digest"]) == (
            "<urn:uuid:1>",
            sha1(SAMPLE_HTML),
        )
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "https://example.com/é",
            "2024-05-06T07:08:09Z",
        )
    assert metadata_fields["WARC-Concurrent-To"] == row.conversion_id != row.metadata_id
    assert (text.decode(), row.digests_match, row.problem) == (
        EXPECTED_TEXT,
        True,
        None,
    )

    envelope = json.loads(envelope)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(
        warc.parse_record(response())[0].fields
    )
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "OK",
    }
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b"]}
    assert http["HTML-Metadata"] == {
        "Head": {
            "Title": "Red mugs",
            "Metas": [{"name": "author", "content": "A & B"}],
        },
        "Links": [
            {"path": "A@/href", "url": "/next?a=1&b=2"},
            {"path": "IMG@/src", "url": "m.png"},
        ],
    }


def test_edge_case_records_are_reported_not_dropped(spark):
    cases = [
        (None, "not a WARC record", False, False),
        (b"", "not a WARC record", False, False),
        (response()[:-50], "cut record", False, False),
        (response(Type="request"), "not a response", False, False),
        (response(b"\x89PNG", "Content-Type: image/png"), "not text", True, False),
        (
            response(b"junk", "Content-Type: text/html\r\nContent-Encoding: br"),
            "unknown content encoding",
            True,
            False,
        ),
        (response(b""), None, True, True),
        (response(Record_ID=None, Target_URI=None, Date=None), None, True, True),
    ]
    actual = collect_derivatives(spark, *[case[0] for case in cases])
    assert [
        (row.problem, bool(row.metadata_record), bool(row.conversion_record))
        for row in actual
    ] == [case[1:] for case in cases]
    assert collect_derivatives(spark) == []


def test_declared_digests_are_verified_and_preserved(spark):
    hex_digest = "sha256:" + hashlib.sha256(SAMPLE_HTML).hexdigest()
    wrong_digest = sha1(b"other")
    records = [
        response(Payload_Digest=hex_digest),
        response(Payload_Digest=wrong_digest),
    ]
    actual = collect_derivatives(
        spark, *records, response(Payload_Digest=None, Block_Digest=None)
    )
    digest_checks = [(row.payload_digest, row.digests_match) for row in actual]
    assert digest_checks == [
        (hex_digest, True),
        (wrong_digest, False),
        (sha1(SAMPLE_HTML), None),
    ]


def test_large_page_conversion_is_complete_and_deterministic(spark):
    text = prose(1, 600_000)
    first, second = collect_derivatives(
        spark, *[response(text.replace("\n", "<p>").encode())] * 2
    )
    assert parse_valid_record(first.conversion_record)[1].decode() == text
    assert first[1:] == second[1:]


@pytest.mark.parametrize(
    ("payload", "headers"),
    [
        (gzip.compress("café".encode()), {"content-encoding": "gzip"}),
        (zlib.compress("café".encode(), wbits=-15), {"content-encoding": "deflate"}),
        (
            b"2\r\nca\r\n3;x=y\r\nf\xc3\xa9\r\n0\r\n\r\n",
            {"transfer-encoding": "chunked"},
        ),
        ("café".encode(), {"transfer-encoding": "chunked"}),
        (b"caf\xe9", {"content-type": "text/plain; charset=ISO-8859-1"}),
        (
            b"\xef\xbb\xbfcaf\xc3\xa9",
            {"content-type": "text/plain; charset=no-such-thing"},
        ),
    ],
)
def test_decode_body_handles_encodings_and_charsets(payload, headers):
    assert decode_body(payload, headers) == "café"


def test_decompression_bomb_is_rejected(monkeypatch):
    monkeypatch.setattr(web_pages, "MAX_BODY_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        decode_body(gzip.compress(bytes(10**6)), {"content-encoding": "gzip"})


@pytest.mark.parametrize(
    "opening", ["<script>", "<!--", "<a ", '<a href="', "<title ", "<?"]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_html("shown" + opening * 100_000).text == "shown"


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    records = [
        response(),
        response(
            bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n", "Content-Type: image/png"
        ),
        response(b""),
    ]
    records_df = frame(
        spark, "record binary", [(record,) for record in [*records, None]]
    )
    warc.write_warc(records_df, str(tmp_path / "out"), compression=compression)
    actual = sorted_rows(
        warc.read_warc(spark, str(tmp_path / "out")), "record", "damage"
    )
    assert actual == [(record, None) for record in sorted(records)]


def test_truncated_file_returns_valid_records_and_reports_corruption(spark, tmp_path):
    members = b"".join(
        gzip.compress(response(Record_ID=f"<urn:uuid:{n}>")) for n in range(3)
    )
    (tmp_path / "cut.warc.gz").write_bytes(members[:-60])
    actual = sorted(
        build_derivatives(warc.read_warc(spark, str(tmp_path))).collect(),
        key=lambda row: row.record_no,
    )
    assert [(row.refers_to, bool(row.damage)) for row in actual] == [
        ("<urn:uuid:0>", False),
        ("<urn:uuid:1>", False),
        (None, True),
    ]


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    records = [response(), response(bytes(17 << 20)), response(b"")]
    warc.write_warc(
        frame(spark, "record binary", [(record,) for record in records]).coalesce(1),
        str(tmp_path / "out"),
    )
    (warc_path,) = (tmp_path / "out").glob("*.warc.gz")
    members, remainder = [], warc_path.read_bytes()
    while remainder:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remainder))
        remainder = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(records)
    assert sorted_rows(warc.read_warc(spark, str(warc_path)), "record") == [
        (record,) for record in sorted(records)
    ]


def test_convert_archives_writes_wat_and_wet_files_matching_index(spark, tmp_path):
    input_dir = tmp_path / "crawl"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    image = response(b"\x89PNG", "Content-Type: image/png", Record_ID="<urn:uuid:2>")
    (input_dir / "a.warc.gz").write_bytes(
        gzip.compress(response(Type="request") + response())
    )
    (input_dir / "b.warc").write_bytes(image + response()[:-50])

    index = sorted(convert_archives(spark, str(input_dir), str(output_dir)).collect())
    assert [row.damage or row.problem for row in index] == [
        "not a response",
        None,
        "not text",
        "cut record",
    ]
    for subdir, id_column, expected_count in (
        ("wat", "metadata_id", 2),
        ("wet", "conversion_id", 1),
    ):
        written_headers = [
            parse_valid_record(row.record)[0]
            for row in warc.read_warc(spark, str(output_dir / subdir)).collect()
        ]
        links = sorted(
            (fields["WARC-Record-ID"], fields["WARC-Refers-To"])
            for fields in written_headers
        )
        assert len(links) == expected_count and links == sorted(
            (row[id_column], row.refers_to) for row in index if row[id_column]
        )


def test_empty_input_directory_returns_empty_index(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    assert (
        convert_archives(
            spark, str(tmp_path / "crawl"), str(tmp_path / "out")
        ).collect()
        == []
    )
    assert warc.read_warc(spark, str(tmp_path / "out" / "wet")).collect() == []
