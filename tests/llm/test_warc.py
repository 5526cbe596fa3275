"""Tests for WARC round trips and capture assembly. The corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tallyhall.llm import queries, warc
from tallyhall.llm.tables import SCHEMAS
from tallyhall.llm.warc_format import format_record, parse_records
from tests.llm.corpus import read_sample_rows
from tests.support import make_df, collect_rows

NOON = datetime(2024, 5, 1, 12)

EDGE_CASE_PAGES = [
    (1_001, "http://example.org/a b\r\nInjected: 1", "same"),
    (1_002, None, "same"),
    (1_003, "http://example.org/é?q#top", None),
    (1_004, "", ""),
    (1_005, "no scheme", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n😀\0"),
    (1_006, "http://example.org/", "long " * 2_000_000),
    (-1, "http://example.org/", "same"),
]


def record(record_type, record_id, *concurrent_ids, refers_to=None):
    links = [("WARC-Concurrent-To", concurrent_id) for concurrent_id in concurrent_ids]
    headers = [
        ("WARC-Type", record_type),
        ("warc-record-id", record_id),
        ("WARC-Refers-To", refers_to),
        *links,
    ]
    return format_record(headers, str(record_id).encode())


def test_pages_round_trip_as_responses_and_revisits(
    spark, small_dir, tmp_path, as_if_large
):
    pages = [
        *EDGE_CASE_PAGES,
        *(tuple(row.values()) for row in read_sample_rows(small_dir, "pages")),
    ]
    make_df(spark, SCHEMAS["pages"], pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert [
        row[:5] for row in collect_rows(queries.archived_captures(spark, str(tmp_path)))
    ] == expected


def test_captures_preserve_payloads_and_include_request_and_metadata(spark, tmp_path):
    rows = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[1], (None, "x", "same")]
    output_dir = str(tmp_path / "a b%20")
    pages = make_df(spark, SCHEMAS["pages"], rows).withColumns(
        {"page": lit(0), "text": lit(0)}
    )
    assert sum(
        row.pages for row in warc.write_archives(pages, output_dir, NOON).collect()
    ) == len(rows)
    captures = warc.assemble_captures(warc.read_records(spark, output_dir)).collect()
    assert len(captures) == len(set(rows))
    assert {(len(c.requests), len(c.metadata), c.response.date) for c in captures} == {
        (1, 1, "2024-05-01T12:00:00Z")
    }
    captures_by_page = {
        dict(c.metadata[0].fields).get("page-id", "None"): c for c in captures
    }
    payloads = {
        page_id: bytes((c.original or c.response).payload)
        for page_id, c in captures_by_page.items()
    }
    assert payloads == {
        str(page_id): (html or "").encode() for page_id, _, html in rows
    }
    assert (
        captures_by_page["1001"].response.target_uri
        == "http://example.org/a%20b%0D%0AInjected:%201"
    )
    assert captures_by_page["1003"].requests[0].first_line == "GET /%C3%A9?q HTTP/1.1"
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, output_dir, NOON)


def test_resolves_record_links_in_both_directions_and_across_files(spark, tmp_path):
    responses = [record("response", "a"), record("response", "b", "b-request")]
    responses += [
        record("revisit", "c", refers_to="a"),
        record("revisit", "d", refers_to="lost"),
    ]
    other_records = [
        record("request", "a-request", "a"),
        record("request", "b-request"),
        responses[0],
    ]
    other_records += [
        record("metadata", "a2", "a", "a-request"),
        record("metadata", "a1", "a-request"),
    ]
    other_records += [record("request", "alone", "lost"), record("metadata", None, "a")]
    other_records += [record("warcinfo", "about")]
    (tmp_path / "answers.warc").write_bytes(b"".join(responses))
    (tmp_path / "others.warc.gz").write_bytes(
        b"".join(map(gzip.compress, other_records))
    )
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    id_columns = (
        f"{field}.record_id"
        for field in ("response", "original", "requests", "metadata")
    )
    assert sorted(captures.select("capture_id", *id_columns).collect()) == [
        ("a", "a", None, ["a-request"], ["a1", "a2"]),
        ("alone", None, None, ["alone"], []),
        ("b", "b", None, ["b-request"], []),
        ("c", "c", "a", [], []),
        ("d", "d", None, [], []),
    ]


def test_parses_folded_headers_and_bare_line_feeds():
    content = b"WARC/1.0\nNote: one\n\ttwo \nContent-Length: 2\n\nhi\n\n"
    fields = [("note", "one two"), ("content-length", "2")]
    assert list(parse_records(io.BytesIO(content * 2))) == [(fields, b"hi")] * 2


@pytest.mark.parametrize(
    "content",
    [b"junk\r\n", b"WARC/1.1\r\nA: b", b"WARC/1.1\r\n\r\n", record("x", "abc")[:-5]],
)
def test_malformed_record_raises_value_error(content):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content)))


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record("response", "a"))[:-12])
    with pytest.raises(Exception, match="cut.warc.gz can't be read"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_captures(spark, tmp_path):
    make_df(spark, SCHEMAS["pages"], []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_captures(spark, str(tmp_path)).isEmpty()
