import base64
import gzip
import hashlib
import zlib

import pytest
from hypothesis import given, strategies

from faultlens.llm import queries, warc
from faultlens.llm.queries_sql import ARCHIVED_PAGES_SQL
from faultlens.llm.warc_format import (
    MalformedRecordError,
    encode_chunked,
    extract_http_payload,
    serialize_record,
    iter_records,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
TINY_LAYOUT = warc.ArchiveLayout(
    chunk_bytes=97, segment_bytes=500, archive_bytes=50_000
)
CHUNKED_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: made-up\r\n\r\n"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(pages_df, output_dir, **options):
    warc.write_archives(pages_df, str(output_dir / "archives"), **options)
    return warc.read_archives(pages_df.sparkSession, str(output_dir / "archives"))


def make_segment(origin_id, segment_number, block, total_length=None):
    """Serialize a synthetic segment of a WARC resource record."""
    resource_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": segment_number,
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return serialize_record(
        (resource_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


@given(strategies.binary(), strategies.integers(1, 20))
def test_chunked_encoding_round_trip(payload, chunk_bytes):
    assert (
        extract_http_payload(CHUNKED_HTTP_HEADER + encode_chunked(payload, chunk_bytes))
        == payload
    )


def test_chunk_extensions_and_trailers_are_skipped():
    assert (
        extract_http_payload(
            CHUNKED_HTTP_HEADER + b"A;note=1\r\n0123456789\r\n0\r\nExpires: 0\r\n\r\n"
        )
        == b"0123456789"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"


# These bodies are deliberately malformed.
@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabc\r\n", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n", b"f" * 30 + b"\r\n"],
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_HTTP_HEADER + body)


def test_edge_case_pages_round_trip(spark, tmp_path):
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "url"}
    pages_df = documents(spark, EDGE_CASE_ROWS).withColumnsRenamed(column_mapping)
    records_df = round_trip(
        pages_df, tmp_path, layout=TINY_LAYOUT, min_revisit_bytes=10**9
    )
    assert_same_rows(
        collect_sorted_rows(records_df, "page_id", "payload", "url", "problem"),
        [
            (page_id, (html or "").encode(), url or "about:blank", None)
            for page_id, html, url in EDGE_CASE_ROWS
        ],
    )
    archives = [
        list(iter_records(path.read_bytes()))
        for path in (tmp_path / "archives").glob("*.warc.gz")
    ]
    assert any(archive[0][0]["warc-type"] == "continuation" for archive in archives)
    assert (
        max(len(block) for archive in archives for _, block in archive)
        == TINY_LAYOUT.segment_bytes
    )


def test_writes_one_gzip_member_per_record_and_prevents_record_injection(
    spark, tmp_path
):
    # Synthetic page content that tries to inject a WARC record.
    injected_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(1, f"é{injected_text}", injected_text), (2, "b", "b")]
    )
    records_df = round_trip(pages_df.coalesce(1), tmp_path)
    assert collect_sorted_rows(records_df, "page_id", "payload") == [
        (1, injected_text.encode()),
        (2, b"b"),
    ]
    (remaining,), members = [
        path.read_bytes() for path in (tmp_path / "archives").glob("*.warc.gz")
    ], []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 2
    assert gzip.decompress(
        warc._gzip_without_last_byte(bytes(1 << 24)) + b"\0"
    ) == bytes(1 << 24)


def test_duplicate_payloads_become_revisits_of_smallest_page_id(spark, tmp_path):
    rows = [
        (5, "same"),
        (3, "same"),
        (3, "same"),
        (None, "same"),
        (8, "ab"),
        (9, "ab"),
        (1, None),
        (2, ""),
    ]
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(page_id, "u", html) for page_id, html in rows]
    )
    index_df = warc.build_payload_index(
        round_trip(pages_df, tmp_path, min_revisit_bytes=3)
    )
    expected_revisits = {5: ("revisit", 3), None: ("revisit", 3)}
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    assert_same_rows(
        collect_sorted_rows(
            index_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        ),
        [
            (
                page_id,
                len(payload),
                digest(payload),
                *expected_revisits.get(page_id, ("response", None)),
            )
            for page_id, payload in payloads
        ],
    )


def test_corruption_is_isolated_to_affected_records(spark, tmp_path):
    # Synthetic records, most of them deliberately corrupted.
    wrong_digest_headers = {
        "WARC-Record-ID": "forged",
        "WARC-Payload-Digest": f"sha1:{digest(b'other')}",
    }
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "lonely",
        "WARC-Refers-To": "gap",
    }
    first_archive = [
        make_segment("good", 3, b"c", 3),
        make_segment("gap", 1, b"a"),
        make_segment("short", 1, b"a"),
    ]
    first_archive += [
        make_segment("open", 1, b"a"),
        make_segment("good", 2, b"b"),
        serialize_record(wrong_digest_headers, b"abc"),
    ]
    second_archive = [
        make_segment("good", 2, b"b"),
        make_segment("good", 1, b"a"),
        make_segment("gap", 3, b"c", 2),
    ]
    second_archive += [
        make_segment("short", 2, b"b", 3),
        make_segment("headless", 2, b"b", 1),
        serialize_record(revisit_headers, b""),
    ]
    (tmp_path / "1.warc").write_bytes(
        b"".join(first_archive) + serialize_record({}, b"cut off here")[:-9]
    )
    (tmp_path / "2.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_archive)) + b"\x1f\x8b junk"
    )
    index_df = warc.build_payload_index(warc.read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(index_df, "record_id", "problem", "payload_digest") == [
        (None, "bad compression", None),
        (None, "truncated record", None),
        ("forged", "wrong payload digest", None),
        ("gap", "missing segment", None),
        ("good", None, digest(b"abc")),
        ("headless", "missing segment", None),
        ("lonely", "missing original", None),
        ("open", "missing segment", None),
        ("short", "wrong total length", None),
    ]


def test_empty_table(spark, tmp_path):
    assert (
        collect_sorted_rows(
            warc.build_payload_index(
                round_trip(create_df(spark, PAGES_SCHEMA, []), tmp_path)
            )
        )
        == []
    )


def test_round_trip_matches_duckdb_for_all_pages(spark, data_dir, corpus_duck):
    result = queries.warc_round_trip(spark, data_dir).toArrow()
    expected = corpus_duck.sql(ARCHIVED_PAGES_SQL)
    assert_same_rows(
        collect_sorted_rows(result, *expected.columns), expected.fetchall()
    )
    pages = corpus_duck.sql("SELECT page_id, html FROM pages ORDER BY 1").fetchall()
    expected_digests = [
        (page_id, digest(html.encode()), None) for page_id, html in pages
    ]
    assert (
        collect_sorted_rows(result, "page_id", "payload_digest", "problem")
        == expected_digests
    )
