"""WARC reader and writer tests. The archives are synthetic and deliberately corrupted."""

import gzip
import io
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campaignlake.llm import queries
from campaignlake.llm.warc import (
    extract_pages,
    get_quarantined_gaps,
    read_archives,
    write_archives,
)
from campaignlake.llm.warc_records import (
    ArchiveEntry,
    format_record,
    gzip_member,
    recover_records,
    format_sha1_digest,
)
from campaignlake.sql import get_query_sql
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import LONG_TEXT, index_by_id, generate_text

# Payloads containing bytes that look like the start of a record or a gzip member.
PAYLOADS = [
    f"{generate_text(number, 20)}\r\n\r\nWARC/1.1\r\n".encode() + b"\x1f\x8b\x08"
    for number in range(5)
]
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
UNCOMPRESSED_RECORDS = [format_record(FIELDS, payload) for payload in PAYLOADS]
GZIPPED_RECORDS = [gzip_member(record, 6) for record in UNCOMPRESSED_RECORDS]
CHUNKED_BODY = b"3\r\n<p>\r\nA;note=x\r\none\r\n0\r\nto\r\n0\r\n\r\n"
DECHUNKED_BODY = b"<p>one\r\n0\r\nto"


def read_entries(content: bytes, max_record_bytes: int = 1 << 20) -> list[ArchiveEntry]:
    return list(recover_records(io.BytesIO(content), max_record_bytes))


@pytest.fixture
def pages(spark):
    rows = [
        (7, "http://example.com/a b\r\nWARC-Type: injected", "<p>same</p>"),
        (3, "http://example.com/é", "<p>same</p>"),
        (3, "http://example.com/é", "<p>same</p>"),
        (1, None, None),
        (2, "http://example.com/empty", ""),
        (None, "http://example.com/no-id", "lost"),
        (5, "http://example.com/long", f"\r\n\r\n{LONG_TEXT}🙂"),
    ]
    table = pa.table(
        list(map(list, zip(*rows, strict=True))), names=["page_id", "url", "html"]
    )
    return spark.createDataFrame(table).withColumns(
        {"payload": F.lit("mine"), "original_id": F.lit("mine")}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(records=st.sampled_from([UNCOMPRESSED_RECORDS, GZIPPED_RECORDS]), data=st.data())
def test_recovers_intact_records_and_accounts_for_every_byte_after_corruption(
    records, data
):
    archive = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    start = data.draw(st.integers(0, len(archive)))
    end = data.draw(st.integers(start, min(len(archive), start + 500)))
    corrupted = archive[:start] + data.draw(st.binary(max_size=30)) + archive[end:]
    entries = read_entries(corrupted)
    intact_payloads = {
        PAYLOADS[i]
        for i in range(len(records))
        if offsets[i + 1] <= start or offsets[i] >= end
    }
    assert intact_payloads <= {entry.payload for entry in entries if not entry.problem}
    assert [*(entry.offset for entry in entries), len(corrupted)] == [
        0,
        *accumulate(entry.length for entry in entries),
    ]


@pytest.mark.parametrize(
    ("broken", "problem"),
    [
        (
            UNCOMPRESSED_RECORDS[1].replace(PAYLOADS[1][:5], b"XXXXX"),
            "wrong block digest",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 99"),
            "truncated record",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: ", b"Content-Length: -"),
            "unreadable length",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"WARC-Date", b"WARC-Mate"),
            "no warc-date field",
        ),
        (UNCOMPRESSED_RECORDS[1][:-30], "wrong length"),
        (GZIPPED_RECORDS[1][:-8] + bytes(8), "corrupt gzip member"),
        (gzip_member(bytes(2 << 20), 6), "oversized gzip member"),
        (bytes((1 << 14) - 3), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_is_reported_with_byte_range_and_error(broken, problem):
    before, gap, after = read_entries(
        GZIPPED_RECORDS[0] + broken + UNCOMPRESSED_RECORDS[2]
    )
    assert (before.payload, after.payload) == (PAYLOADS[0], PAYLOADS[2])
    assert gap == ArchiveEntry(len(GZIPPED_RECORDS[0]), len(broken), problem)


def test_reads_whole_file_gzip_and_legacy_headers():
    folded_header_record = format_record(
        FIELDS | {"note": "two\r\n lines"}, b"x"
    ).replace(b"WARC/1.1", b"WARC/1.0")
    entries = read_entries(
        gzip.compress(b"".join([*UNCOMPRESSED_RECORDS, folded_header_record]))
    )
    assert [entry.payload for entry in entries] == [*PAYLOADS, b"x"]
    assert entries[-1].fields["note"] == "two lines"


@pytest.mark.parametrize(
    ("body", "digested", "payload", "problem"),
    [
        (CHUNKED_BODY, DECHUNKED_BODY, DECHUNKED_BODY, None),
        (CHUNKED_BODY, CHUNKED_BODY, DECHUNKED_BODY, None),
        (DECHUNKED_BODY, DECHUNKED_BODY, DECHUNKED_BODY, None),
        (CHUNKED_BODY[:20], CHUNKED_BODY[:20], CHUNKED_BODY[:20], None),
        (CHUNKED_BODY, b"another page", None, "wrong payload digest"),
    ],
    ids=[
        "digest of the joined body",
        "digest of the sent body",
        "stored joined",
        "cut off",
        "wrong digest",
    ],
)
def test_decodes_chunked_transfer_encoding(body, digested, payload, problem):
    fields = FIELDS | {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": format_sha1_digest(digested),
    }
    (entry,) = read_entries(
        format_record(
            fields, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + body
        )
    )
    assert (entry.payload, entry.problem) == (payload, problem)


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, pages, tmp_path):
    archive_dir = tmp_path / "crawl 100%"
    manifest = write_archives(
        pages.coalesce(1), str(archive_dir), archive_bytes=600
    ).collect()
    assert (
        sum(archive.records for archive in manifest) == 5
        and len(manifest) == len(list(archive_dir.iterdir())) > 1
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_dir.iterdir()
    )
    assert index_by_id(
        extract_pages(read_archives(spark, str(archive_dir))),
        "url",
        "record_type",
        "refers_to",
        "content",
    ) == {
        1: ("urn:page:1", "response", None, b""),
        2: ("http://example.com/empty", "revisit", 1, b""),
        3: ("http://example.com/é", "response", None, b"<p>same</p>"),
        5: (
            "http://example.com/long",
            "response",
            None,
            f"\r\n\r\n{LONG_TEXT}🙂".encode(),
        ),
        7: (
            "http://example.com/a%20b%0D%0AWARC-Type:%20injected",
            "revisit",
            3,
            b"<p>same</p>",
        ),
    }
    with pytest.raises(FileExistsError):
        write_archives(pages, str(archive_dir))


def test_corrupt_archive_yields_subsequent_records_and_quarantine_log(
    spark, pages, tmp_path
):
    (archive,) = write_archives(
        pages.coalesce(1), str(tmp_path), min_revisit_bytes=1
    ).collect()
    target_entry = (
        read_archives(spark, str(tmp_path))
        .filter("fields['warc-page-id'] = '3'")
        .first()
    )
    with Path(archive.path.removeprefix("file:")).open("r+b") as file:
        file.seek(target_entry.offset + 40)
        file.write(b"rot")
    entries = read_archives(spark, str(tmp_path))
    assert get_quarantined_gaps(entries).collect() == [
        (archive.path, target_entry.offset, target_entry.length, "corrupt gzip member")
    ]
    recovered_pages = index_by_id(
        extract_pages(entries, F.length("payload")), "record_type", "content"
    )
    assert (set(recovered_pages), recovered_pages[2], recovered_pages[7]) == (
        {1, 2, 5, 7},
        ("response", 0),
        ("revisit", None),
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(get_query_sql(queries.archive_round_trip), corpus_dir)
    assert_same_rows(
        collect_rows(queries.archive_round_trip(spark, corpus_dir)), expected
    )


def test_empty_input_writes_no_archives_and_reads_no_rows(spark, pages, tmp_path):
    assert write_archives(pages.limit(0), str(tmp_path)).collect() == []
    assert extract_pages(read_archives(spark, str(tmp_path))).collect() == []
