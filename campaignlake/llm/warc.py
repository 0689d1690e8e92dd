"""WARC source and sink. Executors stream the archive files one record at a time."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.llm.corpus import deduplicate_by_id
from campaignlake.llm.tasks import map_rows
from campaignlake.llm.warc_records import (
    format_record,
    gzip_member,
    recover_records,
    format_sha1_digest,
)
from campaignlake.operators.joins import lookup_join
from campaignlake.storage.files import (
    qualify_path,
    list_files,
    resolve_hadoop_path,
    resolve_arrow_path,
)
from campaignlake.storage.scratch import broadcast_if_small, materialize

# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"

_ENTRY_SCHEMA = "path string, offset long, length long, problem string, fields map<string,string>, payload binary"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write pages (page_id, url, html) to a new or empty ``output_dir`` and return (path, records, bytes) per archive.

    Each record is a gzip member whose payload is the UTF-8 html, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest page_id is written as a response, and the rest as
    revisit records that refer to it. A null url becomes a URN of the page id, and spaces and control
    characters in a url are percent-encoded. Each archive is written to a temporary file and renamed when
    complete, and a retried task overwrites its own output. Null and duplicate ids are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input writes no archives.
    """
    output_dir = _prepare_output_folder(pages.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    crawl_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{output_dir} {warc_date}")

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        members = (
            gzip_member(
                _format_page_record(crawl_id, warc_date, *row), compression_level
            )
            for row in rows
        )
        fs, base_path = resolve_arrow_path(output_dir)
        task_context = TaskContext.get()
        file_counter = count()
        for first_member in members:
            file_name = f"part-{task_context.partitionId():05d}-{next(file_counter):03d}.warc.gz"
            record_count = 0
            temp_path = (
                f"{base_path}/_attempt-{task_context.taskAttemptId()}-{file_name}"
            )
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as archive:
                for member in chain([first_member], members):
                    archive.write(member)
                    record_count += 1
                    if (size := archive.tell()) >= archive_bytes:
                        break
            fs.move(temp_path, f"{base_path}/{file_name}")
            yield f"{output_dir}/{file_name}", record_count, size

    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    records = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    # Sort so that every task attempt rolls over to a new archive at the same records.
    records = records.sortWithinPartitions("page_id")
    return materialize(
        map_rows(records, write_partition, "path string, records long, bytes long")
    )


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the plain or gzipped archives in ``input_dir`` as (path, offset, length, problem, fields, payload).

    Each row is either a valid record (problem is null) or a quarantined byte range. Each file is
    streamed by a single task; see ``warc_records.recover_records`` for the validation rules.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            fs, fs_path = resolve_arrow_path(path)
            with io.BufferedReader(fs.open_input_file(fs_path), 1 << 20) as file:
                yield from (
                    (path, *entry) for entry in recover_records(file, max_record_bytes)
                )

    return map_rows(
        list_files(spark, input_dir).select("path"), read_partition, _ENTRY_SCHEMA
    )


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges skipped by ``read_archives`` as (path, offset, length, problem)."""
    return entries.filter("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )


def extract_pages(entries: DataFrame, content_expr: Column | None = None) -> DataFrame:
    """Return (page_id, url, record_type, refers_to, content) for the response and revisit records in ``entries``.

    ``content_expr`` derives content from the payload column and defaults to the full payload. A revisit takes
    its content and refers_to (a page id) from the referenced response; both are null if that response is missing.
    """
    fields = F.col("fields")
    record_type = F.col("record_type")
    records = entries.select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        F.expr(
            "fields[IF(fields['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response_id"
        ),
        (F.col("payload") if content_expr is None else content_expr).alias("content"),
    )
    records = materialize(records.filter(record_type.isin("response", "revisit")))
    responses = records.filter(record_type == "response")
    revisits = records.filter(record_type == "revisit").drop("content")
    originals = responses.select(
        "response_id", F.col("page_id").alias("refers_to"), "content"
    )
    pages = lookup_join(revisits, originals, ["response_id"]).unionByName(
        responses, allowMissingColumns=True
    )
    return pages.select("page_id", "url", "record_type", "refers_to", "content")


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 of binary content in upper-case base32. Every ten hex digits map to eight base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    base32_groups = F.transform(
        hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")
    )
    return F.translate(
        F.array_join(base32_groups, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page_id, original_id) for pages with a duplicate payload. Uses SHA-256 because SHA-1 can collide."""
    digests = pages.filter(F.length("payload") >= min_bytes)
    digests = materialize(
        digests.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("size")
    )
    duplicates = lookup_join(digests, originals.filter("size > 1"), ["digest"], "inner")
    return materialize(
        duplicates.filter("page_id != original_id").select("page_id", "original_id")
    )


def _format_page_record(
    crawl_id: uuid.UUID,
    warc_date: str,
    page_id: int,
    url: str,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    def format_record_id(target_page_id: int) -> str:
        return f"<{uuid.uuid5(crawl_id, str(target_page_id)).urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or f"urn:page:{page_id}"
        ),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original_id is None:
        return format_record(fields, http_headers.encode() + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": format_record_id(original_id),
    }
    return format_record(fields | revisit_fields, http_headers.encode())


def _prepare_output_folder(spark: SparkSession, output_dir: str) -> str:
    """Create the directory and return its fully qualified path. Raise ``FileExistsError`` if it is not empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, output_dir)
    fs.mkdirs(hadoop_path)
    if len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{output_dir} is not empty")
    return qualify_path(spark, output_dir)
