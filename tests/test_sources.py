"""Tests for reading landing zone files. The malformed lines are synthetic test data."""

import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from campaignlake.feeds import ADS, EMAIL, WEB
from campaignlake.schemas import create_small_dataframe
from campaignlake.sources.control import active_sources
from campaignlake.sources.inputs import CONTROL_SCHEMA, LINES_SCHEMA
from campaignlake.sources.landing import land_lines, with_line_numbers, scan_days
from campaignlake.sources.records import parse_lines
from campaignlake.storage.scratch import materialize
from tests.builders import day, write_landing_file
from tests.comparison import collect_rows, collect_sorted_values

JSON_LINES = {
    '{"clicks": 3, "spend_usd": 2, "report_date": "2025-03-01"}': None,
    '  {"unknown": {"clicks": "many"}, "corrupt": 1, "clicks": null} ': None,
    "{}": None,
    '{"clicks": "many"}': "type",
    '{"clicks": 2147483648}': "type",
    '{"clicks": 1.5}': "type",
    '{"spend_usd": 1e999}': "type",
    '{"spend_usd": "NaN"}': "type",
    '{"report_date": "2025-02-30"}': "type",
    '{"report_date": 20250301}': "type",
    '{"report_date": ""}': "type",
    '{"clicks": "many", "channel": "goo': "layout",
    '{"clicks": 3} and more': "layout",
    '{"clicks": 3}{"clicks": 4}': "layout",
    '{"clicks": 3}, {"clicks": 4}': "layout",
    '{"clicks": 3}]}': "layout",
    '{"clicks": 3}],"x":[': "layout",
    '{"clicks": 3}],"x":[{}': "layout",
    '{"clicks": 3},{}],"x":[{}': "layout",
    '{"clicks": 3}],"closed":true} junk': "layout",
    '{"channel": {"n": 1}}': "type",
    '{"channel": [1]}': "type",
    '{"channel": "{\\"n\\": 1}", "currency": "[x"}': None,
    '[{"clicks": 3}]': "layout",
    "{'clicks': 3}": "layout",
    "null": "layout",
    "17": "layout",
    "timed out": "layout",
}
CSV_LINES = {
    "a,b,c,d,2025-03-01 10:00:00,f": None,
    '"a","b, c","say ""d""",,"2025-03-01 10:00:00",': None,
    ",,,,,": None,
    "a,b,c,d,soon,f": "type",
    "a,b,c,d,2025-03-01 25:00:00,f": "type",
    "a,b,c,d,2025-03-01 10:00:00": "layout",
    "a,b,c,d,2025-03-01 10:00:00,f,": "layout",
    'a,b,c,d,2025-03-01 10:00:00,"cut': "layout",
}


def parse_feed_lines(spark, feed, lines) -> list[dict]:
    return collect_rows(
        parse_lines(
            create_small_dataframe(
                spark, [{"line": line} for line in lines], LINES_SCHEMA
            ),
            feed,
        )
    )


def read_numbered_lines(spark, landing_dir, days) -> list[tuple]:
    return collect_sorted_values(
        with_line_numbers(materialize(scan_days(spark, landing_dir, days))),
        "dt",
        "file_name",
        "line_no",
        "line",
    )


@pytest.mark.parametrize(
    ("feed", "cases"), [(ADS, JSON_LINES), (EMAIL, CSV_LINES)], ids=["json", "csv"]
)
def test_parse_lines_assigns_expected_rejection_reasons(spark, feed, cases):
    assert {
        line: row["reason"]
        for line, row in zip(cases, parse_feed_lines(spark, feed, cases), strict=True)
    } == cases


def test_csv_fields_are_unquoted_but_not_trimmed(spark):
    (row,) = parse_feed_lines(spark, EMAIL, [' a ,"b, ""c""","",#d\\,,'])
    assert [row[name] for name in EMAIL.fields] == [
        " a ",
        'b, "c"',
        None,
        "#d\\",
        None,
        None,
    ]


def test_long_fields_are_not_truncated(spark):
    text = 'x,"' * 40_000
    (row,) = parse_feed_lines(
        spark, EMAIL, ['a,b,c,"' + text.replace('"', '""') + '",,']
    )
    assert row["event_type"] == text


def test_feed_format_is_configurable_and_unsupported_formats_are_rejected(spark):
    valid, invalid = parse_feed_lines(
        spark,
        replace(ADS, file_format="csv"),
        ["c,x,2025-03-01,1,2,3.5,4,USD", "c,x,,1,n/a,,,"],
    )
    assert (
        valid["clicks"],
        valid["spend_usd"],
        valid["reason"],
        invalid["reason"],
    ) == (2, 3.5, None, "type")
    with pytest.raises(ValueError):
        parse_feed_lines(spark, replace(ADS, file_format="xml"), [])


def test_landed_lines_round_trip(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    line_counts = {"huge.json": 900, "a b+c=50%/d.json": 3, "_hidden": 2, "": 1}
    rows = [
        (day(1), name, n, f" {n} é" * (n % 3))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    lines_df = create_small_dataframe(
        spark,
        [dict(zip(LINES_SCHEMA.names[1:], row, strict=True)) for row in reversed(rows)],
        LINES_SCHEMA,
    )
    for _ in range(2):
        land_lines(lines_df, str(tmp_path))
    assert len(list(tmp_path.glob("*/file_name=huge.json/part-*"))) > 1
    assert read_numbered_lines(spark, str(tmp_path), [day(1)]) == sorted(rows)


def test_lines_are_numbered_across_splits_and_in_compressed_files(
    empty_lake, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [f"line {n}" for n in range(1, 701)]
    partition_dir = write_landing_file(
        empty_lake, WEB, day(1), "plain.json", lines
    ).parent
    write_landing_file(empty_lake, WEB, day(1), "empty.json", [])
    write_landing_file(empty_lake, WEB, day(1), "nested/deep.json", lines[:1])
    write_landing_file(empty_lake, WEB, day(2), "other_day.json", lines)
    Path(partition_dir, "packed.json.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    line_counts = {"nested/deep.json": 1, "packed.json.gz": 700, "plain.json": 700}
    expected = [
        (day(1), name, n, f"line {n}")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    assert (
        read_numbered_lines(empty_lake.spark, empty_lake.landing(WEB), [day(1), day(9)])
        == expected
    )


def test_source_is_active_if_any_control_row_is_active(spark):
    rows = [
        ("a", "json", 0),
        ("a", "csv", 1),
        ("a", "csv", 1),
        ("b", "json", None),
        ("c", None, 1),
        (None, "csv", 1),
    ]
    control_df = create_small_dataframe(
        spark,
        [dict(zip(CONTROL_SCHEMA.names, row, strict=True)) for row in rows],
        CONTROL_SCHEMA,
    )
    assert active_sources(control_df) == {"a": {"csv"}, "c": set()}
