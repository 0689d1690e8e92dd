import hashlib
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from campaignlake.config import Config
from campaignlake.feeds import CRM, FEEDS, UnknownSourceError
from campaignlake.functions import dates, privacy, text
from campaignlake.functions.numbers import fingerprint
from campaignlake.schemas import TEXT, TIMESTAMP, build_schema, create_small_dataframe
from campaignlake.sources.database import build_jdbc_partition_options
from tests.comparison import collect_rows


def apply_column_function(spark, function, values, data_type=TEXT) -> list:
    df = create_small_dataframe(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return [
        row["result"]
        for row in collect_rows(df.select(function(F.col("value")).alias("result")))
    ]


def test_feed_lookup_returns_known_feed_and_rejects_unknown_name():
    assert Config().feed("crm_leads_opportunities") is CRM
    with pytest.raises(UnknownSourceError):
        Config().feed("billboards")


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_keys_and_event_times_are_required(feed):
    assert {*feed.key, feed.event_time} <= set(feed.required) <= set(feed.fields)


def test_utc_date_handles_midnight_boundary_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2025, 3, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    assert apply_column_function(spark, dates.utc_date, timestamps, TIMESTAMP) == [
        ts.date() for ts in timestamps
    ]


def test_parse_date_accepts_only_complete_valid_dates(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2025",
        "2025-3-1",
        "2025-03-01 or so",
        "2025-03-01\n",
        None,
    ]
    assert apply_column_function(spark, dates.parse_date, date_strings) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_parse_timestamp_defaults_to_utc_and_parse_instant_requires_offset(spark):
    timestamp_strings = [
        "2025-03-09 02:30:00",
        "2025-03-09T04:30:00+02:00",
        "2025-03-09 24:00:00",
        "2025-03-09",
        "now",
    ]
    expected = datetime(2025, 3, 9, 2, 30)
    assert apply_column_function(spark, dates.parse_timestamp, timestamp_strings) == [
        expected,
        expected,
        None,
        None,
        None,
    ]
    assert apply_column_function(spark, dates.parse_instant, timestamp_strings) == [
        None,
        expected,
        None,
        None,
        None,
    ]


def test_normalize_run_dates_accepts_single_or_multiple_dates():
    assert dates.normalize_run_dates("2025-03-02") == [date(2025, 3, 2)]
    assert dates.normalize_run_dates(
        ["2025-03-02", date(2025, 3, 1), date(2025, 3, 2)]
    ) == [date(2025, 3, 1), date(2025, 3, 2)]


@pytest.mark.parametrize("days", ["", [], [None], "yesterday"])
def test_normalize_run_dates_rejects_invalid_input(days):
    with pytest.raises(ValueError):
        dates.normalize_run_dates(days)


def test_ascii_case_conversion_preserves_non_ascii_characters(spark):
    assert apply_column_function(spark, text.ascii_upper, ["ſql é"]) == ["ſQL é"]
    assert apply_column_function(spark, text.ascii_lower, ["ÉA"]) == ["Éa"]


def test_page_path_strips_query_string_and_fragment(spark):
    assert apply_column_function(
        spark, text.page_path, ["/a/?x#y", "/a#y?x", "?", None]
    ) == ["/a/", "/a", "", None]


def test_pseudonymize_returns_salted_sha256(spark):
    expected = hashlib.sha256("pepperé".encode()).hexdigest()
    assert apply_column_function(
        spark, lambda value: privacy.pseudonymize(value, "pepper"), ["é", None]
    ) == [expected, None]
    with pytest.raises(ValueError):
        privacy.pseudonymize("value", "")


def test_valid_emails_are_masked_and_invalid_emails_become_null(spark):
    # These email addresses are synthetic test data.
    emails = [" Ann@Example.TEST", "😀x@b", "@b", "a@", "a@b@c"]
    masked = apply_column_function(
        spark,
        lambda value: privacy.masked_email(privacy.normalize_email(value)),
        emails,
    )
    assert masked == ["a***@example.test", "😀***@b", None, None, None]


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_small_dataframe(
        spark,
        [{"a": "x"}, {"b": "x"}, {"a": "x", "b": ""}, {}],
        build_schema(a=TEXT, b=TEXT),
    )
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 4


def test_jdbc_partition_count_is_capped_by_key_range():
    assert build_jdbc_partition_options("row_id", 5, 7, connections=8) == {
        "partitionColumn": "row_id",
        "lowerBound": "5",
        "upperBound": "8",
        "numPartitions": "3",
    }
