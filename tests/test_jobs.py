"""Tests for the jobs that orchestrate the layers, covering retries, failures and restarts."""

from dataclasses import replace
from datetime import timedelta

import pytest

from campaignlake.config import Config
from campaignlake.feeds import ADS, EMAIL, WEB, UnknownSourceError
from campaignlake.governance import audit
from campaignlake.operators.joins import stack
from campaignlake.plans import backfill, bronze, gold, ingest, review, rollback, silver
from campaignlake.schemas import create_small_dataframe
from campaignlake.sources.inputs import CONTROL_SCHEMA
from tests.builders import (
    EMAIL_HEADER,
    Interrupted,
    at,
    day,
    deliveries,
    hit,
    interrupt,
    write_landing_file,
)
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values

NO_DELAY_RETRY_POLICIES = {
    activity: replace(policy, pause=timedelta(0))
    for activity, policy in audit.RETRY_POLICIES.items()
}


def control(spark, **formats):
    rows = [
        {"source_name": name, "file_format": file_format, "is_active": 1}
        for name, file_format in formats.items()
    ]
    return create_small_dataframe(spark, rows, CONTROL_SCHEMA)


def load(lake, feed, day_number, *rows):
    run = audit.JobRun(lake, "test", [day(day_number)], feed.name)
    ingest.ingest_deliveries(
        run, feed, deliveries(lake.spark, feed, list(rows), day(day_number))
    )


def collect_activity_outcomes(lake) -> list[tuple]:
    outcomes_df = audit.summarize_activity_outcomes(lake.audit_log.read())
    return collect_sorted_values(
        outcomes_df, "activity", "attempts", "outcome", "row_count"
    )


def fail_after(monkeypatch, module, function_name, failing_calls):
    """Patch a function to run and then raise on the given 1-based call numbers. Return the list that records its results."""
    original = getattr(module, function_name)
    call_results = []

    def flaky_wrapper(*args, **kwargs):
        call_results.append(original(*args, **kwargs))
        return interrupt() if len(call_results) in failing_calls else call_results[-1]

    monkeypatch.setattr(module, function_name, flaky_wrapper)
    return call_results


def test_ingest_rejects_unknown_source(empty_lake):
    with pytest.raises(UnknownSourceError):
        ingest.ingest_source(empty_lake, "billboards", day(1))


def test_retried_steps_do_not_create_duplicates(lake, monkeypatch):
    write_landing_file(lake, WEB, day(1), "a.json", [hit("1"), hit("1"), hit(None)])
    fail_after(monkeypatch, bronze, "load_files", {1})
    fail_after(monkeypatch, silver, "merge_bronze", {1})
    ingest.ingest_source(lake, WEB.name, "2025-03-01", policies=NO_DELAY_RETRY_POLICIES)
    assert (lake.bronze(WEB).read().count(), lake.silver(WEB).read().count()) == (2, 1)
    assert collect_activity_outcomes(lake) == [
        ("bronze", 2, "succeeded", 2),
        ("silver", 2, "succeeded", 1),
    ]
    assert collect_sorted_values(
        lake.run_metrics.read(), "rows_in", "rows_quarantined"
    ) == [(3, 1)]
    assert collect_sorted_values(lake.alerts.read(), "kind") == [
        "freshness",
        "quarantine_ratio",
    ]


def test_bronze_failure_skips_silver_and_gold_and_raises_alert(lake, monkeypatch):
    monkeypatch.setattr(bronze, "load_files", interrupt)
    with pytest.raises(Interrupted):
        ingest.run_daily(
            lake,
            day(1),
            control(lake.spark, web_analytics_events="json"),
            policies=NO_DELAY_RETRY_POLICIES,
        )
    assert collect_activity_outcomes(lake) == [("bronze", 3, "failed", None)]
    assert collect_sorted_values(lake.alerts.read(), "kind", "run_date") == [
        ("run_failed", day(1))
    ]


def test_daily_run_loads_only_active_sources_and_is_idempotent(lake):
    write_landing_file(
        lake,
        WEB,
        day(2),
        "a.json",
        [hit("late", at(1), event_type="goal_completion"), hit("timely", at(2, 21))],
    )
    write_landing_file(
        lake,
        EMAIL,
        day(2),
        "a.csv",
        [EMAIL_HEADER, "1,news,v,send,2025-03-02 00:00:00,"],
    )
    control_df = control(lake.spark, web_analytics_events="csv", billboards="json")
    ingest.run_daily(lake, day(2), control_df)
    assert collect_sorted_values(
        gold.compute_control_totals(lake), "mart", "metric_date", "total"
    ) == [
        (gold.CHANNEL_PERFORMANCE.name, day(1), 1.0),
        (gold.CHANNEL_PERFORMANCE.name, day(2), 0.0),
    ]
    assert collect_sorted_values(lake.alerts.read(), "kind", "source_name") == [
        ("format_mismatch", WEB.name),
        ("unknown_source", "billboards"),
    ]
    assert collect_activity_outcomes(lake) == [
        (activity, 1, "succeeded", 2) for activity in ("bronze", "gold", "silver")
    ]
    tables = [lake.bronze(WEB), lake.silver(WEB), gold.CHANNEL_PERFORMANCE.table(lake)]
    snapshots = [collect_rows(table.read()) for table in tables]
    ingest.run_daily(lake, day(2), control_df)
    for table, expected_rows in zip(tables, snapshots, strict=True):
        assert_same_rows(collect_rows(table.read()), expected_rows)


def test_interrupted_backfill_resumes_from_partially_loaded_day(lake, monkeypatch):
    source_df = stack(
        deliveries(lake.spark, WEB, [hit("resent"), hit(str(n)), hit(None)], day(n))
        for n in (1, 2, 3)
    )
    load_results = fail_after(monkeypatch, bronze, "load", {2})
    with pytest.raises(Interrupted):
        backfill.backfill(lake, {WEB: source_df}, "first", days_per_step=1)
    backfill.backfill(lake, {WEB: source_df}, "second")
    assert [sorted(counts) for counts in load_results] == [
        [day(1)],
        [day(2)],
        [day(2), day(3)],
    ]
    progress_df = backfill.get_backfill_progress(lake)
    assert collect_sorted_values(
        progress_df,
        "dt",
        "rows_bronze",
        "rows_quarantined",
        "rows_silver",
        "finished_by",
    ) == [
        (day(1), 2, 1, 1, "first"),
        (day(2), 2, 1, 1, "second"),
        (day(3), 2, 1, 2, "second"),
    ]


def test_custom_feed_uses_configured_quality_rules_and_alert_threshold(lake):
    fields = {
        "order_id": "bigint",
        "total": "double",
        "shop": "string",
        "campaign_id": "string",
        "day": "date",
    }
    rules = [
        {
            "rule": "range_check",
            "column": "total",
            "min": 0,
            "max": 100,
            "action": "quarantine",
        },
        {"rule": "allowed_values", "column": "shop", "values": ["web"]},
        {
            "rule": "referential_integrity",
            "column": "campaign_id",
            "reference_table": "dim_campaign",
        },
        {"rule": "uniqueness", "columns": ["order_id"], "action": "alert"},
    ]
    feed_config = {
        "fields": fields,
        "key": ["order_id"],
        "event_time": "day",
        "campaign_column": "campaign_id",
    }
    alerting = {"quarantine_ratio_threshold_pct": 25}
    settings = {
        "feeds": {"orders": feed_config},
        "rules": {"orders": rules},
        "alerting": alerting,
    }
    lake = replace(lake, config=Config.of(settings))
    orders_feed = lake.config.feed("orders")
    header = ",".join(fields)
    first_day_lines = [
        "1,5,web,,2025-03-01",
        "1,6,web,search,2025-03-01",
        "2,7,fax,gone,2025-03-01",
        "3,101,web,,2025-03-01",
    ]
    write_landing_file(lake, orders_feed, day(1), "a.csv", [header, *first_day_lines])
    write_landing_file(
        lake,
        orders_feed,
        day(2),
        "a.csv",
        [header, "4,1,web,,", "five,1,web,,2025-03-02"],
    )
    for _ in range(2):
        ingest.run_daily(
            lake,
            [day(1), day(2)],
            control(lake.spark, orders="csv"),
            policies=NO_DELAY_RETRY_POLICIES,
        )

    assert collect_sorted_values(
        lake.silver(orders_feed).read(), "order_id", "total", "channel_type", "_flags"
    ) == [
        (1, 6.0, "paid_search", ""),
        (2, 7.0, "unknown", "allowed_values:shop,referential_integrity:campaign_id"),
    ]
    assert collect_sorted_values(
        lake.quarantine(orders_feed).read(),
        "order_id",
        "_quarantine_reason",
        "_missing_columns",
    ) == [
        (3, "range_check:total", ""),
        (4, "missing_required_field", "day"),
    ]
    assert collect_sorted_values(lake.bad_records(orders_feed).read(), "reason") == [
        "type"
    ]
    assert collect_sorted_values(lake.alerts.read(), "kind", "run_date") == [
        ("quarantine_ratio", day(2)),
        ("uniqueness", day(1)),
    ]


def test_withdraw_load_rolls_back_silver_and_gold(lake):
    load(lake, WEB, 1, hit("restored", at(1)), hit("bystander", at(7)))
    load(
        lake,
        WEB,
        2,
        hit("restored", at(2)),
        hit("removed", at(2)),
        hit("replaced", at(2)),
    )
    load(lake, WEB, 3, hit("replaced", at(3)))
    gold.refresh_stale_days(lake)
    silver_table = lake.silver(WEB)
    mart = gold.CHANNEL_PERFORMANCE.table(lake)
    rows_before = collect_rows(silver_table.read())

    for _ in range(2):
        report_df = rollback.withdraw_load(lake, [WEB], day(2))
        assert collect_sorted_values(
            report_df, "action", "old_event_date", "restored_dt", "new_event_date"
        ) == [
            ("removed", day(2), None, None),
            ("restored", day(2), day(1), day(1)),
        ]
        silver.merge_bronze(lake, WEB, day(2))
    assert collect_sorted_values(silver_table.read(), "event_id", "_ingest_date") == [
        ("bystander", day(1)),
        ("replaced", day(3)),
        ("restored", day(1)),
    ]
    assert collect_sorted_values(mart.read(), "metric_date") == [day(1), day(3), day(7)]
    assert (silver_table.version().version, mart.changed_partitions(0)) == (
        3,
        {day(1), day(2)},
    )
    assert_same_rows(collect_rows(silver_table.read(version=2)), rows_before)
    assert lake.withdrawn(WEB).read().count() == 3
    events_df = lake.audit_log.read().filter(
        f"job_name = '{rollback.JOB_NAME}' AND row_count > 0"
    )
    assert collect_sorted_values(events_df, "activity", "row_count") == [
        ("gold", 1),
        ("silver", 2),
    ]


def test_weekly_review_overwrites_only_target_weeks_and_audits_row_counts(lake):
    def make_ad_report(day_number: int, spend: float) -> dict:
        return {
            "campaign_id": "search",
            "channel": "a",
            "report_date": day(day_number),
            "spend_usd": spend,
        }

    load(
        lake,
        ADS,
        10,
        make_ad_report(2, 1.0),
        make_ad_report(3, 2.0),
        make_ad_report(9, 4.0),
    )
    review.publish_weekly_review(lake)
    load(lake, ADS, 11, make_ad_report(2, 10.0), make_ad_report(3, 20.0))
    published_df = review.publish_weekly_review(lake, day(5)).read()
    assert collect_sorted_values(published_df, "week_start", "spend_usd") == [
        (day(-4), 1.0),
        (day(3), 24.0),
    ]
    events_df = lake.audit_log.read().filter(
        "activity = 'gold' AND status = 'SUCCEEDED'"
    )
    assert collect_sorted_values(events_df, "run_date", "row_count") == [
        (day(-4), 1),
        (day(3), 1),
        (day(3), 1),
    ]
