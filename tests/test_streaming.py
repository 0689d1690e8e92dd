"""Tests for the streaming jobs with late-arriving data, small micro-batches and interrupted runs."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from campaignlake.feeds import CRM, EMAIL, WEB
from campaignlake.plans import bronze, silver
from campaignlake.storage.table import Table
from campaignlake.streaming import jobs
from campaignlake.streaming.inbox import arrivals, write_to_inbox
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
from tests.comparison import collect_sorted_values


def deliver_rows(lake, feed, day_number, *rows):
    write_to_inbox(
        lake, feed, deliveries(lake.spark, feed, list(rows), day(day_number))
    )


def mail(
    engagement_id: str, event_ts: datetime, event_type: str = "click", **overrides
) -> dict:
    base_fields = {
        "engagement_id": engagement_id,
        "event_ts": event_ts,
        "event_type": event_type,
    }
    return base_fields | {"email_campaign_id": "news", "visitor_id": "v"} | overrides


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_deduplication_keeps_first_arrival_regardless_of_batch_size(
    empty_lake, files_per_batch
):
    out_of_order_rows = [
        hit("a", page_url="second", arrival_no=2),
        hit("a", page_url="first", arrival_no=1),
    ]
    deliver_rows(
        empty_lake,
        WEB,
        1,
        *out_of_order_rows,
        hit("b", None),
        hit("fast clock", at(900)),
    )
    deliver_rows(
        empty_lake,
        WEB,
        2,
        hit("a", page_url="third"),
        hit("b", at(-900), page_url="complete"),
    )
    assert collect_sorted_values(
        jobs.deduplicate_web(empty_lake, files_per_batch), "event_id", "page_url"
    ) == [
        ("a", "first"),
        ("b", "complete"),
        ("fast clock", None),
    ]


def test_deduplicates_large_delivery_split_across_micro_batches(empty_lake, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    newest_first = [
        hit(str(arrival_no // 15), arrival_no=arrival_no)
        for arrival_no in reversed(range(45))
    ]
    write_to_inbox(empty_lake, WEB, deliveries(empty_lake.spark, WEB, newest_first))
    assert len(list(Path(empty_lake.folder("inbox", WEB.name)).glob("part-*"))) == 4
    assert collect_sorted_values(
        jobs.deduplicate_web(empty_lake, files_per_batch=1), "arrival_no"
    ) == [0, 15, 30]


def test_micro_batch_failure_causes_no_data_loss_or_duplicates(empty_lake, monkeypatch):
    def read_arrivals_with_failure(*args):
        failing_page_url = F.when(
            F.col("event_id") == "7", F.raise_error("executor lost")
        ).otherwise(F.col("page_url"))
        return arrivals(*args).withColumn("page_url", failing_page_url)

    deliver_rows(empty_lake, WEB, 1, *[hit(str(i % 10)) for i in range(20)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="executor lost"
    ):
        patch.setattr(jobs, "arrivals", read_arrivals_with_failure)
        jobs.deduplicate_web(empty_lake)
    assert collect_sorted_values(jobs.deduplicate_web(empty_lake), "event_id") == list(
        "0123456789"
    )


def test_restart_publishes_pending_rows_without_new_input(empty_lake, monkeypatch):
    deliver_rows(empty_lake, WEB, 1, hit("held"))
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Table, "publish", interrupt)
        jobs.deduplicate_web(empty_lake)
    assert collect_sorted_values(jobs.deduplicate_web(empty_lake), "event_id") == [
        "held"
    ]


def test_late_event_rewrites_only_affected_session_partition(empty_lake):
    visits = [
        hit(f"{visitor}{n}", at(n, 23.9), visitor)
        for n in range(1, 9)
        for visitor in ("v", "other")
    ]
    deliver_rows(empty_lake, WEB, 9, *visits)
    original_files = set(jobs.build_sessions(empty_lake).inputFiles())
    deliver_rows(
        empty_lake,
        WEB,
        10,
        hit("late", at(3, 0.1)),
        hit("stranger", at(5, 23.9), "new"),
        hit("timely", at(10)),
    )
    updated_df = jobs.build_sessions(empty_lake)
    assert {
        Path(path).parent.name for path in original_files - set(updated_df.inputFiles())
    } == {"day=2025-03-02"}
    assert collect_sorted_values(updated_df, "events") == [1] * 17 + [2]


def test_click_goal_join_is_stateless_and_emits_pairs_once_in_either_arrival_order(
    empty_lake,
):
    for day_number in (1, 2):
        deliver_rows(
            empty_lake, EMAIL, day_number, mail(f"click {day_number}", at(1, 23))
        )
        deliver_rows(
            empty_lake,
            WEB,
            day_number,
            hit(f"goal {day_number}", at(2, 1), event_type="goal_completion"),
        )
        jobs.match_clicks_to_goals(empty_lake)
    pairs = collect_sorted_values(
        jobs.match_clicks_to_goals(empty_lake), "engagement_id", "event_id"
    )
    assert pairs == [
        (f"click {click}", f"goal {goal}") for click in (1, 2) for goal in (1, 2)
    ]
    checkpoint_entries = {
        path.name for path in Path(empty_lake.root).glob("streams/*/checkpoint/*")
    }
    assert "offsets" in checkpoint_entries and "state" not in checkpoint_entries


def test_files_outside_valid_date_partition_go_to_bad_records_with_one_alert(
    lake, monkeypatch
):
    line = "1,news,v,send,2025-03-01 10:00:00,search"
    invalid_date_file = write_landing_file(
        lake, EMAIL, "2025-02-30", "a.csv", [EMAIL_HEADER, line]
    )
    unpartitioned_file = Path(lake.landing(EMAIL), "a.csv")
    unpartitioned_file.write_text(line)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(silver, "merge_records", interrupt)
        jobs.ingest_files(lake, EMAIL)
    assert jobs.ingest_files(lake, EMAIL).isEmpty()
    assert collect_sorted_values(
        lake.bad_records(EMAIL).read(), "_source_file", "_source_row", "line", "reason"
    ) == [
        (f"file:{unpartitioned_file}", 1, line, "misplaced"),
        (f"file:{invalid_date_file}", 1, EMAIL_HEADER, "misplaced"),
        (f"file:{invalid_date_file}", 2, line, "misplaced"),
    ]
    assert collect_sorted_values(lake.alerts.read(), "kind", "source_name") == [
        ("misplaced_file", EMAIL.name)
    ]


def test_hourly_counts_include_events_exactly_once_after_interrupted_publish(
    empty_lake, monkeypatch
):
    deliver_rows(empty_lake, EMAIL, 1, mail("timely", at(1, 20)))
    jobs.count_email_hourly(empty_lake)
    deliver_rows(
        empty_lake, EMAIL, 2, mail("timely", at(1, 20)), mail("late", at(1, 20.5))
    )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Table, "publish", interrupt)
        jobs.count_email_hourly(empty_lake)
    for _ in range(2):
        counts = collect_sorted_values(
            jobs.count_email_hourly(empty_lake), "hour_start", "events", "late_events"
        )
        assert counts == [(datetime(2025, 3, 1, 20), 2, 1)]


def test_late_event_merges_sessions_across_week_boundary(empty_lake):
    deliver_rows(
        empty_lake,
        WEB,
        3,
        hit("sunday", at(2, 23.75)),
        hit("monday", at(3, 0.75), event_type="goal_completion"),
    )
    assert collect_sorted_values(jobs.build_sessions(empty_lake), "events") == [1, 1]
    deliver_rows(empty_lake, WEB, 20, hit("between", at(3, 0.25)))
    assert collect_sorted_values(
        jobs.build_sessions(empty_lake),
        "session_start",
        "session_end",
        "events",
        "goal_completions",
    ) == [(datetime(2025, 3, 2, 23, 45), datetime(2025, 3, 3, 0, 45), 3, 1)]


def test_lead_stage_regresses_only_on_newer_change(empty_lake):
    def make_stage_change(lead_id, stage, day_number):
        return {"lead_id": lead_id, "stage": stage, "stage_change_ts": at(day_number)}

    deliver_rows(
        empty_lake,
        CRM,
        10,
        make_stage_change("a", "sql", 10),
        make_stage_change("a", "mql", 10),
        make_stage_change("b", "closed_won", 10),
    )
    jobs.track_lead_stages(empty_lake)
    deliver_rows(
        empty_lake,
        CRM,
        20,
        make_stage_change("a", "closed_won", 1),
        make_stage_change("a", "paused", 20),
        make_stage_change("b", "new", 20),
    )
    assert collect_sorted_values(
        jobs.track_lead_stages(empty_lake), "lead_id", "stage", "first_seen_ts"
    ) == [
        ("a", "sql", datetime(2025, 3, 1)),
        ("b", "new", datetime(2025, 3, 10)),
    ]


def test_click_arriving_weeks_late_matches_goals_within_join_window(empty_lake):
    goal_timestamps = {
        "before": at(1, 5, microseconds=-1),
        "same": at(1, 5),
        "last": at(2, 5),
        "after": at(2, 5, microseconds=1),
    }
    deliver_rows(
        empty_lake,
        WEB,
        2,
        *[
            hit(event_id, event_ts, event_type="goal_completion")
            for event_id, event_ts in goal_timestamps.items()
        ],
    )
    assert jobs.match_clicks_to_goals(empty_lake).isEmpty()
    resent_as_click = [mail("opened", at(1, 5), "open"), mail("opened", at(1, 5))]
    deliver_rows(empty_lake, EMAIL, 25, mail("clicked", at(1, 5)), *resent_as_click)
    assert collect_sorted_values(
        jobs.match_clicks_to_goals(empty_lake),
        "engagement_id",
        "event_id",
        "seconds_to_goal",
    ) == [
        ("clicked", "last", 86400.0),
        ("clicked", "same", 0.0),
    ]


def test_ingests_files_exactly_once_across_restart_and_batch_load(lake, monkeypatch):
    def make_csv_line(engagement_id, event_type):
        return f"{engagement_id},news,v,{event_type},2025-03-01 10:00:00,search"

    write_landing_file(lake, EMAIL, day(1), "empty.csv", [])
    write_landing_file(
        lake,
        EMAIL,
        day(1),
        "a.csv",
        [
            EMAIL_HEADER,
            make_csv_line(1, "send"),
            make_csv_line(1, "open"),
            make_csv_line("", "send"),
            "a,b",
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(silver, "merge_records", interrupt)
        jobs.ingest_files(lake, EMAIL)
    backdated_file = write_landing_file(
        lake, EMAIL, day(1), "b.csv", [EMAIL_HEADER, make_csv_line(2, "click")]
    )
    os.utime(backdated_file, (at(-900).timestamp(),) * 2)
    bronze.load_files(lake, EMAIL, day(1))

    assert collect_sorted_values(
        jobs.ingest_files(lake, EMAIL), "engagement_id", "event_type", "campaign_name"
    ) == [
        ("1", "open", "Search"),
        ("2", "click", "Search"),
    ]
    tables = (lake.bronze(EMAIL), lake.quarantine(EMAIL), lake.bad_records(EMAIL))
    assert [table.read().count() for table in tables] == [3, 1, 1]
