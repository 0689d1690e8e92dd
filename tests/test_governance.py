"""Tests for governance reports over audit and commit logs, and for PII removal from published tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from campaignlake.feeds import WEB
from campaignlake.governance import audit, history, lineage, queries
from campaignlake.schemas import DATE, TEXT, build_schema, create_small_dataframe
from campaignlake.sources.inputs import AUDIT_EVENTS_SCHEMA, COMMITS_SCHEMA
from campaignlake.sql import get_query_sql
from tests.builders import Interrupted, at, day, interrupt
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

# Dummy salt for tests only.
SALT = "not-a-real-secret"


def test_pending_loads_report_resume_step_per_day(empty_lake):
    completed_run, partial_run, failed_run = (
        audit.JobRun(empty_lake, "job", [day(n)], WEB.name) for n in (1, 2, 3)
    )
    completed_run.perform("silver", lambda: {day(1): 7})
    completed_run.log("silver", audit.FAILED)
    partial_run.perform("bronze", lambda: None)
    with pytest.raises(Interrupted):
        failed_run.perform("bronze", interrupt)

    events_df = empty_lake.audit_log.read()
    rows = [{"source_name": WEB.name, "dt": day(n)} for n in (1, 2, 3, 4, 4)]
    pending_df = audit.find_pending_loads(
        create_small_dataframe(
            empty_lake.spark, rows, build_schema(source_name=TEXT, dt=DATE)
        ),
        events_df,
    )
    assert collect_sorted_values(
        pending_df, "dt", "rows_waiting", "state", "resume_from"
    ) == [
        (day(2), 1, "unfinished", "silver"),
        (day(3), 1, "unfinished", "bronze"),
        (day(4), 2, "never_run", "bronze"),
    ]
    assert set(collect_sorted_values(events_df, "row_count", "details")) == {
        (None, None),
        (7, None),
        (None, "Interrupted: "),
    }


def test_multi_day_run_counts_one_attempt_per_day(empty_lake):
    audit.JobRun(empty_lake, "job", [day(1), day(2)]).perform(
        "gold", lambda: {day(1): 3, day(2): 4}
    )
    outcomes_df = audit.summarize_activity_outcomes(empty_lake.audit_log.read())
    assert collect_sorted_values(outcomes_df, "attempts", "outcome", "row_count") == [
        (1, "succeeded", 3),
        (1, "succeeded", 4),
    ]


@pytest.mark.parametrize(
    ("query", "key", "private"),
    [
        (queries.pseudonymized_visitor_mart, "visitor_key", "busy"),
        (queries.masked_lead_contacts, "email_key", "ann@"),
    ],
)
def test_published_files_exclude_raw_identifiers_and_salt(
    spark, awkward_dir, query, key, private
):
    published_df = query(spark, awkward_dir, SALT)
    files = [Path(urlparse(path).path) for path in published_df.inputFiles()]
    file_contents = [str(pq.ParquetFile(file).read().to_pylist()) for file in files]
    file_contents += [
        version_file.read_text()
        for version_file in files[0].parents[2].glob("versions/*.json")
    ]
    assert not any(
        secret in text.lower()
        for text in file_contents
        for secret in (private, SALT, "notes")
    )
    assert set(collect_sorted_values(published_df.dropna(), key)).isdisjoint(
        collect_sorted_values(query(spark, awkward_dir), key)
    )


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        ("S0 F110 S111 D115", (1, 0, 1, 110)),
        ("S0 F60 S60 D120", (1, 0, 0, 60)),
        ("S0 F1 S2 F3 S4 F5 S6 D7", (1, 1, 0, 1)),
        ("S0 S200 D205", (1, 0, 0, 5)),
        ("S0 S0 F5 D300", (1, 0, 0, 5)),
        ("S0 D61", (0, 0, 1, 61)),
    ],
)
def test_sla_limits_are_evaluated_per_attempt(spark, minutes, expected):
    statuses = {"S": audit.STARTED, "F": audit.FAILED, "D": audit.SUCCEEDED}
    timeline = [
        (statuses[event[0]], at(3, minutes=int(event[1:])).isoformat())
        for event in minutes.split()
    ]
    events = [
        {"run_id": "r", "activity": "bronze", "status": status, "event_ts": ts}
        for status, ts in timeline
    ]
    (metrics,) = audit.compute_sla_metrics(
        create_small_dataframe(spark, events, AUDIT_EVENTS_SCHEMA)
    ).collect()
    longest_minutes = metrics.longest_attempt_seconds / 60
    assert (
        metrics.retried,
        metrics.over_retry_limit,
        metrics.over_time_limit,
        longest_minutes,
    ) == expected


def test_backfill_sla_metrics_match_sql_and_exceed_retry_and_time_limits(
    spark, data_dir
):
    folder = str(data_dir / "sf0.01")
    weekly_metrics = collect_rows(queries.backfill_service_levels(spark, folder))
    reference_sql = get_query_sql(queries.activity_service_levels).replace(
        "FROM audit_log", "FROM backfill_audit_log"
    )
    assert_same_rows(weekly_metrics, run_sql(reference_sql, folder))
    assert all(
        any(row[column] for row in weekly_metrics)
        for column in ("over_retry_limit", "over_time_limit")
    )


def commits(spark, *rows):
    """Build a commit log from (table, day number, operation, input tables) tuples, using the day number as the version."""
    entries = [
        (table, day_number, at(day_number), operation, None, None, inputs)
        for table, day_number, operation, inputs in rows
    ]
    return create_small_dataframe(
        spark,
        [dict(zip(COMMITS_SCHEMA.names, entry, strict=True)) for entry in entries],
        COMMITS_SCHEMA,
    )


def test_lineage_includes_direct_edge_alongside_transitive_path(spark):
    commits_df = commits(
        spark,
        ("bronze", 1, "WRITE", ["raw"]),
        ("silver", 2, "MERGE", ["bronze", "silver"]),
        ("report", 3, "WRITE", ["silver", "raw", "raw"]),
        ("bronze", 4, "WRITE", ["raw"]),
        ("silver", 5, "OPTIMIZE", None),
    )
    assert collect_sorted_values(
        lineage.edges(commits_df),
        "upstream_table",
        "table_name",
        "reads",
        "is_origin",
        "is_behind",
    ) == [
        ("bronze", "silver", 1, False, True),
        ("raw", "bronze", 2, True, False),
        ("raw", "report", 1, True, False),
        ("silver", "report", 1, False, False),
    ]


def test_compaction_is_overdue_when_uncompacted_write_is_over_a_week_old(spark):
    maintained_commits = [
        ("kept", 1, "WRITE"),
        ("kept", 2, "OPTIMIZE"),
        ("kept", 3, "VACUUM"),
        ("kept", 13, "MERGE"),
    ]
    commits_df = commits(
        spark,
        *[
            (*row, None)
            for row in [
                *maintained_commits,
                ("missed", 12, "WRITE"),
                ("missed", 19, "WRITE"),
            ]
        ]
    )
    backlog_df = history.compute_compaction_backlog(commits_df, at(20))
    assert collect_sorted_values(
        backlog_df, "table_name", "last_compaction", "writes_since", "overdue"
    ) == [
        ("kept", 2, 1, False),
        ("missed", None, 2, True),
    ]
