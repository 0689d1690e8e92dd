import pytest

from campaignlake.feeds import CRM
from campaignlake.legacy import loads, reconcile
from campaignlake.legacy.pull import (
    INITIAL_HIGH_WATER_MARK,
    HighWaterMark,
    HighWaterMarkError,
    pulled_changes,
)
from campaignlake.plans import bronze, silver
from campaignlake.schemas import TEXT, TIMESTAMP, build_schema, create_small_dataframe
from campaignlake.sources.inputs import LEGACY_CRM_SCHEMA
from tests.builders import Interrupted, at, day, deliveries, interrupt
from tests.comparison import collect_sorted_values

LEAD = {"lead_id": "lead", "stage": "new", "stage_change_ts": at(1)}


def change(row_id: int, updated, **fields) -> dict:
    return (
        LEAD
        | {
            "row_id": row_id,
            "stage_code": "NEW",
            "cdc_flag": "I",
            "last_updated_dt": updated,
        }
        | fields
    )


@pytest.fixture
def source(spark):
    return lambda *rows: create_small_dataframe(spark, rows, LEGACY_CRM_SCHEMA)


def test_incremental_pull_rereads_only_rows_at_high_water_mark(empty_lake, source):
    def pull_row_ids(*rows):
        with pulled_changes(empty_lake, "job", source(*rows)) as changes_df:
            return collect_sorted_values(changes_df, "row_id")

    rows = [change(1, at(1)), change(2, at(2)), change(3, at(3)), change(4, None)]
    high_water_mark = HighWaterMark(empty_lake, "job")
    high_water_mark.set(at(2))
    assert pull_row_ids(*rows) == [2, 3]
    assert pull_row_ids(*rows, change(5, at(3)), change(6, at(4, microseconds=1))) == [
        3,
        5,
        6,
    ]
    assert pull_row_ids(*rows) == []
    assert high_water_mark.read() == at(4, microseconds=1)


def test_missing_null_and_stale_high_water_marks_are_rejected(empty_lake):
    high_water_mark = HighWaterMark(empty_lake, "job")
    with pytest.raises(HighWaterMarkError, match="no mark"):
        high_water_mark.read()
    high_water_mark.advance(at(5))
    high_water_mark.set(None)
    with pytest.raises(HighWaterMarkError, match="no mark"):
        high_water_mark.read()
    high_water_mark.set(at(4))
    with pytest.raises(HighWaterMarkError, match="stale"):
        high_water_mark.read()
    high_water_mark.set(at(4), rewind=True)
    assert high_water_mark.read() == at(4)


def test_warehouse_load_can_rerun_after_failure_to_advance_high_water_mark(
    lake, source, monkeypatch
):
    changes_df = source(
        change(1, at(1), deal_value_usd=1.0),
        change(2, at(2), deal_value_usd=2.0, stage_code=" new", cdc_flag="U"),
        change(3, at(3), cdc_flag="D"),
        change(4, at(3), stage_code="HOLD"),
    )
    high_water_mark = HighWaterMark(lake, loads.WAREHOUSE_JOB)
    high_water_mark.set(INITIAL_HIGH_WATER_MARK)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(HighWaterMark, "advance", interrupt)
        loads.load_warehouse(lake, changes_df, lake.campaigns.read())
    assert high_water_mark.read() == INITIAL_HIGH_WATER_MARK

    loads.load_warehouse(lake, changes_df, lake.campaigns.read())
    assert high_water_mark.read() == at(3)
    assert collect_sorted_values(
        loads.stage_history(lake).read(), "stage_code", "deal_value_usd"
    ) == [("NEW", 2.0)]
    assert collect_sorted_values(loads.rejects(lake).read(), "row_id", "reason") == [
        (4, "unknown_stage")
    ]
    assert (
        collect_sorted_values(
            loads.load_log(lake).read(), "source_rows", "rejected_rows", "target_rows"
        )
        == [(4, 1, 1)] * 2
    )


def test_replayed_cdc_batch_does_not_restore_deleted_record(empty_lake, source):
    insert = change(1, at(1))
    delete = change(2, at(2), cdc_flag="D")
    update = change(3, at(3), cdc_flag="U")
    for cdc_event, expected_ids in [
        (insert, [1]),
        (delete, []),
        (insert, []),
        (update, [3]),
        (delete, [3]),
    ]:
        loads.apply_cdc_changes(empty_lake, source(cdc_event))
        assert (
            collect_sorted_values(
                loads.read_active_mirror_records(empty_lake), "row_id"
            )
            == expected_ids
        )


def test_legacy_rows_coexist_with_feed_rows_in_bronze_and_silver(lake, source):
    bronze.load(
        lake, CRM, bronze.stamp_deliveries(deliveries(lake.spark, CRM, [LEAD]), CRM)
    )
    changes_df = source(
        change(1, at(1), stage_code="won "),
        change(2, at(2)),
        change(3, at(1, 5), lead_id=None),
    )
    for _ in range(2):
        loads.copy_to_bronze(lake, changes_df, day(1))
    silver.merge_bronze(lake, CRM, day(1))
    assert collect_sorted_values(lake.bronze(CRM).read(), "stage") == [
        "closed_won",
        "new",
    ]
    assert collect_sorted_values(lake.silver(CRM).read(), "stage") == [
        "closed_won",
        "new",
    ]
    assert collect_sorted_values(lake.quarantine(CRM).read(), "_source_row") == [3]


def test_sign_off_records_reconciliation_counts_and_evidence_version(
    empty_lake, source
):
    legacy_df = source(
        change(1, at(1), owner_region=" NA "), change(2, at(1), lead_id="old")
    )
    feed_df = deliveries(empty_lake.spark, CRM, [LEAD | {"owner_region": "NA"}])
    reconcile.record_sign_off(empty_lake, legacy_df, feed_df)
    sign_off_rows = collect_sorted_values(
        reconcile.sign_off_table(empty_lake).read(),
        "status",
        "records",
        "evidence_version",
    )
    assert sign_off_rows == [("only_legacy", 1, 0), ("same", 1, 0)]


def test_legacy_rerun_is_idempotent_and_preserves_feed_rows(lake, source):
    won_deal = {"stage": "closed_won", "stage_code": " won", "stage_change_ts": at(1)}
    feed_rows = [
        won_deal | {"lead_id": lead_id, "deal_value_usd": 1.0}
        for lead_id in ("same day", "later in legacy")
    ]
    changes_df = source(
        change(1, at(2, 23), lead_id="same day", deal_value_usd=10.0, **won_deal),
        change(
            3, at(3, 1), lead_id="later in legacy", deal_value_usd=100.0, **won_deal
        ),
        change(
            2, at(3, 2), lead_id="later in legacy", deal_value_usd=1000.0, **won_deal
        ),
    )
    bronze.load(
        lake,
        CRM,
        bronze.stamp_deliveries(deliveries(lake.spark, CRM, feed_rows, day(2)), CRM),
    )
    for run_dates in ([day(2), day(3)], day(2)):
        loads.copy_to_bronze(lake, changes_df, run_dates)
        loads.merge_crm_sources(lake, run_dates)
    funnel_df = loads.FUNNEL_BY_ORIGIN.read(lake)
    assert collect_sorted_values(
        funnel_df, "lead_count", "from_feed", "from_legacy", "revenue_usd"
    ) == [(2, 1, 1, 1001.0)]
    assert (
        lake.bronze(CRM).read().count()
        == sum(collect_sorted_values(lake.run_metrics.read(), "rows_in"))
        == 5
    )


def test_cutover_requires_minimum_match_rate_for_two_consecutive_weeks(spark):
    # Number of matching records out of four per week. The week of day 24 has no records.
    matches_by_week = {3: 4, 10: 3, 17: 4, 31: 4, 38: 2, 45: 4}
    statuses = [
        {
            "stage_change_ts": at(week_start),
            "status": "same" if record_index < match_count else "changed",
        }
        for week_start, match_count in matches_by_week.items()
        for record_index in range(4)
    ]
    comparison_df = create_small_dataframe(
        spark, statuses, build_schema(stage_change_ts=TIMESTAMP, status=TEXT)
    )
    weeks = collect_sorted_values(
        reconcile.assess_cutover_readiness(comparison_df, least_match=0.75),
        "week_start",
        "match_rate",
        "ready",
    )
    assert [week[1:] for week in weeks] == [
        (1, False),
        (0.75, True),
        (1, True),
        (1, False),
        (0.5, False),
        (1, False),
    ]
