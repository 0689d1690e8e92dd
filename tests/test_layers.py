"""Tests for the individual bronze, silver and gold layers."""

from datetime import UTC, datetime

import pytest

from campaignlake.enrichment import CAMPAIGN_DEFAULTS, enrich_with_campaign
from campaignlake.feeds import ADS, CRM, WEB
from campaignlake.plans import bronze, dimension, gold, silver
from campaignlake.schemas import create_small_dataframe
from campaignlake.sources.inputs import CAMPAIGN_CHANGES_SCHEMA, CAMPAIGNS_SCHEMA
from tests.builders import at, day, deliveries, hit, write_landing_file
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values


def merge(lake, feed, rows, ingest_date=day(1)):
    records_df = bronze.stamp_deliveries(
        deliveries(lake.spark, feed, rows, ingest_date), feed
    )
    silver.merge_records(lake, feed, records_df, lake.campaigns.read())


def test_bronze_load_accounts_for_every_line_and_is_idempotent(lake):
    # The malformed line is synthetic test data.
    lines = [
        hit("1"),
        "",
        hit("1"),
        hit("2", None, None),
        "cut off",
        hit("3", visitor_id=""),
    ]
    write_landing_file(lake, WEB, day(1), "a.json", lines)
    tables = [lake.bronze(WEB), lake.quarantine(WEB), lake.bad_records(WEB)]

    assert bronze.load_files(lake, WEB, day(1)) == {day(1): 3}
    assert collect_sorted_values(tables[0].read(), "event_id", "_source_row") == [
        ("1", 1),
        ("1", 3),
        ("3", 6),
    ]
    assert set(collect_sorted_values(tables[0].read(), "_source_file", "_run_id")) == {
        ("a.json", f"{WEB.name}-2025-03-01")
    }
    assert collect_sorted_values(
        tables[1].read(), "_quarantine_reason", "_missing_columns"
    ) == [("missing_required_field", "visitor_id,event_ts")]
    assert collect_sorted_values(tables[2].read(), "_source_row", "line", "reason") == [
        (5, "cut off", "layout")
    ]
    counts = collect_sorted_values(
        lake.run_metrics.read(),
        "rows_in",
        "rows_clean",
        "rows_quarantined",
        "rows_malformed",
    )
    assert counts == [(4, 3, 1, 1)]
    assert collect_sorted_values(lake.alerts.read(), "kind") == ["quarantine_ratio"]

    snapshots = [collect_rows(table.read()) for table in tables]
    bronze.load_files(lake, WEB, day(1))
    for table, expected_rows in zip(tables, snapshots, strict=True):
        assert_same_rows(collect_rows(table.read()), expected_rows)


def test_reload_ingests_late_files_and_corrected_lines(lake):
    write_landing_file(
        lake, WEB, day(1), "a.json", [hit("1", page_url="/wrong"), hit("2")]
    )
    bronze.load_files(lake, WEB, day(1))
    write_landing_file(
        lake, WEB, day(1), "a.json", [hit("1", page_url="/right"), hit("2")]
    )
    write_landing_file(lake, WEB, day(1), "b.json", [hit("3")])
    bronze.load_files(lake, WEB, day(1))
    silver.merge_bronze(lake, WEB, day(1))
    assert collect_sorted_values(lake.bronze(WEB).read(), "event_id") == [
        "1",
        "1",
        "2",
        "3",
    ]
    assert collect_sorted_values(lake.silver(WEB).read(), "event_id", "page_url") == [
        ("1", "/right"),
        ("2", None),
        ("3", None),
    ]
    assert not lake.quarantine(WEB).exists() and not lake.bad_records(WEB).exists()


def test_no_quarantine_alert_at_exact_threshold_or_on_empty_day(lake):
    rows = [hit(str(n)) for n in range(49)] + [hit(None)]
    bronze.load(
        lake,
        WEB,
        bronze.stamp_deliveries(deliveries(lake.spark, WEB, rows), WEB),
        days=[day(1), day(2)],
    )
    metrics = collect_sorted_values(
        lake.run_metrics.read(), "dt", "quarantine_ratio", "alert"
    )
    assert metrics == [(day(1), 0.02, False), (day(2), 0.0, False)]
    assert not lake.alerts.exists()


@pytest.mark.parametrize(
    "order", [(1, 2, 2), (2, 1)], ids=["with a rerun", "out of order"]
)
def test_silver_upsert_replaces_entire_row_with_latest_delivery(lake, order):
    batches = {
        1: [
            hit("moved", at(1), page_url="/", utm_campaign_id="search"),
            hit("kept", at(3), utm_campaign_id="social"),
        ],
        2: [
            hit("moved", at(5)),
            hit("moved", at(2), utm_campaign_id="SEARCH"),
            hit("kept", None),
        ],
    }
    for day_number in order:
        merge(lake, WEB, batches[day_number], day(day_number))
    assert collect_sorted_values(
        lake.silver(WEB).read(), "event_id", "event_date", "page_url", "channel_type"
    ) == [
        ("kept", day(3), None, "paid_social"),
        ("moved", day(2), None, "unknown"),
    ]


def test_source_without_campaign_column_is_unattributed(lake):
    enriched_df = enrich_with_campaign(
        lake.spark.range(1), lake.campaigns.read(), "campaign_id"
    )
    assert collect_sorted_values(enriched_df, "id", *CAMPAIGN_DEFAULTS) == [
        (0, "unattributed", "unknown")
    ]


def test_campaign_dimension_rejects_duplicate_ids(empty_lake):
    with pytest.raises(ValueError, match="unique"):
        dimension.load_campaigns(
            empty_lake,
            create_small_dataframe(
                empty_lake.spark, [{"campaign_id": "a"}] * 2, CAMPAIGNS_SCHEMA
            ),
        )


def test_out_of_order_campaign_change_does_not_overwrite_newer_record(lake):
    for change_id, changed_at, name in [
        (1, at(5), "newer"),
        (2, at(4), "older"),
        (3, None, "undated"),
    ]:
        change = {
            "change_id": change_id,
            "campaign_id": "search",
            "campaign_name": name,
            "changed_at": changed_at,
        }
        dimension.merge_campaign_changes(
            lake, create_small_dataframe(lake.spark, [change], CAMPAIGN_CHANGES_SCHEMA)
        )
    assert collect_sorted_values(lake.campaigns.read(), "campaign_name") == [
        "Social",
        "newer",
    ]


def test_campaign_changes_propagate_to_silver_and_gold(lake):
    merge(
        lake,
        WEB,
        [
            hit("1", utm_campaign_id="search"),
            hit("2"),
            hit("3", at(2), utm_campaign_id="social"),
        ],
    )
    gold.refresh_stale_days(lake, [gold.CHANNEL_PERFORMANCE])
    table = lake.silver(WEB)
    before_df = table.read()
    unaffected_files = table.read([day(2)]).inputFiles()
    change = {"change_id": 1, "campaign_id": "search", "channel_type": "direct"}
    changes_df = create_small_dataframe(lake.spark, [change], CAMPAIGN_CHANGES_SCHEMA)
    for _ in range(2):
        dimension.merge_campaign_changes(lake, changes_df)
    assert collect_sorted_values(
        lake.campaigns.read(), "campaign_id", "campaign_name"
    ) == [("search", None), ("social", "Social")]

    assert collect_sorted_values(
        silver.reenrich(lake, WEB), "event_id", "new_campaign_name"
    ) == [("1", "unattributed")]
    assert_same_rows(
        collect_rows(table.read().drop(*CAMPAIGN_DEFAULTS)),
        collect_rows(before_df.drop(*CAMPAIGN_DEFAULTS)),
    )
    assert table.read([day(2)]).inputFiles() == unaffected_files
    assert silver.reenrich(lake, WEB).isEmpty()
    gold.refresh_stale_days(lake, [gold.CHANNEL_PERFORMANCE])
    assert collect_sorted_values(
        gold.CHANNEL_PERFORMANCE.read(lake), "channel_type"
    ) == ["direct", "paid_social", "unknown"]


def test_gold_refresh_overwrites_only_target_partitions_even_when_empty(lake):
    merge(lake, WEB, [hit("1", at(1)), hit("2", at(2))])
    gold.refresh_marts(lake, [day(1), day(2)], [gold.CHANNEL_PERFORMANCE])
    merge(lake, WEB, [hit("1", at(2), "another")], day(2))
    gold.refresh_marts(lake, "2025-03-01", [gold.CHANNEL_PERFORMANCE])
    assert collect_sorted_values(
        gold.CHANNEL_PERFORMANCE.read(lake), "metric_date", "visitors"
    ) == [(day(2), 1)]
    with pytest.raises(ValueError):
        gold.refresh_marts(lake, "")


def test_extreme_timestamps_get_their_own_mart_partitions(lake):
    timestamps = [datetime.min, datetime(1582, 10, 10), datetime.max]
    merge(lake, WEB, [hit(str(ts), ts.replace(tzinfo=UTC)) for ts in timestamps])
    gold.refresh_marts(lake, lake.silver(WEB).partitions(), [gold.CHANNEL_PERFORMANCE])
    assert collect_sorted_values(
        gold.CHANNEL_PERFORMANCE.read(lake), "metric_date"
    ) == [ts.date() for ts in timestamps]


def test_late_arriving_rows_refresh_only_affected_partitions(lake):
    table = gold.CHANNEL_PERFORMANCE.table(lake)
    merge(lake, WEB, [hit("1", at(1)), hit("2", at(2)), hit("3", at(3))], day(3))
    gold.refresh_stale_days(lake, [gold.CHANNEL_PERFORMANCE])
    merge(lake, WEB, [hit("1", at(2), "another")], day(9))
    for _ in range(2):
        gold.refresh_stale_days(lake, [gold.CHANNEL_PERFORMANCE])
    assert table.version().version == 1
    assert table.changed_partitions(0) == {day(1), day(2)}
    assert collect_sorted_values(table.read(), "metric_date", "visitors") == [
        (day(2), 2),
        (day(3), 1),
    ]


def test_campaign_roi_handles_zeros_and_nulls(lake):
    ad_report = {"campaign_id": "search", "report_date": day(1)}
    won_deal = {
        "stage": "closed_won",
        "stage_change_ts": at(1, 23.9),
        "deal_value_usd": 10.0,
    }
    ads = [
        ad_report | {"channel": "a", "spend_usd": 0.0, "clicks": 3, "impressions": 0},
        ad_report | {"channel": "b", "spend_usd": 1.005, "conversions": 0},
        ad_report
        | {"channel": "c", "campaign_id": "social", "clicks": 1, "impressions": 3},
    ]
    merge(lake, ADS, ads)
    merge(
        lake,
        CRM,
        [
            won_deal | {"lead_id": "1", "campaign_id": "search"},
            won_deal | {"lead_id": "2", "campaign_id": "no ads"},
        ],
    )
    gold.refresh_marts(lake, day(1), [gold.CAMPAIGN_ROI])
    assert collect_sorted_values(
        gold.CAMPAIGN_ROI.read(lake),
        "channel",
        "revenue_usd",
        "deals_won",
        "roas",
        "cpa_usd",
        "ctr",
    ) == [
        ("a", 10.0, 1, None, 0.0, 3.0),
        ("b", 10.0, 1, 9.95, 1.01, None),
        ("c", 0.0, None, None, None, 0.33333),
    ]
