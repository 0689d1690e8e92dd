import json

import pytest

from campaignlake.config import Config
from campaignlake.feeds import WEB
from campaignlake.quality import catalog, checks, reports
from campaignlake.quality.rules import (
    AllowedValues,
    Freshness,
    InRange,
    ForeignKey,
    NotNull,
    Unique,
)
from campaignlake.schemas import DOUBLE, TEXT, build_schema, create_small_dataframe
from tests.builders import at, deliveries, hit
from tests.comparison import collect_sorted_values

RULE_CONFIGS = [
    {"rule": "not_null", "columns": ["code", "amount"], "action": "quarantine"},
    {"rule": "uniqueness", "columns": ["code"]},
    {"rule": "range_check", "column": "amount", "min": 0, "max": 10, "action": "flag"},
    {"rule": "allowed_values", "column": "code", "values": ["a"]},
    {"rule": "referential_integrity", "column": "code", "reference_table": "codes"},
]
RULES = [
    NotNull(["code", "amount"]),
    Unique(["code"]),
    InRange("amount", 0, 10),
    AllowedValues("code", ["a"]),
    ForeignKey("code", "codes"),
]


@pytest.fixture
def rows(spark):
    values = [
        ("a", 0.0),
        ("a", 10.0),
        ("A", 10.01),
        ("", -0.01),
        (None, 5.0),
        (None, None),
    ]
    return create_small_dataframe(
        spark,
        [{"code": c, "amount": a} for c, a in values],
        build_schema(code=TEXT, amount=DOUBLE),
    )


def test_quarantine_lists_all_missing_columns(rows):
    valid_df, quarantined_df = NotNull(["code", "amount"]).split(rows)
    assert valid_df.columns == rows.columns and valid_df.count() == 4
    assert collect_sorted_values(quarantined_df, "_missing_columns") == [
        "code",
        "code,amount",
    ]


def test_all_rows_pass_when_no_columns_are_required(rows):
    valid_df, quarantined_df = NotNull([]).split(rows)
    assert (valid_df.count(), quarantined_df.count()) == (6, 0)


def test_run_catalog_applies_configured_rules_and_persists_results(
    empty_lake, rows, tmp_path
):
    path = tmp_path / "rules.json"
    path.write_text(json.dumps({"rules": {"payments": RULE_CONFIGS}}))
    rules = Config.load(str(path)).rules
    assert rules == {"payments": RULES}
    report = checks.run_catalog(
        empty_lake, {"payments": rows, "codes": rows.filter("amount >= 0")}, rules
    )
    assert collect_sorted_values(
        report.read(), "rule", "rows_checked", "violations"
    ) == [
        ("allowed_values", 6, 2),
        ("not_null", 6, 2),
        ("range_check", 6, 2),
        ("referential_integrity", 6, 1),
        ("uniqueness", 6, 1),
    ]


def test_config_loads_yaml_and_rejects_unknown_rules(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "rules.yaml"
    path.write_text("rules: {hits: [{rule: freshness, column: at, max_lag_hours: 2}]}")
    assert Config.load(str(path)).rules == {"hits": [Freshness("at", 2)]}
    path.write_text("rules: {hits: [{rule: good_taste}]}")
    with pytest.raises(ValueError, match="good_taste"):
        Config.load(str(path))


@pytest.mark.parametrize(
    ("event_times", "violations"),
    [
        ([at(1, 20)], 0),
        ([at(1, 20, microseconds=-1)], 1),
        ([at(1, 5), at(2)], 1),
        ([], 1),
    ],
    ids=["exactly three hours", "just over", "a fast clock", "no rows"],
)
def test_freshness_of_batch_delivered_at_11pm(spark, event_times, violations):
    hits_df = deliveries(
        spark, WEB, [hit("e", event_time) for event_time in event_times]
    )
    assert collect_sorted_values(
        checks.check_rules(hits_df, [catalog.WEB_IS_FRESH], {}), "violations"
    ) == [violations]


@pytest.mark.parametrize(
    "document",
    [
        {
            "rules": {
                "hits": [
                    {
                        "rule": "freshness",
                        "column": "at",
                        "max_lag_hours": 2,
                        "action": "flag",
                    }
                ]
            }
        },
        {"feeds": {"hits": {"fields": {"id": "string"}, "key": ["other"]}}},
        {"feeds": {"hits": {"fields": {"id": "uuid"}, "key": ["id"]}}},
        {"feeds": {"hits": {"fields": {"line": "string"}, "key": ["line"]}}},
    ],
)
def test_invalid_config_is_rejected(document):
    with pytest.raises(ValueError):
        Config.of(document)


def test_find_mistagged_links_distinguishes_case_mismatch_from_wrong_channel(lake):
    tags = ["paid_search", "PAID_SEARCH", "email", "email", None]
    hits = [
        hit("e", utm_campaign_id=campaign, utm_channel=tag)
        for tag in tags
        for campaign in ("search", "unknown")
    ]
    mistagged_df = reports.find_mistagged_links(
        deliveries(lake.spark, WEB, hits), lake.campaigns.read()
    )
    assert collect_sorted_values(
        mistagged_df,
        "campaign_id",
        "utm_channel",
        "events",
        "share_of_tagged",
        "case_only",
    ) == [
        ("search", "PAID_SEARCH", 1, 0.25, True),
        ("search", "email", 2, 0.5, False),
    ]
