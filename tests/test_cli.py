"""End-to-end tests that invoke the CLI commands as a scheduler would."""

from pathlib import Path

import pytest

from campaignlake import cli
from campaignlake.feeds import CRM, WEB
from campaignlake.governance import lineage
from campaignlake.legacy.loads import stage_history
from campaignlake.legacy.pull import HighWaterMarkError
from campaignlake.operators.joins import stack
from campaignlake.plans import gold
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.streaming.inbox import write_to_inbox
from tests.builders import (
    serialize_record,
    at,
    day,
    deliveries,
    hit,
    write_landing_file,
)
from tests.comparison import collect_sorted_values


@pytest.fixture
def run(empty_lake):
    return lambda *args: cli.main(
        [*map(str, args), "--lake", empty_lake.root], empty_lake.spark
    )


@pytest.fixture
def file(tmp_path):
    def write_file(name: str, content: dict | str) -> Path:
        (tmp_path / name).write_text(serialize_record(content))
        return tmp_path / name

    return write_file


def test_end_to_end_pipeline_updates_gold_and_records_lineage(empty_lake, run, file):
    write_landing_file(
        empty_lake, WEB, day(2), "a.json", [hit("1", utm_campaign_id="search")]
    )
    control_file = file(
        "control.csv", f"source_name,file_format,is_active\n{WEB.name},json,1"
    )
    run(
        "load-campaigns",
        file(
            "campaigns.json", {"campaign_id": "search", "channel_type": "paid_search"}
        ),
    )
    run("daily", "--date", day(1), "--through", day(2), "--control", control_file)
    assert collect_sorted_values(
        gold.CHANNEL_PERFORMANCE.read(empty_lake), "channel_type", "visitors"
    ) == [("paid_search", 1)]

    run(
        "edit-campaigns",
        file(
            "edits.json",
            {"change_id": 1, "campaign_id": "search", "channel_type": "direct"},
        ),
    )
    run("check", "--date", day(2))
    run("maintain")
    assert collect_sorted_values(
        gold.CHANNEL_PERFORMANCE.read(empty_lake), "channel_type", "visitors"
    ) == [("direct", 1)]
    assert collect_sorted_values(empty_lake.alerts.read(), "kind", "run_date") == [
        ("freshness", day(1)),
        ("freshness", day(2)),
    ]
    assert list(Path(empty_lake.root).glob("exports/table_history/*/*.json"))
    upstream = lineage.find_upstream_tables(
        stack(table.history() for table in empty_lake.stored_tables())
    )
    assert collect_sorted_values(
        upstream.filter("table_name LIKE 'gold.%'"),
        "upstream_table",
        "hops",
        "is_origin",
    ) == [
        ("bronze.web_analytics_events", 2, True),
        ("silver.dim_campaign", 2, True),
        ("silver.web_analytics_events", 1, False),
    ]


def test_raw_files_are_copied_ingested_and_queryable_with_sql(
    lake, run, tmp_path, capsys
):
    source_lake = Lakehouse(lake.spark, str(tmp_path / "sender"))
    source_file = write_landing_file(
        source_lake,
        WEB,
        day(1),
        "nested/a 1%.json",
        [hit("1", page_url="/old"), hit("1", page_url="/new")],
    )
    run("ingest", WEB.name, "--date", day(1), "--raw", source_lake.folder("landing"))
    run(
        "sql",
        f"SELECT concat_ws(' ', page_url, _source_file, _source_row) FROM silver_{WEB.name}",
    )
    assert "/new nested/a 1%.json 2" in capsys.readouterr().out
    assert (
        Path(lake.root, source_file.relative_to(source_lake.root)).read_bytes()
        == source_file.read_bytes()
    )
    run("withdraw", WEB.name, "--date", day(1))
    assert "removed" in capsys.readouterr().out and lake.silver(WEB).read().isEmpty()


def test_maintenance_alerts_on_duplicate_keys(lake, run):
    lake.campaigns.append(lake.campaigns.read())
    run("maintain")
    alerts = collect_sorted_values(lake.alerts.read(), "source_name", "message")
    assert alerts == [("silver.dim_campaign", "uniqueness violations: 2")]


def test_legacy_load_requires_initial_high_water_mark(lake, run, file):
    change = {
        "row_id": 1,
        "lead_id": "a",
        "stage_code": "opp",
        "cdc_flag": "I",
        "last_updated_dt": at(2),
    }
    source_file = file("legacy.json", change | {"stage_change_ts": at(1)})
    with pytest.raises(HighWaterMarkError):
        run("legacy-load", source_file)
    run("legacy-load", source_file, "--since", day(2))
    run("legacy-copy", source_file, "--date", day(2))
    assert collect_sorted_values(stage_history(lake).read(), "stage_code") == ["OPP"]
    assert (
        collect_sorted_values(lake.bronze(CRM).read(), "stage")
        == collect_sorted_values(lake.silver(CRM).read(), "stage")
        == ["opportunity"]
    )


def test_stream_output_table_is_queryable_with_sql(empty_lake, run, tmp_path):
    change = {"lead_id": "a", "stage": "mql", "stage_change_ts": at(1)}
    write_to_inbox(empty_lake, CRM, deliveries(empty_lake.spark, CRM, [change]))
    run("stream", "lead-stages")
    run(
        "sql",
        "SELECT stage FROM silver_lead_current_stage",
        "--output",
        tmp_path / "out",
    )
    assert collect_sorted_values(
        empty_lake.spark.read.parquet(str(tmp_path / "out")), "stage"
    ) == ["mql"]


def test_named_query_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "lead_cohort_funnel",
            "--inputs",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
