from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignlake.governance.metrics import log_alert
from campaignlake.operators import bloom
from campaignlake.operators.dedup import keep_latest
from campaignlake.schemas import DATE, LONG, TEXT, build_schema, create_small_dataframe
from campaignlake.session import run_concurrently
from campaignlake.storage.files import ConcurrentWriteError, StateLog
from campaignlake.storage.merge import merge
from campaignlake.storage.table import SchemaChangeError
from tests.builders import day
from tests.comparison import collect_sorted_values

SCHEMA = build_schema(key=TEXT, day=DATE, value=LONG)


@pytest.fixture
def table(empty_lake):
    return empty_lake.table(
        "silver.things", partition_by="day", inputs=("bronze.things",)
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(
        spark, [dict(zip(SCHEMA.names, row, strict=True)) for row in values], SCHEMA
    )


def test_replace_overwrites_or_clears_only_specified_partitions(table, rows):
    table.append(
        rows(("a", day(1), 1), ("b", day(2), 1), ("c", day(3), 1), ("d", None, 1))
    )
    table.replace(rows(("e", day(1), 2)), [day(1), day(2)])
    assert collect_sorted_values(table.read(), "key", "day") == [
        ("c", day(3)),
        ("d", None),
        ("e", day(1)),
    ]
    assert collect_sorted_values(table.read(version=0), "key") == ["a", "b", "c", "d"]
    assert table.changed_partitions(0) == {day(1), day(2)}
    assert len(table.read([day(3)]).inputFiles()) == 1


def test_replace_rejects_rows_outside_specified_partitions(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows(("a", day(2), 1)), [day(1)])
    assert not table.exists()


def test_schema_changes_are_rejected(table, rows):
    initial_df = rows(("a", day(1), 1))
    table.append(initial_df)
    for changed_df in (
        initial_df.drop("value"),
        initial_df.withColumn("more", F.lit(1)),
        initial_df.withColumn("value", F.lit("1")),
    ):
        with pytest.raises(SchemaChangeError):
            table.append(changed_df)
    table.append(initial_df.select("value", "day", "key"))
    assert collect_sorted_values(table.read(), "key", "value") == [("a", 1), ("a", 1)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(("a", day(1), 1)))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            table.read().withColumn(
                "key", F.raise_error("executor lost").cast("string")
            )
        )
    assert collect_sorted_values(table.read(), "key") == ["a"]


def test_write_with_stale_base_version_is_rejected(table, rows):
    table.append(rows(("a", day(1), 1)))
    base_version = table.version()
    table.append(rows(("b", day(1), 1)))
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows(("c", day(1), 1)), base=base_version)
    assert collect_sorted_values(table.read(), "key") == ["a", "b"]


def test_concurrent_writes_either_commit_or_raise(spark, tmp_path):
    log = StateLog(spark, str(tmp_path))
    acknowledged = []

    def write(value: int) -> None:
        with suppress(ConcurrentWriteError):
            log.add({"value": value})
            acknowledged.append(value)

    run_concurrently(spark, write, range(160), at_once=8)
    assert 0 < len(acknowledged) < 160
    assert sorted(log.get(version)["value"] for version in range(len(log))) == sorted(
        acknowledged
    )
    assert collect_sorted_values(spark.read.json(log.pattern), "value") == sorted(
        acknowledged
    )


def test_concurrent_log_appends_each_write_one_plain_parquet_file(empty_lake):
    run_concurrently(
        empty_lake.spark,
        lambda value: log_alert(empty_lake, "test", str(value), [day(1)]),
        range(40),
        8,
    )
    assert (
        len([path for path in Path(empty_lake.root).rglob("[!.]*") if path.is_file()])
        == 40
    )
    assert (
        pq.read_table(empty_lake.alerts.path).num_rows
        == empty_lake.alerts.read().count()
        == 40
    )


@pytest.mark.parametrize(
    "most_words", [bloom.MOST_WORDS, 1], ids=["sized to the load", "overfull"]
)
def test_merge_moves_keys_across_partitions_without_rewriting_unmatched_ones(
    table, rows, monkeypatch, most_words
):
    def upsert(updates_df):
        merge(
            table,
            updates_df,
            ["key"],
            lambda combined_df: keep_latest(combined_df, ["key"], ["value"]),
            moves=True,
        )

    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    upsert(
        rows(
            ("a", day(1), 1),
            (None, day(1), 1),
            ("neighbour", day(1), 1),
            ("b", day(2), 1),
        )
    )
    original_files = table.read([day(2)]).inputFiles()
    late_rows = [(f"z{i:02}", day(2), 1) for i in range(99)]
    upsert(rows(("a", day(3), 2), ("a", day(3), 3), (None, None, 2), *late_rows))
    expected = [
        (None, None, 2),
        ("a", day(3), 3),
        ("b", day(2), 1),
        ("neighbour", day(1), 1),
        *late_rows,
    ]
    assert collect_sorted_values(table.read(), "key", "day", "value") == expected
    assert set(table.read([day(2)]).inputFiles()) > set(original_files)
    assert collect_sorted_values(table.history(), "version", "operation") == [
        (0, "CREATE TABLE"),
        (1, "MERGE"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000)
    matched_df = ids_df.filter(
        bloom.build_bloom_filter(ids_df.filter("id % 100 = 0"), ["id"], 2000)
    )
    assert (
        matched_df.filter("id % 100 = 0").count() == 2000 and matched_df.count() < 2050
    )


def test_lakehouse_discovers_stored_tables(empty_lake, table, rows):
    table.append(rows(("a", day(1), 1)))
    assert empty_lake.stored_tables() == [table]
