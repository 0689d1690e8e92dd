import json
import random
import re
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignlake.governance import history
from campaignlake.plans import compaction, drills
from campaignlake.plans.maintenance import find_reclaimable_folders, run_maintenance
from campaignlake.schemas import DATE, LONG, build_schema, create_small_dataframe
from campaignlake.sql import build_reference_sql
from campaignlake.storage.table import Table
from tests.builders import Interrupted, at, day, interrupt
from tests.comparison import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

SCHEMA = build_schema(id=LONG, time=LONG, dt=DATE)


@pytest.fixture
def fragmented(empty_lake) -> Table:
    """Return a table with a large, a small and a null partition, each containing four files."""
    table = empty_lake.table("bronze.things", partition_by="dt", sort_by="time")
    rng = random.Random(4)
    for _ in range(4):
        rows = [
            {
                "id": rng.randrange(900),
                "time": rng.choice([None, rng.randrange(500), rng.randrange(500)]),
                "dt": dt,
            }
            for dt in [day(1)] * 3000 + [day(2), day(2), None]
        ]
        table.append(create_small_dataframe(empty_lake.spark, rows, SCHEMA))
    return table


def assert_clustered(df) -> None:
    columns = [
        pq.ParquetFile(urlparse(path).path).read()["time"] for path in df.inputFiles()
    ]
    times_per_file = sorted(
        (
            [-1 if time is None else time for time in column.to_pylist()]
            for column in columns
        ),
        key=max,
    )
    assert all(file_times == sorted(file_times) for file_times in times_per_file)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(times_per_file))


def test_compaction_clusters_files_and_preserves_rows(fragmented):
    rows_before = collect_rows(fragmented.read())
    target_file_bytes = (
        sum(folder.size for folder in compaction.layout(fragmented)[day(1)]) // 3 + 1
    )
    report_df = compaction.compact_and_report(fragmented, "id", target_file_bytes)
    partition_stats = collect_sorted_values(
        report_df, "dt", "row_count", "files_before", "files_after"
    )
    assert partition_stats == [
        (None, 4, 4, 1),
        (day(1), 12000, 4, 3),
        (day(2), 8, 4, 1),
    ]
    assert_same_rows(collect_rows(fragmented.read()), rows_before)
    assert fragmented.changed_partitions(3) == set()
    assert_clustered(fragmented.read([day(1)]))


def test_compaction_clusters_entire_unpartitioned_sorted_table(empty_lake):
    table = empty_lake.table("governance.log", sort_by="time")
    for step in (1, 20_000, 30_000):
        table.append(
            empty_lake.spark.range(0, 50_000, step, 1).toDF("time"), rebalance=False
        )
    assert compaction.compact(table, target_file_bytes=20_000)
    assert (len(table.read().inputFiles()), table.read().count()) == (3, 50_005)
    assert_clustered(table.read())


def test_compaction_of_many_partitions_shuffles_rows_once(
    empty_lake, monkeypatch, capsys
):
    table = empty_lake.table("bronze.things", partition_by="dt", sort_by="time")
    source_df = empty_lake.spark.range(0, 6000, 1, 2).selectExpr(
        "id", "abs(hash(id)) AS time", "int(id % 60) AS number"
    )
    table.append(
        source_df.select("id", "time", F.date_add(F.lit(day(1)), "number").alias("dt")),
        rebalance=False,
    )
    in_file_order = Table.in_file_order
    monkeypatch.setattr(
        Table, "in_file_order", lambda self, df: df.explain() or in_file_order(self, df)
    )
    assert compaction.compact(table, target_file_bytes=500)
    # The hash-partitioning exchange only shuffles one quantile summary per day.
    exchanges = re.findall(r"- Exchange (\w+)", capsys.readouterr().out)
    assert exchanges == ["shufflepartitionidpassthrough", "hashpartitioning"]
    assert len(table.read().inputFiles()) == 120
    assert_clustered(table.read([day(60)]))


def test_compaction_skips_already_compacted_table(fragmented):
    assert compaction.compact(fragmented)
    assert not compaction.compact(fragmented)


def test_compaction_preserves_large_files_in_unpartitioned_table(empty_lake):
    table = empty_lake.table("governance.log")
    for row_count in (50_000, 1, 1):
        table.append(empty_lake.spark.range(0, row_count, 1, 1))
    large_files = set(table.read(version=0).inputFiles())
    assert compaction.compact(table, target_file_bytes=20_000)
    assert len(set(table.read().inputFiles()) ^ large_files) == 1
    assert table.read().count() == 50_002


def test_interrupted_or_invalid_compaction_leaves_table_unchanged(
    fragmented, monkeypatch
):
    version_before = fragmented.version()
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Table, "publish", interrupt)
        compaction.compact(fragmented)
    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        patch.setattr(
            Table, "in_file_order", lambda _, df: df.withColumn("id", F.col("id") + 1)
        )
        compaction.compact(fragmented)
    assert fragmented.version() == version_before
    assert fragmented.read().count() == 12012


def test_maintenance_expires_old_versions_and_keeps_retained_versions_readable(
    empty_lake,
):
    table = empty_lake.table("bronze.things")
    now = at(40)
    ages = [
        timedelta(hours=900),
        timedelta(hours=720, microseconds=1),
        *[timedelta(hours=h) for h in (720, 9, 8)],
    ]
    for row_id, age in enumerate(ages):
        table.append(
            create_small_dataframe(empty_lake.spark, [{"id": row_id}], SCHEMA),
            at=now - age,
        )

    report_df = run_maintenance(
        empty_lake, [table, empty_lake.table("bronze.unwritten")], now
    )
    assert collect_sorted_values(
        report_df, "version", "operation", "row_count", "expired", "exported"
    ) == [
        (0, "WRITE", 1, True, False),
        (1, "WRITE", 2, True, True),
        (2, "WRITE", 3, False, True),
        (3, "WRITE", 4, False, True),
        (4, "WRITE", 5, False, True),
        (5, "OPTIMIZE", 5, False, True),
    ]
    assert collect_sorted_values(table.read(version=2), "id") == [0, 1, 2]
    with pytest.raises(LookupError, match="retired"):
        table.read(version=1)
    assert find_reclaimable_folders(table) == []

    run_maintenance(
        empty_lake, [table], now + timedelta(hours=2), retention=timedelta(hours=1)
    )
    assert len(find_reclaimable_folders(table)) == 5
    assert table.read().count() == 5
    part_files = Path(history.get_export_path(empty_lake, now.date())).glob("*.json")
    entries = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(entry["version"] for entry in entries) == [2, 3, 4, 5, 6]
    assert list(entries[0]) == ["table", "version", "timestamp", "operation", "user"]


def test_compaction_drill_report_matches_reference_sql(spark, awkward_dir):
    report_df = drills.compact_and_cluster_web_events(spark, awkward_dir)
    expected = run_sql(
        build_reference_sql("campaignlake.plans", "web_deliveries_per_day"), awkward_dir
    )
    assert_same_rows(
        collect_rows(report_df.drop("files_before", "files_after")), expected
    )
    assert all(
        before > after == 1
        for before, after in collect_sorted_values(
            report_df, "files_before", "files_after"
        )
    )
