"""Weekly table maintenance: compact every table, expire old versions and export recent history."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.numbers import total
from campaignlake.governance.history import (
    RETENTION,
    find_expired_versions,
    export_history,
    get_recent_commits,
)
from campaignlake.operators.joins import stack
from campaignlake.plans.compaction import TARGET_FILE_BYTES, compact
from campaignlake.session import run_concurrently
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.scratch import materialize
from campaignlake.storage.table import COMPACTION_OPERATION, NULL_PARTITION, Table

_VERSION_KEY = ["table_name", "version"]


def run_maintenance(
    lake: Lakehouse,
    tables: Sequence[Table],
    now: datetime,
    retention: timedelta = RETENTION,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Run maintenance on ``tables`` as of ``now`` and report on each version that was not already retired.

    The report includes each version's commit metadata, its ``row_count``, whether it ``expired`` in
    this run, and whether it was ``exported`` for auditing.
    """
    if not tables:
        raise ValueError("there are no tables to maintain")

    def optimize_table(table: Table) -> None:
        base_version = table.version()
        if base_version.folders and not compact(table, target_file_bytes, at=now):
            # The table is already compacted. Publish a no-op commit so its history still records the maintenance run.
            table.publish(
                base_version, base_version.folders, COMPACTION_OPERATION, at=now
            )

    run_concurrently(lake.spark, optimize_table, tables)
    commits_df = materialize(
        stack(run_concurrently(lake.spark, _get_readable_versions, tables))
    )
    export_history(
        lake, stack(table.history() for table in tables), now.astimezone(UTC).date()
    )

    expired_df = find_expired_versions(commits_df, now, retention).select(*_VERSION_KEY)
    # Safe to collect: these are only the version numbers that expired since the last run, not table rows.
    versions_to_retire = dict(
        expired_df.groupBy("table_name").agg(F.collect_list("version")).collect()
    )
    for table in tables:
        table.retire(versions_to_retire.get(table.name, ()))

    return (
        commits_df.join(
            expired_df.withColumn("expired", F.lit(True)), _VERSION_KEY, "left"
        )
        .join(
            get_recent_commits(commits_df).select(
                *_VERSION_KEY, F.lit(True).alias("exported")
            ),
            _VERSION_KEY,
            "left",
        )
        .select(
            *_VERSION_KEY,
            "operation",
            "committed_at",
            "row_count",
            "expired",
            "exported",
        )
        .fillna(False)
    )


def find_reclaimable_folders(table: Table) -> list[str]:
    """Return the folders referenced only by retired versions. The storage owner is responsible for deleting them."""
    folder_refs_df = table.history().select(
        F.explode("folders").alias("folder"), _is_retired(table).alias("retired")
    )
    unused_df = (
        folder_refs_df.groupBy("folder")
        .agg(F.every("retired").alias("unused"))
        .filter("unused")
    )
    return sorted(f"{table.path}/data/{row.folder}" for row in unused_df.collect())


def _is_retired(table: Table) -> Column:
    return F.col("version").isin(list(table.retired()))


def _get_readable_versions(table: Table) -> DataFrame:
    """Return the non-retired versions with their row counts. Folders shared between versions are scanned only once."""
    history_df = table.history().filter(~_is_retired(table)).drop("input_tables")
    commit_cols = [name for name in history_df.columns if name != "folders"]
    folders = [
        folder
        for (folder,) in history_df.select(F.explode("folders")).distinct().collect()
    ]
    if not folders:
        return history_df.select(*commit_cols, F.lit(0).cast("long").alias("row_count"))
    folder_col = F.concat(F.lit("write="), "write")
    if table.partition_by:
        partition_value = F.coalesce(
            F.col(table.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        folder_col = F.concat(
            folder_col, F.lit(f"/{table.partition_by}="), partition_value
        )
    counts_df = (
        table.scan(sorted(folders), table.stored_schema())
        .groupBy(folder_col.alias("folder"))
        .count()
    )
    joined_df = history_df.select(
        *commit_cols, F.explode_outer("folders").alias("folder")
    ).join(counts_df, "folder", "left")
    return joined_df.groupBy(*commit_cols).agg(total("count").alias("row_count"))
