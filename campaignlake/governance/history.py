"""Version retention and audit exports based on a commit log such as ``Table.history()``."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.dates import HOUR, WEEK, elapsed_time, timestamp_literal
from campaignlake.operators.dedup import top_n_per_key
from campaignlake.operators.joins import lookup_join
from campaignlake.schemas import LONG, TEXT, TIMESTAMP, build_schema
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.table import COMPACTION_OPERATION

# Version retention period required for compliance, and the number of commits per table exported for auditors.
RETENTION = timedelta(hours=720)
EXPORTED_VERSIONS = 5

_EXPORTED_COLUMNS = ("table_name", "version", "committed_at", "operation", "user_name")
_EXPORT_SCHEMA = build_schema(
    table=TEXT, version=LONG, timestamp=TIMESTAMP, operation=TEXT, user=TEXT
)
_EXPORT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def find_expired_versions(
    commits_df: DataFrame, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Return the versions older than ``retention``. A table's latest version never expires."""
    latest_versions_df = commits_df.groupBy("table_name").agg(
        F.max("version").alias("highest")
    )
    past_retention_df = commits_df.filter(
        F.col("committed_at") < timestamp_literal(now - retention)
    )
    age_hours = elapsed_time("committed_at", timestamp_literal(now), HOUR)
    return (
        lookup_join(past_retention_df, latest_versions_df, ["table_name"], "inner")
        .filter(F.col("version") < F.col("highest"))
        .select(
            "table_name",
            "version",
            "committed_at",
            "operation",
            age_hours.alias("age_hours"),
        )
    )


def get_recent_commits(
    commits_df: DataFrame, limit: int = EXPORTED_VERSIONS
) -> DataFrame:
    """Return the latest ``limit`` commits per table, ranked by ``recency`` (1 is the current version)."""
    return top_n_per_key(
        commits_df.select(*_EXPORTED_COLUMNS),
        ["table_name"],
        [F.desc("version")],
        limit,
        "recency",
    )


def is_data_change() -> Column:
    """Return whether a commit may change table data, which excludes compaction and vacuum."""
    return ~F.col("operation").isin(COMPACTION_OPERATION, "VACUUM")


def compute_compaction_backlog(
    commits_df: DataFrame, now: datetime, interval: timedelta = WEEK
) -> DataFrame:
    """Count each table's writes since its last compaction, flagging ``overdue`` if any is older than ``interval``."""
    compactions_df = commits_df.filter(F.col("operation") == COMPACTION_OPERATION)
    last_compaction_df = compactions_df.groupBy("table_name").agg(
        F.max("version").alias("last_compaction")
    )
    is_pending = is_data_change() & F.coalesce(
        F.col("version") > F.col("last_compaction"), F.lit(True)
    )
    return (
        lookup_join(commits_df, last_compaction_df, ["table_name"])
        .groupBy("table_name", "last_compaction")
        .agg(
            F.count_if(is_pending).alias("writes_since"),
            F.min(F.when(is_pending, F.col("committed_at"))).alias("oldest_write"),
        )
        .withColumn(
            "overdue",
            F.coalesce(
                F.col("oldest_write") < timestamp_literal(now - interval), F.lit(False)
            ),
        )
    )


def export_history(lake: Lakehouse, commits_df: DataFrame, export_date: date) -> None:
    """Export each table's recent commits as JSON Lines for auditors, overwriting any export for the same date."""
    export_df = (
        get_recent_commits(commits_df).drop("recency").toDF(*_EXPORT_SCHEMA.names)
    )
    export_df.write.mode("overwrite").options(**_EXPORT_OPTIONS).json(
        get_export_path(lake, export_date)
    )


def read_export(lake: Lakehouse, export_date: date) -> DataFrame:
    """Read a history export and restore the commit log's column names."""
    export_df = (
        lake.spark.read.schema(_EXPORT_SCHEMA)
        .options(**_EXPORT_OPTIONS)
        .json(get_export_path(lake, export_date))
    )
    return export_df.toDF(*_EXPORTED_COLUMNS)


def get_export_path(lake: Lakehouse, export_date: date) -> str:
    return lake.folder("exports", "table_history", export_date.isoformat())
