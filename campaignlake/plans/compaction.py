"""Compact small files into fewer, larger files, clustered by the table's sort column."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from itertools import accumulate
from math import ceil
from operator import le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.dates import date_in_days
from campaignlake.functions.numbers import fingerprint
from campaignlake.operators.joins import stack
from campaignlake.schemas import (
    DATE,
    INT,
    LONG,
    TIMESTAMP,
    build_schema,
    create_small_dataframe,
)
from campaignlake.storage.files import list_files
from campaignlake.storage.table import (
    COMPACTION_OPERATION,
    Partitions,
    Table,
    partition_of,
)

TARGET_FILE_BYTES = 128 * 2**20

_COMPACTION_LABEL = "compacted"
_QUANTILES_PER_FILE = 4


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the original rows. The new files are not published."""


@dataclass(frozen=True)
class FolderStats:
    """File count and total size in bytes for one of a table's data folders."""

    name: str
    files: int
    size: int


def layout(
    table: Table, partitions: Partitions | None = None
) -> dict[date | None, list[FolderStats]]:
    """Return folder statistics for each partition, based on Spark's file listing."""
    folder_names = [
        name
        for name in table.version().folders
        if partitions is None or partition_of(name) in partitions
    ]
    stats_by_partition = defaultdict(list)
    if folder_names:
        files_df = list_files(
            table.spark, *(f"{table.path}/data/{name}" for name in folder_names)
        )
        stats_df = files_df.groupBy(F.regexp_extract("path", "^.*/(write=.*)/", 1)).agg(
            F.count("*"), F.sum("length")
        )
        for name, *stats in stats_df.collect():
            stats_by_partition[partition_of(name)].append(FolderStats(name, *stats))
    return dict(stats_by_partition)


def compact(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    partitions: Partitions | None = None,
    at: datetime | None = None,
) -> bool:
    """Compact the partitions that need it and return whether any files were rewritten.

    A partition's file count never increases. If the table has a sort column (temporal or numeric), each
    file is sorted by it and file ranges overlap only at their boundaries. The new files are validated
    against the originals and then published atomically, so an interrupted run cannot lose data.
    """
    base_version = table.version()
    old_folders = []
    target_file_counts = {}
    for partition, folders in layout(table, partitions).items():
        if selected_folders := _select_folders_to_compact(
            table, folders, target_file_bytes
        ):
            old_folders += [folder.name for folder in selected_folders]
            target_file_counts[partition] = _target_file_count(
                selected_folders, target_file_bytes
            )
    if not old_folders:
        return False
    original_df = table.scan(old_folders, table.stored_schema()).drop("write")
    new_folders = table.write_folders(
        _cluster_rows(table, original_df, target_file_counts), _COMPACTION_LABEL
    )
    _require_same_rows(
        original_df, table.scan(new_folders, original_df.schema).drop("write")
    )
    table.publish(
        base_version,
        sorted(set(base_version.folders) - set(old_folders)) + new_folders,
        COMPACTION_OPERATION,
        at=at,
    )
    return True


def compact_and_report(
    table: Table, id_column: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a partitioned, sorted table and report row counts, distinct IDs, ranges and file counts per partition."""
    layout_before = layout(table)
    compact(table, target_file_bytes)
    date_col = table.partition_by
    sort_col = table.sort_by
    file_counts = [
        {
            date_col: partition,
            "files_before": _files(layout_before[partition]),
            "files_after": _files(folders),
        }
        for partition, folders in layout(table).items()
    ]
    files_df = create_small_dataframe(
        table.spark,
        file_counts,
        build_schema(**{date_col: DATE}, files_before=LONG, files_after=LONG),
    )
    stats_df = (
        table.read()
        .groupBy(date_col)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("distinct_ids"),
            F.min(sort_col).alias(f"min_{sort_col}"),
            F.max(sort_col).alias(f"max_{sort_col}"),
        )
    )
    return stats_df.join(
        files_df, stats_df[date_col].eqNullSafe(files_df[date_col])
    ).drop(files_df[date_col])


def _files(folders: list[FolderStats]) -> int:
    return sum(folder.files for folder in folders)


def _target_file_count(folders: list[FolderStats], target_file_bytes: int) -> int:
    return min(
        _files(folders),
        ceil(sum(folder.size for folder in folders) / target_file_bytes),
    )


def _select_folders_to_compact(
    table: Table, folders: list[FolderStats], target_file_bytes: int
) -> list[FolderStats]:
    """Return the folders to rewrite. Only unpartitioned, unsorted tables skip individual folders with large files."""
    if table.partition_by is None and table.sort_by is None:
        folders = [
            folder
            for folder in folders
            if folder.size < folder.files * target_file_bytes / 2
        ]
    is_clustered = len(folders) == 1 and folders[0].name.startswith(
        f"write={_COMPACTION_LABEL}"
    )
    is_compacted = is_clustered and _files(folders) == _target_file_count(
        folders, target_file_bytes
    )
    return [] if _files(folders) <= 1 or is_compacted else folders


def _cluster_rows(
    table: Table, df: DataFrame, target_file_counts: dict[date | None, int]
) -> DataFrame:
    """Range-partition rows into one task per output file, using a single shuffle for all table partitions.

    One aggregation over the sort column computes the file boundaries for every partition that needs
    multiple files. The result has only one value per file, so it is broadcast.
    """
    date_col = (
        F.col(table.partition_by) if table.partition_by else F.lit(None).cast("date")
    )
    keyed_df = df.withColumns(
        {
            "_day": date_col,
            "_order": _numeric_sort_key(table, df),
            "_place": F.col("_metadata.row_index"),
        }
    )
    task_offsets = accumulate(target_file_counts.values(), initial=0)
    file_plan = [
        {"_of": day, "_files": count, "_first": next(task_offsets)}
        for day, count in target_file_counts.items()
    ]
    file_plan = create_small_dataframe(
        table.spark, file_plan, build_schema(_of=DATE, _files=INT, _first=INT)
    )

    multi_file_days = [day for day, count in target_file_counts.items() if count > 1]
    max_files = max(target_file_counts.values())
    num_quantiles = _QUANTILES_PER_FILE * max_files
    probabilities = ", ".join(f"{i / num_quantiles}D" for i in range(num_quantiles))
    quantiles_df = (
        keyed_df.filter(
            date_in_days(date_col, filter(None, multi_file_days))
            | date_col.isNull() & F.lit(None in multi_file_days)
        )
        .groupBy("_day")
        .agg(
            F.expr(
                f"percentile_approx(_order, array({probabilities}), {max(10_000, 10 * num_quantiles)}) AS _quantiles"
            )
        )
    )
    bounds_expr = f"transform(sequence(1, _files), file -> get(_quantiles, int(file * {num_quantiles}L div _files))) AS _bounds"
    join_condition = F.expr("_day <=> _of")
    file_plan = file_plan.join(quantiles_df, join_condition, "left").selectExpr(
        "_of", "_first", bounds_expr
    )

    # Two binary searches find the first and last candidate file. A skewed value that is a boundary spans several files.
    bucketed_df = keyed_df.join(F.broadcast(file_plan), join_condition).withColumns(
        {"_low": F.lit(0), "_high": F.lit(0)}
    )
    for stride in (1 << power for power in reversed(range(max_files.bit_length()))):
        for name, compare in (("_low", lt), ("_high", le)):
            should_advance = compare(
                F.get("_bounds", F.col(name) + stride - 1), F.col("_order")
            )
            bucketed_df = bucketed_df.withColumn(
                name, F.col(name) + F.when(should_advance, stride).otherwise(0)
            )
    assigned_df = bucketed_df.withColumn(
        "_task", F.expr("_first + _low + pmod(hash(_place), _high - _low + 1)")
    )
    repartitioned_df = assigned_df.select(*df.columns, "_task").repartitionById(
        sum(target_file_counts.values()), "_task"
    )
    return table.in_file_order(repartitioned_df.drop("_task"))


def _numeric_sort_key(table: Table, df: DataFrame) -> Column:
    """Return a numeric key that preserves the order of the table's sort column, with nulls first."""
    if table.sort_by is None:
        return F.lit(0)
    to_numeric = {TIMESTAMP: F.unix_micros, DATE: F.unix_date}.get(
        df.schema[table.sort_by].dataType, F.col
    )
    return F.coalesce(to_numeric(table.sort_by), F.lit(-(1 << 63)))


def _require_same_rows(original_df: DataFrame, rewritten_df: DataFrame) -> None:
    """Validate that row counts and row hash sums match. This requires a scan but does not shuffle rows."""
    sign = F.col("_sign")
    signed_df = stack(
        [
            original_df.withColumn("_sign", F.lit(1)),
            rewritten_df.withColumn("_sign", F.lit(-1)),
        ]
    )
    differences = signed_df.agg(
        F.sum(sign),
        F.sum(fingerprint(original_df.columns).cast("decimal(20,0)") * sign),
    ).first()
    if any(differences):
        raise CompactionError(
            f"compaction would change rows; the count differs by {differences[0]}"
        )
