"""Keyed merges and upserts. Shuffle volume scales with the size of the changes, not the size of the table."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.numbers import fingerprint
from campaignlake.operators.bloom import build_bloom_filter
from campaignlake.operators.joins import lookup_join, stack
from campaignlake.storage.scratch import materialize
from campaignlake.storage.table import Table

# While rows are combined, this column is true for incoming rows and null for existing rows.
INCOMING_COLUMN = "_incoming"


def count_rows_by_partition(table: Table, df: DataFrame) -> dict[date | None, int]:
    """Count the rows of ``df`` per partition of ``table``. Partitions are dates, so the collected result is small."""
    return dict(
        df.groupBy(table.partition_by or F.lit(None).cast("date")).count().collect()
    )


def merge(
    table: Table,
    changes: DataFrame,
    key_columns: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    *,
    moves: bool = False,
    meets: Column | None = None,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Merge ``changes`` into ``table``, creating it on first use.

    ``combine`` reduces rows to those to keep, for example the latest per key. An existing row matches
    a change if their ``key_columns`` are equal and they satisfy ``meets``, an optional join condition
    on the aliases ``stored`` and ``change``. Set ``moves`` if matching rows may be in different
    partitions; the key columns of all partitions are then scanned.

    Only partitions with a matched row are rewritten; insert-only partitions keep their files.
    Only existing rows that pass a Bloom filter of the incoming keys are shuffled and combined with the
    changes; the rest are copied without a shuffle. An unpartitioned table is combined in full.
    """
    base, columns = table.version(), changes.columns

    def combine_rows(incoming: DataFrame, *existing: DataFrame) -> DataFrame:
        return combine(
            stack([*existing, incoming.withColumn(INCOMING_COLUMN, F.lit(True))])
        ).select(*columns)

    if not base.folders:
        table.replace(
            combine_rows(changes), operation="CREATE TABLE", marks=marks, base=base
        )
        return
    if table.partition_by is None:
        table.replace(
            combine_rows(changes, table.read()),
            operation="MERGE",
            marks=marks,
            base=base,
        )
        return
    changes = materialize(combine_rows(changes))
    incoming_counts = count_rows_by_partition(table, changes)
    if not incoming_counts:
        return
    might_match = build_bloom_filter(
        changes, key_columns, sum(incoming_counts.values())
    )

    # Join on a hash of the key. A collision only causes an unnecessary partition rewrite.
    candidates = table.read(None if moves else incoming_counts).filter(might_match)
    target, source = (
        df.withColumn("_key", fingerprint(key_columns)) for df in (candidates, changes)
    )
    conditions = [
        F.expr("stored._key = change._key"),
        F.lit(True) if meets is None else meets,
    ]
    matched_partitions = count_rows_by_partition(
        table,
        target.alias("stored").join(source.alias("change"), conditions, "left_semi"),
    )
    merged = table.balanced(changes)
    if matched_partitions:
        existing = table.read(matched_partitions)
        merged = stack(
            [
                existing.filter(~might_match),
                table.balanced(combine_rows(changes, existing.filter(might_match))),
            ]
        )
    table.swap(base, matched_partitions, merged, "MERGE", marks)


def upsert(
    table: Table,
    records: DataFrame,
    key_columns: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame],
    deduplicate: Callable[[DataFrame], DataFrame],
    *,
    moves: bool = False,
    marks: Mapping[str, int] | None = None,
) -> None:
    """Upsert into a partitioned table. Like ``merge``, but ``deduplicate`` keeps one unmodified row per key.

    Unique keys need no deduplication, so only key hashes are shuffled to find duplicates, and all other
    records are shuffled once, to their partition. ``records`` must contain the key and partition
    columns and be deterministic across reads; ``enrich`` adds the remaining columns.
    """
    base = table.version()
    key_hash = fingerprint(key_columns).alias("_key")
    keys = records.select(key_hash)
    if base.folders:
        incoming_counts = count_rows_by_partition(table, records)
        if not incoming_counts:
            return
        candidates = table.read(None if moves else incoming_counts)
        candidates = candidates.filter(
            build_bloom_filter(records, key_columns, sum(incoming_counts.values()))
        )
        candidate_keys = materialize(candidates.select(key_hash, table.partition_by))
        keys = keys.union(candidate_keys.select("_key"))
    duplicate_keys = materialize(
        keys.groupBy("_key").count().filter("count > 1").select("_key")
    )
    might_be_duplicate = (
        build_bloom_filter(duplicate_keys, ["_key"], duplicate_count)
        if (duplicate_count := duplicate_keys.count())
        else F.lit(False)
    )
    matched_partitions = (
        count_rows_by_partition(
            table, candidate_keys.join(duplicate_keys, "_key", "left_semi")
        )
        if base.folders and duplicate_count
        else {}
    )

    def split_possible_duplicates(df: DataFrame) -> list[DataFrame]:
        return [
            df.select("*", key_hash).filter(condition).select(*df.columns)
            for condition in (~might_be_duplicate, might_be_duplicate)
        ]

    inserts, incoming = map(enrich, split_possible_duplicates(records))
    unchanged, existing = split_possible_duplicates(table.read(matched_partitions))
    deduplicated = deduplicate(
        stack([existing, incoming.withColumn(INCOMING_COLUMN, F.lit(True))])
    ).select(*inserts.columns)
    merged = table.balanced(inserts.union(deduplicated))
    operation = "MERGE" if base.folders else "CREATE TABLE"
    table.swap(
        base,
        matched_partitions,
        stack([unchanged, merged]) if matched_partitions else merged,
        operation,
        marks,
    )


def filter_new_rows(
    existing: DataFrame,
    incoming: DataFrame,
    position_columns: Sequence[str],
    content_columns: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that are not in ``existing`` with equal content at the same non-null position.

    Appending only these makes retries idempotent, while rows corrected at the source are still ingested.
    """
    existing_hashes = existing.select(
        *position_columns, fingerprint(content_columns).alias("_content")
    ).distinct()
    new_rows = lookup_join(
        incoming.withColumn("_content", fingerprint(content_columns)),
        existing_hashes,
        [*position_columns, "_content"],
        "left_anti",
    )
    return new_rows.select(*incoming.columns)
