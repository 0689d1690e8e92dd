"""Bronze layer: all delivered records, typed and with audit columns that identify their source.

Malformed lines go to the feed's bad records table. Records that lack a required field or violate
a quarantine rule go to its quarantine table. Writes to all three tables are idempotent.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import Feed
from campaignlake.functions.dates import Days, date_in_days, normalize_run_dates
from campaignlake.governance.audit import RowCounts
from campaignlake.governance.metrics import (
    WHOLE_DAY,
    LoadCounts,
    log_run_metrics,
    log_alert,
)
from campaignlake.operators.joins import stack
from campaignlake.quality.catalog import CAMPAIGN_TABLE
from campaignlake.quality.checks import with_rule_violations
from campaignlake.quality.rules import QUARANTINE, NotNull
from campaignlake.session import run_concurrently
from campaignlake.sources.landing import with_line_numbers, scan_days
from campaignlake.sources.records import is_record, parse_lines
from campaignlake.storage.lakehouse import AUDIT_COLUMNS, Lakehouse
from campaignlake.storage.merge import filter_new_rows
from campaignlake.storage.table import Table

POSITION_COLUMNS = ("_ingest_date", "_source_file", "_source_row")


def load_files(lake: Lakehouse, feed: Feed, days: Days) -> RowCounts:
    """Load the landing files for the given days, reading and parsing each line once."""
    days = normalize_run_dates(days)
    parsed = parse_lines(
        scan_days(lake.spark, lake.landing(feed), days), feed
    ).persist()
    try:
        return load(
            lake, feed, *split_lines(with_line_numbers(parsed), feed), days=days
        )
    finally:
        parsed.unpersist()


def load(
    lake: Lakehouse,
    feed: Feed,
    records: DataFrame,
    malformed: DataFrame | None = None,
    days: Sequence[date] = (),
    portion: str = WHOLE_DAY,
) -> RowCounts:
    """Route records with audit columns to bronze or quarantine, log metrics, and return valid row counts per day.

    Expected ``days`` with no data are logged with zero counts. If the records are only part of the
    feed's data for their days, identify that part with ``portion`` so its counts are recorded
    alongside those of the other portions.
    """
    validated = validate_records(lake, feed, records)
    counts = {day: LoadCounts(feed.name, day) for day in days} | count_by_day(
        feed, validated, malformed
    )
    valid, quarantined = split_valid_and_quarantined(validated)
    writes = [
        (lake.bronze(feed), valid, any(count.rows_clean for count in counts.values())),
        (
            lake.quarantine(feed),
            quarantined,
            any(count.rows_quarantined for count in counts.values()),
        ),
        (
            lake.bad_records(feed),
            malformed,
            any(count.rows_malformed for count in counts.values()),
        ),
    ]
    non_empty_writes = [
        (table, df, list(counts)) for table, df, has_rows in writes if has_rows
    ]
    run_concurrently(
        lake.spark, lambda write_args: append_idempotent(*write_args), non_empty_writes
    )
    log_run_metrics(lake, "bronze", counts.values(), portion)
    return {day: count.rows_clean for day, count in counts.items()}


def validate_records(lake: Lakehouse, feed: Feed, records: DataFrame) -> DataFrame:
    """Add ``_quarantine_reason`` (null for valid records) and ``_missing_columns``."""
    rules = lake.config.rules_to(QUARANTINE, feed)
    not_null_columns = (
        name for rule in rules if isinstance(rule, NotNull) for name in rule.columns
    )
    validated = NotNull(
        list(dict.fromkeys([*feed.required, *not_null_columns]))
    ).explain(records)
    if other_rules := [rule for rule in rules if not isinstance(rule, NotNull)]:
        validated = with_rule_violations(
            validated, "_broken", other_rules, {CAMPAIGN_TABLE: lake.campaigns.read()}
        )
        reason = F.coalesce("_quarantine_reason", F.nullif("_broken", F.lit("")))
        validated = validated.withColumn("_quarantine_reason", reason).drop("_broken")
    return validated


def split_valid_and_quarantined(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid records, without the validation columns, and quarantined records with their reason."""
    is_valid = F.isnull("_quarantine_reason")
    return validated.filter(is_valid).drop(
        "_quarantine_reason", "_missing_columns"
    ), validated.filter(~is_valid)


def count_by_day(
    feed: Feed, validated: DataFrame, malformed: DataFrame | None = None
) -> dict[date, LoadCounts]:
    """Compute load counts for each ingest date with validated records or malformed lines, in one aggregation."""
    outcomes = [
        validated.select(
            "_ingest_date", F.isnotnull("_quarantine_reason").alias("quarantined")
        )
    ]
    if malformed is not None:
        outcomes.append(malformed.select("_ingest_date"))
    daily_counts = (
        stack(outcomes)
        .groupBy(F.col("_ingest_date").alias("dt"))
        .agg(
            F.count("quarantined").alias("rows_in"),
            F.count_if("quarantined").alias("rows_quarantined"),
            F.count_if(F.isnull("quarantined")).alias("rows_malformed"),
        )
    )
    return {
        row.dt: LoadCounts(feed.name, **row.asDict()) for row in daily_counts.collect()
    }


def quarantine(lake: Lakehouse, feed: Feed, records: DataFrame) -> DataFrame:
    """Write any invalid records to quarantine and return the valid ones. Records must have audit columns."""
    valid, quarantined = split_valid_and_quarantined(
        validate_records(lake, feed, records)
    )
    if not quarantined.isEmpty():
        append_idempotent(lake.quarantine(feed), quarantined)
    return valid


def quarantine_misplaced_lines(
    lake: Lakehouse, feed: Feed, lines: DataFrame
) -> DataFrame:
    """Write numbered lines from files outside a date partition to bad records, with an alert, and return the rest."""
    misplaced = lines.filter(F.col("dt").isNull())
    line_count, example_file = misplaced.agg(F.count("*"), F.min("file_name")).first()
    if line_count:
        df_with_audit = with_audit_columns(
            misplaced, feed.name, F.col("file_name"), F.col("line_no")
        )
        table = lake.bad_records(feed)
        append_idempotent(
            table,
            df_with_audit.withColumn("reason", F.lit("misplaced")).select(
                *table.schema.names
            ),
        )
        message = f"{line_count} lines lie outside a dt=<date> folder, such as those of {example_file}"
        log_alert(lake, "misplaced_file", message, [None], feed.name)
    return lines.filter(F.col("dt").isNotNull())


def append_idempotent(
    table: Table, df: DataFrame, days: Sequence[date] | None = None
) -> None:
    """Append rows not already written by an earlier attempt. Pass ``days`` to limit that check to those dates."""
    existing_partitions = table.partitions()
    if days is not None and table.partition_by:
        existing_partitions &= set(days)
    if existing_partitions:
        existing = (
            table.read()
            if days is None
            else table.read(days).filter(date_in_days(F.col("_ingest_date"), days))
        )
        df = filter_new_rows(
            existing,
            df,
            POSITION_COLUMNS[1:],
            [name for name in df.columns if name != "_ingest_ts"],
        )
    table.append(df)


def split_lines(parsed: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split numbered, parsed lines into records and malformed lines with audit columns, dropping blanks and headers."""
    lines = with_audit_columns(
        parsed.filter(is_record(feed)), feed.name, F.col("file_name"), F.col("line_no")
    )
    return (
        lines.filter(F.col("reason").isNull()).select(
            *feed.fields, *AUDIT_COLUMNS.names
        ),
        lines.filter(F.col("reason").isNotNull()).select(
            "line", "reason", *AUDIT_COLUMNS.names
        ),
    )


def stamp_deliveries(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Add audit columns to table-sourced records, using the feed name as source file and ``arrival_no`` as row."""
    df_with_audit = with_audit_columns(
        deliveries, feed.name, F.lit(feed.name), F.col("arrival_no"), F.col("landed_at")
    )
    return df_with_audit.select(*feed.fields, *AUDIT_COLUMNS.names)


def with_audit_columns(
    df: DataFrame,
    source_name: str,
    source_file: Column,
    source_row: Column,
    ingest_ts: Column | None = None,
) -> DataFrame:
    """Add ``AUDIT_COLUMNS``, taking the ingest date from the ``dt`` column."""
    return df.withColumns(
        {
            "_ingest_ts": F.lit(datetime.now(UTC)) if ingest_ts is None else ingest_ts,
            "_ingest_date": F.col("dt"),
            "_source_file": source_file,
            "_source_row": source_row.cast("long"),
            "_run_id": F.concat(F.lit(f"{source_name}-"), F.col("dt").cast("string")),
        }
    )
