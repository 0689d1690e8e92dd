"""Evaluate data-quality rules against loads and stored tables, and flag, report or alert on violations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import Feed
from campaignlake.functions.dates import (
    Days,
    day_start,
    date_in_days,
    normalize_run_dates,
)
from campaignlake.functions.text import concat_matching_names
from campaignlake.governance.metrics import log_alert
from campaignlake.operators.joins import stack
from campaignlake.quality.catalog import CAMPAIGN_TABLE, Catalog
from campaignlake.quality.rules import (
    ALERT,
    Freshness,
    NotNull,
    RowRule,
    Rule,
    Tables,
    Unique,
)
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.table import Table


def with_rule_violations(
    df: DataFrame, column: str, rules: Sequence[RowRule], tables: Tables
) -> DataFrame:
    """Add ``column`` with the comma-separated labels of the rules each row violates, or an empty string if none."""
    rules_by_flag = {f"_broken_{index}": rule for index, rule in enumerate(rules)}
    for flag, rule in rules_by_flag.items():
        df = rule.flag(df, flag, tables)
    return df.withColumn(
        column,
        concat_matching_names(
            {rule.label: F.col(flag) for flag, rule in rules_by_flag.items()}
        ),
    ).drop(*rules_by_flag)


def check_rules(
    df: DataFrame, rules: Sequence[Rule], tables: Tables, by: Sequence[str] = ()
) -> DataFrame:
    """Compute (rule, action, rows_checked, violations) for each rule and ``by`` group in a single scan."""
    results = []
    for index, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            df = rule.flag(df, f"_broken_{index}", tables)
            violations = F.count_if(f"_broken_{index}")
        else:
            violations = rule.violations()
        results.append(
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(rule.action).alias("action"),
                F.count("*").alias("rows_checked"),
                violations.alias("violations"),
            )
        )
    return (
        df.groupBy(*by)
        .agg(F.array(*results).alias("results"))
        .select(*by, F.inline("results"))
    )


def run_catalog(lake: Lakehouse, tables: Tables, catalog: Catalog) -> Table:
    """Check every source and write the quality report. Earlier reports remain available as table versions.

    ``tables`` maps names to the source DataFrames and any lookup tables the rules reference.
    """
    source_reports = [
        check_rules(tables[source], rules, tables).select(
            F.lit(source).alias("source_name"), "*"
        )
        for source, rules in catalog.items()
        if rules
    ]
    report_table = lake.table("governance.quality_report")
    report_table.replace(stack(source_reports))
    return report_table


def check_loads(lake: Lakehouse, days: Days) -> Table:
    """Check the records loaded on the given days against the configured rules and write the violation counts."""
    catalog = lake.config.rules
    tables = {
        name: _read_loaded_records(
            lake, lake.config.feed(name), normalize_run_dates(days)
        )
        for name in catalog
    }
    return run_catalog(lake, tables | {CAMPAIGN_TABLE: lake.campaigns.read()}, catalog)


def raise_rule_alerts(lake: Lakehouse, feed: Feed, days: Sequence[date]) -> None:
    """Log an alert for each daily load and each alerting rule it violates.

    Freshness is evaluated at the end of the day, so a load that stops early or is empty counts as stale.
    """
    if not (rules := lake.config.rules_to(ALERT, feed)):
        return
    rules = [
        rule.checked_at("_day_end") if isinstance(rule, Freshness) else rule
        for rule in rules
    ]
    df = _read_loaded_records(lake, feed, days).withColumn(
        "_day_end", day_start(F.date_add("_ingest_date", 1))
    )
    results = check_rules(
        df, rules, {CAMPAIGN_TABLE: lake.campaigns.read()}, by=["_ingest_date"]
    ).collect()
    empty_days = set(days) - {result._ingest_date for result in results}
    for rule_name in {rule.name for rule in rules}:
        failed_days = {
            result._ingest_date
            for result in results
            if result.rule == rule_name and result.violations
        }
        if failed_days := failed_days | (
            empty_days if rule_name == Freshness.name else set()
        ):
            log_alert(
                lake,
                rule_name,
                f"the load breaks the {rule_name} rule",
                sorted(failed_days),
                feed.name,
            )


def check_constraints(lake: Lakehouse, day: date) -> None:
    """Log alerts for null or duplicate keys in the silver tables and the campaign dimension."""
    table_keys = [
        (lake.silver(feed), feed.key) for feed in lake.config.feeds.values()
    ] + [(lake.campaigns, ["campaign_id"])]
    report = stack(
        check_rules(table.read(), [NotNull(key), Unique(key)], {}).withColumn(
            "table", F.lit(table.name)
        )
        for table, key in table_keys
    )
    for failure in report.filter(F.col("violations") > 0).collect():
        log_alert(
            lake,
            "constraint",
            f"{failure.rule} violations: {failure.violations}",
            [day],
            failure.table,
        )


def _read_loaded_records(
    lake: Lakehouse, feed: Feed, days: Sequence[date]
) -> DataFrame:
    """Read all records loaded on the given days, including quarantined records."""
    df = stack([lake.bronze(feed).read(days), lake.quarantine(feed).read()])
    return df.filter(date_in_days(F.col("_ingest_date"), days)).withColumnRenamed(
        "_ingest_ts", "landed_at"
    )
