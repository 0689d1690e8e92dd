"""Data quality rule types. Among row rules, only ``NotNull`` fails on nulls; strings are matched exactly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.dates import HOUR, elapsed_time
from campaignlake.functions.text import concat_matching_names
from campaignlake.operators.joins import lookup_join

MISSING_FIELD = "missing_required_field"
# Actions a load can take when a rule is violated.
QUARANTINE = "quarantine"
FLAG = "flag"
ALERT = "alert"
KEEP_LATEST = "dedupe_keep_latest"

type Tables = Mapping[str, DataFrame]


class RowRule:
    """Base class for rules evaluated on each row independently."""

    name: ClassVar[str]
    actions: ClassVar[tuple[str, ...]] = (QUARANTINE, FLAG, ALERT)
    column: str
    action: str

    @property
    def label(self) -> str:
        """The rule identifier used in flags and quarantine reasons."""
        return f"{self.name}:{self.column}"

    def broken(self) -> Column:
        raise NotImplementedError

    def flag(
        self, df: DataFrame, flag_column: str, tables: Tables | None = None
    ) -> DataFrame:
        """Add a non-null boolean ``flag_column`` that is true where the rule is violated. No rows are dropped."""
        return df.withColumn(flag_column, F.coalesce(self.broken(), F.lit(False)))


class TableRule:
    """Base class for rules evaluated over the whole table."""

    name: ClassVar[str]
    actions: ClassVar[tuple[str, ...]] = (ALERT,)
    action: str

    def violations(self) -> Column:
        """Return an aggregate expression that counts the violations."""
        raise NotImplementedError


type Rule = RowRule | TableRule


@dataclass(frozen=True)
class NotNull(RowRule):
    name: ClassVar[str] = "not_null"
    columns: Sequence[str]
    action: str = QUARANTINE

    @property
    def label(self) -> str:
        return f"{self.name}:{'+'.join(self.columns)}"

    def broken(self) -> Column:
        return reduce(or_, map(F.isnull, self.columns), F.lit(False))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``_quarantine_reason`` (null for valid rows) and ``_missing_columns``."""
        missing_columns = concat_matching_names(
            {name: F.isnull(name) for name in self.columns}
        )
        reason = F.when(self.broken(), MISSING_FIELD)
        return df.withColumns(
            {"_quarantine_reason": reason, "_missing_columns": missing_columns}
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the valid rows unchanged, and the invalid rows with their quarantine reason and missing columns."""
        return df.filter(~self.broken()), self.explain(df.filter(self.broken()))


@dataclass(frozen=True)
class InRange(RowRule):
    """Check that ``column`` is between ``min`` and ``max``, inclusive."""

    name: ClassVar[str] = "range_check"
    column: str
    min: float
    max: float
    action: str = FLAG

    def broken(self) -> Column:
        return ~F.col(self.column).between(self.min, self.max)


@dataclass(frozen=True)
class AllowedValues(RowRule):
    name: ClassVar[str] = "allowed_values"
    column: str
    values: Sequence[str]
    action: str = FLAG

    def broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ForeignKey(RowRule):
    """Check that each value of ``column`` exists in the ``key`` column of ``reference_table``.

    ``key`` defaults to ``column``. Any layer or database prefix on the table name is ignored.
    """

    name: ClassVar[str] = "referential_integrity"
    column: str
    reference_table: str
    key: str | None = None
    action: str = FLAG

    def broken(self) -> Column:
        return F.col(self.column).isNotNull() & F.col("_known").isNull()

    def flag(
        self, df: DataFrame, flag_column: str, tables: Tables | None = None
    ) -> DataFrame:
        reference_df = (tables or {})[self.reference_table.rpartition(".")[2]]
        keys_df = reference_df.select(F.col(self.key or self.column).alias(self.column))
        joined_df = lookup_join(
            df, keys_df.distinct().withColumn("_known", F.lit(True)), [self.column]
        )
        return super().flag(joined_df, flag_column).select(*df.columns, flag_column)


@dataclass(frozen=True)
class Unique(TableRule):
    """Count rows beyond the first per fully non-null key as violations. Silver keeps the latest row per feed key."""

    name: ClassVar[str] = "uniqueness"
    actions: ClassVar[tuple[str, ...]] = (KEEP_LATEST, ALERT)
    columns: Sequence[str]
    action: str = KEEP_LATEST

    def violations(self) -> Column:
        return F.count_if(~NotNull(self.columns).broken()) - F.count_distinct(
            *self.columns
        )


@dataclass(frozen=True)
class Freshness(TableRule):
    """Check that the latest event is at most ``max_lag_hours`` old at check time (default: the latest arrival)."""

    name: ClassVar[str] = "freshness"
    column: str
    max_lag_hours: float
    arrival_column: str = "landed_at"
    action: str = ALERT
    check_column: str | None = None

    def checked_at(self, column: str) -> Self:
        return replace(self, check_column=column)

    def credible_time(self) -> Column:
        """Return the event time, or null if it is after the arrival time, so clock skew cannot mask an outage."""
        return F.when(
            F.col(self.column) <= F.col(self.arrival_column), F.col(self.column)
        )

    def is_stale(self, lag_hours: Column) -> Column:
        return F.coalesce(lag_hours > self.max_lag_hours, F.lit(True))

    def violations(self) -> Column:
        check_time = F.max(self.check_column or self.arrival_column)
        return self.is_stale(
            elapsed_time(F.max(self.credible_time()), check_time, HOUR)
        ).cast("long")
