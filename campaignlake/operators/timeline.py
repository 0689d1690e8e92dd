"""Skew-tolerant running aggregates that avoid processing a key's entire history in one task.

A standard window partitioned by visitor would sort all rows of the busiest visitor in a single task.
Instead, each history is bucketed into time slices. Rows are sorted only within their slice, then
combined with one partial aggregate per preceding slice. The result matches the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from campaignlake.functions.dates import floor_div, to_micros
from campaignlake.operators.joins import stack

# At this width, a hot key with a third of all rows over nine weeks has about 1/27000 of all rows in each slice.
SLICE_WIDTH = timedelta(minutes=10)


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum that is 0 before the first value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda prior, current: F.coalesce(prior, F.lit(0))
        + F.coalesce(current, F.lit(0)),
    )


def running_count(condition: Column) -> RunningAggregate:
    return running_sum(condition.cast("long"))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum. For a struct whose first field is a timestamp, this gives the latest value."""
    return RunningAggregate(value, F.max, F.greatest)


@dataclass(frozen=True)
class Timeline:
    """A sliced window partitioned by non-null ``key`` and ordered by the integer ``position``, then ``ties``."""

    key: Sequence[str]
    position: Column
    slice_width: int
    ties: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        key: Sequence[str],
        time_column: str,
        ties: Sequence[str] = (),
        width: timedelta = SLICE_WIDTH,
    ) -> Self:
        """Create a timeline ordered by a timestamp column."""
        return cls(key, F.unix_micros(time_column), to_micros(width), ties)

    def through(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add each running aggregate over the key's rows up to and including the current row and its ties."""
        return self._run(
            df,
            self._in_slice().rangeBetween(Window.unboundedPreceding, Window.currentRow),
            measures,
        )

    def before(self, df: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add each running aggregate over the key's strictly earlier rows. Any ``ties`` must give a total order."""
        frame_between = (
            self._in_slice().rowsBetween if self.ties else self._in_slice().rangeBetween
        )
        return self._run(df, frame_between(Window.unboundedPreceding, -1), measures)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_slice").orderBy("_position", *self.ties)

    def _run(
        self,
        df: DataFrame,
        slice_window: WindowSpec,
        measures: dict[str, RunningAggregate],
    ) -> DataFrame:
        slice_key = [*self.key, "_slice"]
        sliced = df.withColumns(
            {
                "_position": self.position,
                "_slice": floor_div(self.position, self.slice_width),
            }
        )
        local_aggs = sliced.withColumns(
            {
                name: m.aggregate(m.value).over(slice_window)
                for name, m in measures.items()
            }
        )

        slice_aggs = sliced.groupBy(*slice_key).agg(
            *[m.aggregate(m.value).alias(name) for name, m in measures.items()]
        )
        prior_window = (
            Window.partitionBy(*self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_exprs = {
            f"_carried_{name}": m.aggregate(F.col(name)).over(prior_window)
            for name, m in measures.items()
        }
        prior_aggs = (
            slice_aggs.withColumns(prior_exprs)
            .drop(*measures)
            .dropna(how="all", subset=list(prior_exprs))
        )

        results = {
            name: m.combine(F.col(f"_carried_{name}"), F.col(name))
            for name, m in measures.items()
        }
        return (
            local_aggs.join(prior_aggs, slice_key, "left")
            .withColumns(results)
            .select(*df.columns, *measures)
        )


def with_range_sums(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_column: str,
    sums: dict[str, Column],
    back: timedelta = timedelta(0),
    ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Add ``sums`` over the ``events`` with the same key, from ``back`` before each row to ``ahead`` after it.

    Both bounds are inclusive. A range join would produce every pair of rows for a hot key. Instead,
    each event emits a positive delta when it enters the range and a negative delta when it leaves,
    and a running sum of those deltas gives the total for each row.
    """

    def build_delta(offset: int, sign: int) -> Column:
        signed_values = [
            (value * sign).alias(f"_{name}") for name, value in sums.items()
        ]
        return F.struct(
            (F.unix_micros(time_column) + offset).alias("_at"), *signed_values
        )

    deltas = events.select(
        *key,
        F.inline(
            F.array(
                build_delta(-to_micros(ahead), 1), build_delta(to_micros(back) + 1, -1)
            )
        ),
    )
    query_rows = df.withColumns(
        {"_at": F.unix_micros(time_column), "_asks": F.lit(True)}
    )
    running_totals = Timeline(key, F.col("_at"), to_micros(SLICE_WIDTH)).through(
        stack([query_rows, deltas]),
        **{name: running_sum(F.col(f"_{name}")) for name in sums},
    )
    return running_totals.filter("_asks").select(*df.columns, *sums)
