"""Exact quantiles of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.joins import lookup_join
from campaignlake.operators.timeline import Timeline, running_sum
from campaignlake.storage.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    quantiles: dict[str, float],
    slice_width: int,
) -> DataFrame:
    """Compute ``size``, ``mean`` and linearly interpolated ``quantiles`` of an integer column per non-null key.

    Spark's built-in ``percentile`` collects all of a group's values in one task. This function counts
    the occurrences of each distinct value instead, then ranks the values with a running sum over
    slices of ``slice_width``.
    """
    value_counts = materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(*key, column)
        .agg(F.count("*").alias("_copies"))
    )
    group_sizes = value_counts.groupBy(*key).agg(F.sum("_copies").alias("size"))
    ranked = Timeline(key, F.col(column), slice_width).through(
        value_counts, _through=running_sum(F.col("_copies"))
    )
    value = F.col(column).cast("double")

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_through") > rank, value))

    def interpolate_quantile(quantile: float) -> Column:
        fractional_rank = (F.col("size") - 1) * quantile
        lower = get_value_at_rank(F.floor(fractional_rank))
        upper = get_value_at_rank(F.ceil(fractional_rank))
        return lower + (upper - lower) * (fractional_rank - F.floor(fractional_rank))

    return (
        lookup_join(ranked, group_sizes, key)
        .groupBy(*key, "size")
        .agg(
            (F.sum(value * F.col("_copies")) / F.col("size")).alias("mean"),
            *[
                interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )
