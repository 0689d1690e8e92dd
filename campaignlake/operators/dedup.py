"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the window group limit both before and after the shuffle, so each task emits at most
    ``n`` rows per key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``, treating nulls as oldest. Null keys compare equal."""
    return top_n_per_key(
        df, key, [F.desc_nulls_last(column) for column in order_by], 1, "_rank"
    ).drop("_rank")
