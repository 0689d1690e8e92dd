"""Sums, ratios and hashes that handle nulls and zeros safely."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def per_unit(numerator: str, denominator: str) -> Column:
    """Divide ``numerator`` by ``denominator``, treating a denominator that is null or below 1 as 1."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash for comparing wide rows for equality.

    Spark's hash skips nulls, so null flags are hashed too: ('a', null) differs from (null, 'a').
    """
    return F.xxhash64(*columns, *[F.isnull(name) for name in columns])
