"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to a fact table whose join key may be skewed.

    No broadcast is forced: Spark broadcasts ``lookup_df`` if it is below the session's threshold,
    and otherwise shuffles and splits the skewed fact partitions. This skew join optimisation requires
    that both sides are shuffled specifically for this join and that nothing downstream relies on the
    output partitioning, so an aggregation on the same key before or after would disable it. Adding
    the key's hash to the join key gives the join its own partitioning, so the optimisation always applies.
    """
    key_hash = F.xxhash64(*key)
    joined = fact_df.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *key], how
    )
    return joined.drop("_digest")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Unioning measures and summing them takes one shuffle, whereas outer joins would take one per DataFrame.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
