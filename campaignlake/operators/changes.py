"""Change detection between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.text import concat_matching_names


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows added or removed between two snapshots, using null-safe equality and a single shuffle.

    ``side`` is 'added' or 'removed'; ``copies`` is the number of identical rows added or removed.
    """
    signed = old_df.withColumn("_sign", F.lit(-1)).unionByName(
        new_df.withColumn("_sign", F.lit(1))
    )
    net_counts = (
        signed.groupBy(*new_df.columns)
        .agg(F.sum("_sign").alias("_net"))
        .filter(F.col("_net") != 0)
    )
    side = F.when(F.col("_net") > 0, "added").otherwise("removed")
    return net_counts.select(
        side.alias("side"), *new_df.columns, F.abs("_net").alias("copies")
    )


def compare_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Compare two snapshots by key. Each must have unique, non-null keys.

    The result contains the key; the structs ``old`` and ``new``, null where a snapshot lacks the key;
    ``change``, one of 'inserted', 'deleted', 'updated' or 'unchanged'; and, for updates,
    ``changed_columns``. Value comparisons are null-safe.
    """
    old_values = F.col("old")
    new_values = F.col("new")
    joined = old_df.select(*key, F.struct(*value_columns).alias("old")).join(
        new_df.select(*key, F.struct(*value_columns).alias("new")), list(key), "full"
    )
    changed_columns = concat_matching_names(
        {name: ~old_values[name].eqNullSafe(new_values[name]) for name in value_columns}
    )
    change_type = (
        F.when(old_values.isNull(), "inserted")
        .when(new_values.isNull(), "deleted")
        .when(changed_columns != "", "updated")
        .otherwise("unchanged")
    )
    compared = joined.withColumn("change", change_type)
    return compared.withColumn(
        "changed_columns", F.when(F.col("change") == "updated", changed_columns)
    )
