"""Table-level lineage derived from the inputs recorded in a commit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.governance.history import is_data_change
from campaignlake.operators.graph import shortest_path_lengths
from campaignlake.operators.joins import lookup_join

# Auditors search for this text to find tables without recorded inputs.
UNDOCUMENTED_LINEAGE_NOTE = "lineage not documented - flag for governance review"


def get_direct_dependencies(commits_df: DataFrame) -> DataFrame:
    """Return distinct (table_name, upstream_table) pairs, excluding self-references (a merge reads its own target)."""
    reads_df = commits_df.select(
        "table_name", F.explode("input_tables").alias("upstream_table")
    )
    return reads_df.filter(F.col("upstream_table") != F.col("table_name")).distinct()


def notes(commits_df: DataFrame) -> DataFrame:
    """Build an 'a + b -> table' lineage note per table, flagging tables with no recorded inputs for review."""
    tables_df = commits_df.groupBy("table_name").agg(
        F.max("version").alias("latest_version")
    )
    inputs_df = (
        get_direct_dependencies(commits_df)
        .groupBy("table_name")
        .agg(F.collect_list("upstream_table").alias("inputs"))
    )
    note = F.concat(
        F.array_join(F.sort_array("inputs"), " + "), F.lit(" -> "), "table_name"
    )
    return tables_df.join(inputs_df, "table_name", "left").select(
        "table_name",
        F.coalesce(F.array_size("inputs"), F.lit(0)).cast("long").alias("input_count"),
        F.coalesce(note, F.lit(UNDOCUMENTED_LINEAGE_NOTE)).alias("note"),
        F.col("inputs").isNull().alias("needs_review"),
        "latest_version",
    )


def find_upstream_tables(commits_df: DataFrame) -> DataFrame:
    """Return each table's transitive dependencies with the minimum hop count. Cycles are allowed."""
    closure_df = shortest_path_lengths(get_direct_dependencies(commits_df)).toDF(
        "table_name", "upstream_table", "hops"
    )
    derived_df = (
        closure_df.filter(F.col("hops") == 1)
        .select(F.col("table_name").alias("upstream_table"))
        .distinct()
    )
    return lookup_join(
        closure_df, derived_df.withColumn("derived", F.lit(True)), ["upstream_table"]
    ).select(
        "table_name",
        "upstream_table",
        "hops",
        F.col("derived").isNull().alias("is_origin"),
    )


def edges(commits_df: DataFrame) -> DataFrame:
    """Return one row per observed lineage edge, with its read count and first and last read times.

    ``is_origin`` is true if the upstream table has no dependencies. ``is_behind`` is true if the
    upstream data has changed since the downstream table last read it.
    """
    reads_df = commits_df.select(
        "table_name",
        "version",
        "committed_at",
        F.explode("input_tables").alias("upstream_table"),
    )
    edges_df = (
        reads_df.filter(F.col("upstream_table") != F.col("table_name"))
        .groupBy("table_name", "upstream_table")
        .agg(
            F.count_distinct("version").alias("reads"),
            F.min("committed_at").alias("first_read_at"),
            F.max("committed_at").alias("last_read_at"),
        )
    )
    upstream_df = commits_df.groupBy(F.col("table_name").alias("upstream_table")).agg(
        F.bool_or(
            F.exists("input_tables", lambda name: name != F.col("table_name"))
        ).alias("derived"),
        F.max(F.when(is_data_change(), F.col("committed_at"))).alias("changed_at"),
    )
    return lookup_join(edges_df, upstream_df, ["upstream_table"]).select(
        *edges_df.columns,
        (~F.col("derived").eqNullSafe(True)).alias("is_origin"),
        (F.col("changed_at") > F.col("last_read_at"))
        .eqNullSafe(True)
        .alias("is_behind"),
    )
