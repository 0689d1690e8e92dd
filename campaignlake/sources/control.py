"""Helpers for the control table, which defines the sources that the daily run loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.schemas import create_small_dataframe


def active_sources(control_df: DataFrame) -> dict[str, set[str]]:
    """Map each source with an ``is_active = 1`` row to the file formats in its active rows."""
    active_df = control_df.filter(
        (F.col("is_active") == 1) & F.col("source_name").isNotNull()
    )
    formats_df = active_df.groupBy("source_name").agg(F.collect_set("file_format"))
    return {
        source_name: set(file_formats)
        for source_name, file_formats in sorted(formats_df.collect())
    }


def upsert_active_source(
    control_df: DataFrame, source_name: str, file_format: str
) -> DataFrame:
    """Return the control table with a single active row for the source, replacing its existing rows."""
    new_row = {"source_name": source_name, "file_format": file_format, "is_active": 1}
    other_sources_df = control_df.filter(~F.col("source_name").eqNullSafe(source_name))
    return other_sources_df.unionByName(
        create_small_dataframe(control_df.sparkSession, [new_row], control_df.schema)
    )
