"""Campaign dimension enrichment, which keeps campaign attributes consistent across feeds and marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.joins import lookup_join

# Attributes joined from the campaign dimension, with their defaults for unmatched records.
CAMPAIGN_DEFAULTS = {"campaign_name": "unattributed", "channel_type": "unknown"}
PAID_CHANNEL_TYPES = ("paid_search", "paid_social")


def enrich_with_campaign(
    df: DataFrame, campaigns_df: DataFrame, campaign_column: str
) -> DataFrame:
    """Add the campaign name and channel type by an exact match of ``campaign_column`` to the campaign id.

    If ``df`` has no such column, all rows are marked as unattributed.
    """
    if campaign_column not in df.columns:
        return df.withColumns(
            {name: F.lit(default) for name, default in CAMPAIGN_DEFAULTS.items()}
        )
    lookup_df = campaigns_df.select(
        F.col("campaign_id").alias(campaign_column), *CAMPAIGN_DEFAULTS
    )
    attribute_columns = [
        F.coalesce(name, F.lit(default)).alias(name)
        for name, default in CAMPAIGN_DEFAULTS.items()
    ]
    return lookup_join(df, lookup_df, [campaign_column]).select(
        *df.columns, *attribute_columns
    )
