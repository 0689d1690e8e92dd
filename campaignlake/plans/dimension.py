"""Full loads and incremental upserts for the campaign dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.dedup import keep_latest
from campaignlake.storage.lakehouse import LAST_EDIT_SCHEMA, Lakehouse
from campaignlake.storage.merge import merge


def load_campaigns(lake: Lakehouse, campaigns_df: DataFrame) -> None:
    """Overwrite the dimension with a full load. Reject null IDs, and duplicate IDs because they would fan out joins."""
    id_counts_df = campaigns_df.groupBy("campaign_id").count()
    invalid_row = id_counts_df.filter(
        (F.col("count") > 1) | F.col("campaign_id").isNull()
    ).first()
    if invalid_row:
        raise ValueError(
            f"campaign ids must be unique and not null, unlike {invalid_row.campaign_id!r}"
        )
    null_edit_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in LAST_EDIT_SCHEMA
    }
    lake.campaigns.replace(campaigns_df.withColumns(null_edit_cols))


def merge_campaign_changes(lake: Lakehouse, changes_df: DataFrame) -> None:
    """Upsert the latest change for each campaign (SCD Type 1). Rows are never deleted.

    Each row stores its last-edit metadata, so an older, late-arriving change cannot overwrite a newer one.
    """
    valid_df = changes_df.filter(F.col("campaign_id").isNotNull())
    merge(
        lake.campaigns,
        valid_df,
        ["campaign_id"],
        lambda df: keep_latest(df, ["campaign_id"], LAST_EDIT_SCHEMA.names),
    )
