"""Pseudonymized tables for analysts, with no raw visitor ids, email addresses or free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.feeds import is_goal
from campaignlake.functions.dates import utc_date
from campaignlake.functions.privacy import (
    email_domain,
    masked_email,
    pseudonymize,
    normalize_email,
)
from campaignlake.operators.dedup import keep_latest
from campaignlake.operators.joins import stack


def visitor_activity(web_df: DataFrame, email_df: DataFrame, salt: str) -> DataFrame:
    """Aggregate web and email activity per visitor and day, using the same pseudonymized key for both feeds."""
    key_columns = ["visitor_id", utc_date("event_ts").alias("metric_date")]
    web_events_df = web_df.select(*key_columns, is_goal().alias("goal"))
    email_events_df = email_df.filter(F.col("visitor_id").isNotNull()).select(
        *key_columns, "event_type"
    )
    activity_df = (
        stack([web_events_df, email_events_df])
        .groupBy("visitor_id", "metric_date")
        .agg(
            F.count("goal").alias("web_events"),
            F.count_if("goal").alias("goal_completions"),
            F.count_if(F.col("event_type") == "open").alias("email_opens"),
            F.count_if(F.col("event_type") == "click").alias("email_clicks"),
        )
    )
    return activity_df.select(
        pseudonymize("visitor_id", salt).alias("visitor_key"), "*"
    ).drop("visitor_id")


def lead_contacts(legacy_df: DataFrame, salt: str) -> DataFrame:
    """Return each lead's latest valid email address, masked and pseudonymized, or nulls if the lead has none."""
    contacts_df = legacy_df.filter(F.col("lead_id").isNotNull()).withColumn(
        "address", normalize_email("contact_email")
    )
    latest_df = keep_latest(
        contacts_df,
        ["lead_id"],
        [F.col("address").isNotNull(), "last_updated_dt", "row_id"],
    )
    return latest_df.select(
        "lead_id",
        masked_email("address").alias("masked_email"),
        email_domain("address").alias("email_domain"),
        pseudonymize("address", salt).alias("email_key"),
    )
