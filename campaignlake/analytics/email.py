"""Email engagement and unsubscribe compliance reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.functions.dates import (
    HOUR,
    WEEK,
    elapsed_time,
    to_micros,
    micros_between,
    period_number,
    utc_date,
)
from campaignlake.operators.joins import lookup_join
from campaignlake.storage.scratch import materialize

_ENGAGEMENT_COLUMNS = {
    "open": "opened",
    "click": "clicked",
    "bounce": "bounced",
    "unsubscribe": "unsubscribed",
}


def compute_send_cohort_rates(
    email: DataFrame, engagement_window: timedelta = WEEK
) -> DataFrame:
    """Compute engagement counts and rates by campaign and first send date.

    Only events within ``engagement_window`` after a recipient's first send count. Each recipient
    is counted once per event type, so no rate exceeds 1.

    Events are pre-aggregated to the first and last timestamp of each type per time bucket. Buckets
    are as long as the engagement window, so the window covers the start or end of every bucket it
    overlaps. If it contains any event from a bucket, it therefore contains the first or the last.
    """
    recipient_keys = ["email_campaign_id", "visitor_id"]

    def event_ts_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_ts"))

    def is_in_window(ts_column: str) -> Column:
        return micros_between("sent_ts", ts_column).between(
            0, to_micros(engagement_window)
        )

    time_buckets = (
        email.filter(F.col("visitor_id").isNotNull())
        .groupBy(*recipient_keys, period_number("event_ts", engagement_window))
        .agg(
            F.min(event_ts_for("send")).alias("sent_ts"),
            *[
                F.min(event_ts_for(event_type)).alias(f"first_{event_type}")
                for event_type in _ENGAGEMENT_COLUMNS
            ],
            *[
                F.max(event_ts_for(event_type)).alias(f"last_{event_type}")
                for event_type in _ENGAGEMENT_COLUMNS
            ],
        )
    )
    recipients = (
        time_buckets.withColumn(
            "sent_ts", F.min("sent_ts").over(Window.partitionBy(*recipient_keys))
        )
        .filter(F.col("sent_ts").isNotNull())
        .groupBy(*recipient_keys, "sent_ts")
        .agg(
            *[
                F.bool_or(
                    is_in_window(f"first_{event_type}")
                    | is_in_window(f"last_{event_type}")
                ).alias(event_type)
                for event_type in _ENGAGEMENT_COLUMNS
            ]
        )
    )
    cohorts = recipients.groupBy(
        "email_campaign_id", utc_date("sent_ts").alias("send_date")
    ).agg(
        F.count("*").alias("recipients"),
        *[
            F.count_if(event_type).alias(name)
            for event_type, name in _ENGAGEMENT_COLUMNS.items()
        ],
    )
    return cohorts.withColumns(
        {
            "open_rate": F.col("opened") / F.col("recipients"),
            "click_rate": F.col("clicked") / F.col("recipients"),
        }
    )


def find_sends_after_unsubscribe(email: DataFrame) -> DataFrame:
    """Return emails sent after the recipient first unsubscribed from any campaign, based on event time."""
    event_type = F.col("event_type")
    events = materialize(
        email.filter(event_type.isin("send", "unsubscribe")).select(
            "engagement_id", "visitor_id", "email_campaign_id", "event_type", "event_ts"
        )
    )
    first_unsubscribes = (
        events.filter(event_type != "send")
        .groupBy("visitor_id")
        .agg(F.min("event_ts").alias("unsubscribed_ts"))
    )
    sends = events.filter(event_type == "send").withColumnRenamed("event_ts", "sent_ts")
    return (
        lookup_join(sends, first_unsubscribes, ["visitor_id"], "inner")
        .filter(F.col("sent_ts") > F.col("unsubscribed_ts"))
        .select(
            "engagement_id",
            "visitor_id",
            "email_campaign_id",
            "sent_ts",
            "unsubscribed_ts",
        )
        .withColumn("hours_after", elapsed_time("unsubscribed_ts", "sent_ts", HOUR))
    )
