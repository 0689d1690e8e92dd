"""Queries that run the streaming jobs by replaying a folder of input tables.

The deliveries are replayed in two parts, split at an ingest date. The job stops after the first
part and resumes from its checkpoint for the second, as it would between production runs.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.enrichment import CAMPAIGN_DEFAULTS
from campaignlake.feeds import CRM, EMAIL, WEB, Feed
from campaignlake.plans import dimension
from campaignlake.session import run_concurrently
from campaignlake.sources.inputs import Inputs
from campaignlake.sources.landing import land_lines
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.streaming import jobs
from campaignlake.streaming.inbox import write_to_inbox

DEFAULT_RESUME_DATE = date(2025, 3, 10)


def stream_email_file_ingest(
    spark: SparkSession, folder: str, resume_on: date = date(2025, 4, 10)
) -> DataFrame:
    """Ingest email files through bronze into silver as they land, and return the silver table."""
    inputs = Inputs(spark, folder)
    lake = Lakehouse.scratch(spark)
    dimension.load_campaigns(lake, inputs.campaigns())
    for date_filter in (F.col("dt") < resume_on, F.col("dt") >= resume_on):
        land_lines(inputs.lines(EMAIL).filter(date_filter), lake.landing(EMAIL))
        silver = jobs.ingest_files(lake, EMAIL)
    return silver.select(*EMAIL.fields, "_ingest_date", *CAMPAIGN_DEFAULTS)


def stream_web_dedup(
    spark: SparkSession, folder: str, resume_on: date = DEFAULT_RESUME_DATE
) -> DataFrame:
    """Deduplicate web events, keeping the first arrival of each."""
    return _replay_deliveries(
        Inputs(spark, folder), [WEB], jobs.deduplicate_web, resume_on
    )


def stream_crm_validation(
    spark: SparkSession, folder: str, resume_on: date = DEFAULT_RESUME_DATE
) -> DataFrame:
    """Return every lead record with its route, flagging unknown stages and campaigns on clean records."""
    inputs = Inputs(spark, folder)
    routed = _replay_deliveries(
        inputs,
        [CRM],
        lambda lake: jobs.validate_leads(lake, inputs.campaigns()),
        resume_on,
    )
    return routed.select(
        "arrival_no",
        "dt",
        *CRM.key,
        "campaign_id",
        "route",
        "unknown_stage",
        "unknown_campaign"
    )


def stream_email_hourly_counts(
    spark: SparkSession, folder: str, resume_on: date = DEFAULT_RESUME_DATE
) -> DataFrame:
    """Count email events per hour, campaign and type, along with how many arrived over three hours late."""
    return _replay_deliveries(
        Inputs(spark, folder), [EMAIL], jobs.count_email_hourly, resume_on
    )


def stream_web_sessions(
    spark: SparkSession, folder: str, resume_on: date = DEFAULT_RESUME_DATE
) -> DataFrame:
    """Sessionize web events per visitor with a 30-minute inactivity gap, merging sessions bridged by late events."""
    return _replay_deliveries(
        Inputs(spark, folder), [WEB], jobs.build_sessions, resume_on
    )


def stream_lead_current_stage(
    spark: SparkSession, folder: str, resume_on: date = DEFAULT_RESUME_DATE
) -> DataFrame:
    """Derive each lead's current stage from stage changes that arrive out of order."""
    return _replay_deliveries(
        Inputs(spark, folder), [CRM], jobs.track_lead_stages, resume_on
    )


def stream_email_click_to_goal(
    spark: SparkSession, folder: str, resume_on: date = DEFAULT_RESUME_DATE
) -> DataFrame:
    """Join email clicks to the web goals that the same visitor completes within a day."""
    return _replay_deliveries(
        Inputs(spark, folder), [EMAIL, WEB], jobs.match_clicks_to_goals, resume_on
    )


def _replay_deliveries(
    inputs: Inputs,
    feeds: Sequence[Feed],
    job: Callable[[Lakehouse], DataFrame],
    resume_on: date,
) -> DataFrame:
    lake = Lakehouse.scratch(inputs.spark)
    for date_filter in (F.col("dt") < resume_on, F.col("dt") >= resume_on):
        feed_deliveries = [
            (feed, inputs.deliveries(feed).filter(date_filter)) for feed in feeds
        ]
        run_concurrently(
            inputs.spark,
            lambda delivery: write_to_inbox(lake, *delivery),
            feed_deliveries,
        )
        result = job(lake)
    return result
