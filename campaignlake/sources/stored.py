"""Read report inputs from a lakehouse, whose silver tables are already deduplicated and enriched."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campaignlake.enrichment import CAMPAIGN_DEFAULTS
from campaignlake.feeds import Feed
from campaignlake.operators.joins import stack
from campaignlake.sources.inputs import CAMPAIGNS_SCHEMA, Inputs
from campaignlake.storage.files import exists
from campaignlake.storage.lakehouse import Lakehouse

_DELIVERY_COLUMN_MAP = {
    "_ingest_date": "dt",
    "_ingest_ts": "landed_at",
    "_source_row": "arrival_no",
}


@dataclass(frozen=True)
class StoredRecords:
    """Adapter that exposes lakehouse records with the same schemas as ``Inputs``."""

    lake: Lakehouse

    def deliveries(self, feed: Feed) -> DataFrame:
        return _to_delivery_schema(
            stack([self.lake.bronze(feed).read(), self.lake.quarantine(feed).read()]),
            feed,
        )

    def current(self, feed: Feed) -> DataFrame:
        return _to_delivery_schema(self.lake.silver(feed).read(), feed)

    def complete(self, feed: Feed) -> DataFrame:
        """Read silver, the smallest table that has every key. Only suitable for reports unaffected by duplicates."""
        return self.current(feed)

    def enriched(self, feed: Feed) -> DataFrame:
        return _to_delivery_schema(
            self.lake.silver(feed).read(), feed, *CAMPAIGN_DEFAULTS
        )

    def campaigns(self) -> DataFrame:
        return self.lake.campaigns.read().select(*CAMPAIGNS_SCHEMA.names)


def open_record_source(spark: SparkSession, folder: str) -> Inputs | StoredRecords:
    """Open ``folder`` as a lakehouse if it has a silver layer, and otherwise as a folder of input tables."""
    lake = Lakehouse(spark, folder)
    return (
        StoredRecords(lake)
        if exists(spark, lake.folder("silver"))
        else Inputs(spark, folder)
    )


def _to_delivery_schema(df: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    return df.select(
        *feed.fields, *_DELIVERY_COLUMN_MAP, *extra_columns
    ).withColumnsRenamed(_DELIVERY_COLUMN_MAP)
