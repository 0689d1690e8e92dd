"""Inbox folders of parsed deliveries, used as file sources by the streaming jobs."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from campaignlake.feeds import Feed
from campaignlake.sources.inputs import ARRIVAL_ORDER, build_delivery_schema
from campaignlake.storage.files import make_folder, publish_files_in_order
from campaignlake.storage.lakehouse import Lakehouse

BATCH_BYTES_PER_CORE = 256 * 2**20


def write_to_inbox(lake: Lakehouse, feed: Feed, deliveries: DataFrame) -> None:
    """Write deliveries to the feed's inbox, publishing the files in arrival order after those of earlier calls."""
    staging_path = lake.folder("inbox", f"staging-{uuid.uuid4().hex}")
    # Including the partition ID lets duplicates of one row be split across files.
    deliveries.repartitionByRange(*ARRIVAL_ORDER, F.spark_partition_id()).write.parquet(
        staging_path
    )
    publish_files_in_order(lake.spark, staging_path, _get_inbox_path(lake, feed))


def arrivals(
    lake: Lakehouse, feed: Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed's inbox as a stream."""
    make_folder(lake.spark, _get_inbox_path(lake, feed))
    return (
        build_stream_reader(lake, files_per_batch)
        .schema(build_delivery_schema(feed))
        .parquet(_get_inbox_path(lake, feed))
    )


def build_stream_reader(
    lake: Lakehouse, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that processes files oldest first, by default in micro-batches sized to the cluster."""
    # By default, Spark ignores files more than a week older than the newest one.
    reader = lake.spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        BATCH_BYTES_PER_CORE * lake.spark.sparkContext.defaultParallelism,
    )


def _get_inbox_path(lake: Lakehouse, feed: Feed) -> str:
    return lake.folder("inbox", feed.name)
