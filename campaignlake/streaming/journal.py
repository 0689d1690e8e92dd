"""Append-only stream output and its incremental merge into mutable tables.

Spark's file sink writes each row exactly once but does not support updates. A job therefore runs a
stateless stream into a journal, then merges the journal's new batches into its table. The table commits
the last processed batch ID atomically with its rows, so a restart never skips or repeats a batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.storage.files import list_subfolders
from campaignlake.storage.lakehouse import Lakehouse
from campaignlake.storage.table import Table

BATCH_COLUMN = "_batch"

type Marks = dict[str, int]


@dataclass(frozen=True)
class Journal:
    """An append-only log of rows tagged with their batch ID. ``newest`` is the latest batch ID."""

    name: str
    rows: DataFrame
    newest: int

    def read(self) -> DataFrame:
        return self.rows.drop(BATCH_COLUMN)

    def taken_by(self, table: Table) -> int:
        return table.version().marks.get(self.name, -1)

    def fold_into(
        self, table: Table, process_batch: Callable[[DataFrame, Marks], None]
    ) -> None:
        """Call ``process_batch`` with the rows not yet applied to ``table`` and the offsets to commit with them."""
        last_processed_batch = self.taken_by(table)
        if self.newest > last_processed_batch or not table.exists():
            process_batch(
                self.rows.filter(
                    F.col(BATCH_COLUMN).between(last_processed_batch + 1, self.newest)
                ),
                {self.name: self.newest},
            )


def run_available_now(lake: Lakehouse, name: str, stream: DataFrame) -> Journal:
    """Run ``stream`` from its checkpoint, writing all available data as the journal's next batch."""
    folder = lake.folder("streams", name, "rows")

    def get_latest_batch_id() -> int:
        batch_ids = (
            subfolder.partition(f"{BATCH_COLUMN}=")[2]
            for subfolder in list_subfolders(lake.spark, folder)
        )
        return max(map(int, filter(None, batch_ids)), default=-1)

    tagged_stream = stream.withColumn(BATCH_COLUMN, F.lit(get_latest_batch_id() + 1))
    writer = tagged_stream.writeStream.partitionBy(BATCH_COLUMN).trigger(
        availableNow=True
    )
    query = writer.start(
        folder, "parquet", checkpointLocation=lake.folder("streams", name, "checkpoint")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Journal(
        name,
        lake.spark.read.schema(tagged_stream.schema).parquet(folder),
        get_latest_batch_id(),
    )
