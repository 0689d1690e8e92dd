"""Append-only logs stored as plain Parquet folders that support concurrent writers."""

import io
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campaignlake.operators.dedup import keep_latest
from campaignlake.schemas import to_arrow_table, create_small_dataframe
from campaignlake.storage.files import exists, rename, write_file


@dataclass(frozen=True)
class AppendOnlyLog:
    """An append-only log named ``layer.name``, stored under ``root``.

    Each append writes to a unique path and reads nothing, so appends never conflict and their cost
    is independent of the log size. If ``key`` is set, reads deduplicate to the entry with the latest
    ``logged_at`` per key, which makes retries idempotent.
    """

    spark: SparkSession
    root: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name.replace('.', '/')}"

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_small_dataframe(self.spark, [], self.schema)
        entries_df = (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        return (
            keep_latest(entries_df, self.key, ["logged_at"]) if self.key else entries_df
        )

    def add(self, entries: Iterable[Mapping]) -> None:
        """Append a few entries without running a Spark job, so failures can be logged even with no executors left."""
        buffer = io.BytesIO()
        file_name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(to_arrow_table(entries, self.schema), buffer)
        write_file(self.spark, f"{self.path}/_{file_name}", buffer.getvalue())
        self._reveal(file_name)

    def append(self, df: DataFrame) -> None:
        folder_name = uuid.uuid4().hex
        df.to(self.schema).write.parquet(f"{self.path}/_{folder_name}")
        self._reveal(folder_name)

    def _reveal(self, name: str) -> None:
        """Commit a staged write by removing the underscore prefix that hides partial writes from readers."""
        rename(self.spark, f"{self.path}/_{name}", f"{self.path}/{name}")
