"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows when a job fails midway, and leaves stale rows in a
partition whose new content is empty. Instead, Spark writes every change to a new folder, and a
small version file then lists the folders that make up the table::

    <table>/data/write=<id>/<partition column>=<date>/part-*.parquet
    <table>/versions/<number>/<id>.json

Nothing is ever deleted, which also keeps earlier versions readable. A table supports one writer at a
time: if two start from the same version, the second to commit fails and leaves the table unchanged.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignlake.schemas import (
    LONG,
    TEXT,
    TEXT_LIST,
    TIMESTAMP,
    build_schema,
    create_small_dataframe,
)
from campaignlake.storage.files import StateLog, list_subfolders

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COMPACTION_OPERATION = "OPTIMIZE"
# Random IDs make up most of a record, and Spark's default codec compresses them poorly.
CODEC = "zstd"

_HISTORY = build_schema(
    version=LONG,
    committed_at=TIMESTAMP,
    operation=TEXT,
    user_name=TEXT,
    input_tables=TEXT_LIST,
    folders=TEXT_LIST,
)

type Partitions = Collection[date | None]


class SchemaChangeError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target table's schema."""


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version -1 is the state before the first write.

    ``marks`` holds job metadata committed atomically with the data, such as source offsets.
    ``changed_in`` maps each partition's folder name to the version that last changed its rows.
    """

    version: int = -1
    committed_at: str | None = None
    operation: str | None = None
    user_name: str | None = None
    input_tables: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    partition_by: str | None = None
    sort_by: str | None = None

    def folders_outside(self, partitions: Partitions) -> list[str]:
        return [
            folder for folder in self.folders if partition_of(folder) not in partitions
        ]


def partition_of(folder: str) -> date | None:
    """Return a data folder's partition date, or None for the null partition or an unpartitioned table."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", NULL_PARTITION) else date.fromisoformat(value)


@dataclass(frozen=True)
class Table:
    """The table ``layer.name`` under ``root``, optionally partitioned by date and sorted within files."""

    spark: SparkSession
    root: str
    name: str
    schema: StructType | None = None
    partition_by: str | None = None
    sort_by: str | None = None
    inputs: tuple[str, ...] = ()

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name.replace('.', '/')}"

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, by default the current one."""
        metadata = (
            self._versions.latest() if number is None else self._versions.get(number)
        )
        return TableVersion(**(metadata or {}))

    def exists(self) -> bool:
        return len(self._versions) > 0

    def stored_schema(self) -> StructType | None:
        """Return the schema set by the first write or, before that, the declared schema if any."""
        return self._schema(self.version())

    def partitions(self) -> set[date | None]:
        return {partition_of(folder) for folder in self.version().folders}

    def changed_partitions(self, after_version: int) -> set[date | None]:
        """Return the partitions whose rows may have changed since ``after_version``, ignoring compaction."""
        return {
            partition_of(f"/{name}")
            for name, version in self.version().changed_in.items()
            if version > after_version
        }

    def read(
        self, partitions: Partitions | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a version, by default the current one. If ``partitions`` is given, only those are listed and read."""
        if version is not None and version in self.retired():
            raise LookupError(f"version {version} of {self.name} has been retired")
        snapshot = self.version(version)
        schema = self._schema(snapshot)
        if schema is None:
            raise LookupError(f"{self.name} has not been written yet")
        is_full_scan = partitions is None or self.partition_by is None
        folders = [
            folder
            for folder in snapshot.folders
            if is_full_scan or partition_of(folder) in partitions
        ]
        return self.scan(folders, schema).select(*schema.names)

    def append(
        self, df: DataFrame, at: datetime | None = None, rebalance: bool = True
    ) -> None:
        """Append ``df``. Without ``rebalance``, each task writes a file to every partition it has rows for."""
        folders = self.write_folders(
            self.in_file_order(self.balanced(df) if rebalance else df)
        )
        base = self.version()
        self.publish(base, base.folders + folders, "WRITE", df.schema, at=at)

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        *,
        operation: str = "WRITE",
        marks: Mapping[str, int] | None = None,
        base: TableVersion | None = None,
    ) -> None:
        """Overwrite the given partitions, by default the whole table, with ``df``.

        A listed partition with no rows in ``df`` becomes empty. If ``df`` was derived from
        the table itself, pass the version that was read as ``base``: the write then fails rather
        than overwrite a concurrent commit.
        """
        base = base or self.version()
        folders = self.write_folders(self.in_file_order(self.balanced(df)))
        if partitions is not None and (
            unexpected_partitions := set(map(partition_of, folders)) - set(partitions)
        ):
            raise ValueError(
                f"rows for {self.name} lie outside the partitions being replaced: {unexpected_partitions}"
            )
        retained_folders = (
            [] if partitions is None else base.folders_outside(partitions)
        )
        self.publish(base, retained_folders + folders, operation, df.schema, marks)

    def swap(
        self,
        base: TableVersion,
        partitions: Partitions,
        df: DataFrame,
        operation: str,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Drop ``partitions`` from ``base`` and append ``df`` without a shuffle. Its rows may be in any partition."""
        folders = self.write_folders(self.in_file_order(df))
        self.publish(
            base,
            base.folders_outside(partitions) + folders,
            operation,
            df.schema,
            marks,
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for few, evenly sized files by coalescing small partitions and splitting skewed ones."""
        return df.hint("rebalance", *filter(None, [self.partition_by]))

    def in_file_order(self, df: DataFrame) -> DataFrame:
        sort_columns = list(filter(None, [self.partition_by, self.sort_by]))
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def write_folders(self, df: DataFrame, prefix: str = "rows") -> list[str]:
        """Write ``df`` with its current layout to new folders, which are invisible to readers until published."""
        expected_schema = self.stored_schema()
        if expected_schema is not None and _get_column_types(
            expected_schema
        ) != _get_column_types(df.schema):
            raise SchemaChangeError(
                f"{self.name} is {expected_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        write_folder = f"write={prefix}-{uuid.uuid4().hex}"
        output_path = f"{self.path}/data/{write_folder}"
        if self.partition_by is None:
            df.write.parquet(output_path, compression=CODEC)
            return [write_folder]
        df.write.partitionBy(self.partition_by).parquet(output_path, compression=CODEC)
        return [
            f"{write_folder}/{name}"
            for name in list_subfolders(self.spark, output_path)
        ]

    def scan(self, folders: list[str], schema: StructType) -> DataFrame:
        """Read the given data folders, adding each row's write ID as the ``write`` column."""
        schema = build_schema(schema, write=TEXT)
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*[f"{self.path}/data/{folder}" for folder in folders])

    def publish(
        self,
        base: TableVersion,
        folders: list[str],
        operation: str,
        schema: StructType | None = None,
        marks: Mapping[str, int] | None = None,
        at: datetime | None = None,
    ) -> None:
        """Commit ``folders`` as the version after ``base``. The first commit sets the table's schema."""
        changed_folders = (
            ()
            if operation == COMPACTION_OPERATION
            else set(base.folders) ^ set(folders)
        )
        next_version = TableVersion(
            version=base.version + 1,
            committed_at=(at or datetime.now(UTC)).isoformat(),
            operation=operation,
            user_name=self.spark.sparkContext.sparkUser(),
            input_tables=list(self.inputs),
            folders=folders,
            marks={**base.marks, **(marks or {})},
            changed_in=base.changed_in
            | {
                folder.partition("/")[2]: base.version + 1 for folder in changed_folders
            },
            schema=base.schema or (self.schema or schema).toNullable().jsonValue(),
            partition_by=self.partition_by,
            sort_by=self.sort_by,
        )
        self._versions.add(asdict(next_version), next_version.version)

    def history(self) -> DataFrame:
        """Return one row per version with its commit time, user, operation, input tables and folders."""
        if self.exists():
            versions = self.spark.read.schema(_HISTORY).json(self._versions.pattern)
        else:
            versions = create_small_dataframe(self.spark, [], _HISTORY)
        return versions.select(F.lit(self.name).alias("table_name"), "*")

    def retired(self) -> set[int]:
        return set((self._retirements.latest() or {}).get("versions", ()))

    def retire(self, versions: Collection[int]) -> None:
        """Block further reads of these versions, so that folders only they reference can be reclaimed."""
        if self.version().version in versions:
            raise ValueError(f"the current version of {self.name} cannot be retired")
        retired = self.retired()
        if not retired.issuperset(versions):
            self._retirements.add({"versions": sorted(retired.union(versions))})

    @property
    def _versions(self) -> StateLog:
        return StateLog(self.spark, f"{self.path}/versions")

    @property
    def _retirements(self) -> StateLog:
        return StateLog(self.spark, f"{self.path}/retired")

    def _schema(self, snapshot: TableVersion) -> StructType | None:
        return StructType.fromJson(snapshot.schema) if snapshot.schema else self.schema


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema.fields}
