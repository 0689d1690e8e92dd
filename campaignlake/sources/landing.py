"""The landing zone: raw text files in one ``dt=<date>`` folder per source and ingest date.

Plain or compressed files are written by the producer or by ``copy_files``. Files supplied as one row
per line are written by ``land_lines`` to a ``file_name=<name>`` folder of ordered part files, so that
a large file never has to go through a single task. Both layouts read back as the same numbered lines.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from campaignlake.schemas import LONG, TEXT, build_schema, create_small_dataframe
from campaignlake.shipping import ship_library
from campaignlake.storage.files import (
    qualify_path,
    list_files,
    resolve_arrow_path,
    list_subfolders,
)
from campaignlake.storage.scratch import materialize
from campaignlake.storage.table import NULL_PARTITION

# ``_split`` is the byte offset of the input split in ``_path``; ``_seq`` increases by one per line within a split.
SCAN_SCHEMA = build_schema(line=TEXT, _path=TEXT, _split=LONG, _seq=LONG)

_LANDED_PATH_PATTERN = r"^.*/dt=(\d{4}-\d\d-\d\d)/(?:file_name=([^/]+)/[^/]+|(.+))$"


def land_lines(lines_df: DataFrame, folder: str) -> None:
    """Write one source's lines (dt, file_name, line_no, line) as files. Landing a file again overwrites it."""
    sort_keys = ["dt", "file_name", "line_no"]
    sorted_df = (
        lines_df.select(*sort_keys, "line")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    writer = sorted_df.drop("line_no").write.partitionBy("dt", "file_name")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(folder)


def copy_files(
    spark: SparkSession, source_folder: str, target_folder: str, days: Sequence[date]
) -> None:
    """Copy files in ``<source_folder>/dt=<date>`` byte for byte on the executors, atomically replacing each target."""
    source_folder, target_folder = qualify_path(spark, source_folder), qualify_path(
        spark, target_folder
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                source_fs, source_path = resolve_arrow_path(path)
                target_fs, target_path = resolve_arrow_path(
                    target_folder + path.removeprefix(source_folder)
                )
                target_fs.create_dir(posixpath.dirname(target_path))
                temp_path = f"{posixpath.dirname(target_path)}/_{uuid.uuid4().hex}"
                pyarrow.fs.copy_files(source_path, temp_path, source_fs, target_fs)
                target_fs.move(temp_path, target_path)
            yield batch

    if paths := _list_day_folders(spark, source_folder, days):
        ship_library(spark)
        files_df = list_files(spark, *paths)
        files_df.mapInArrow(copy_partition, files_df.schema).write.format("noop").mode(
            "append"
        ).save()


def scan_days(spark: SparkSession, folder: str, days: Sequence[date]) -> DataFrame:
    """Read the lines landed on the given days as ``SCAN_SCHEMA`` rows. Days without a folder are skipped."""
    if not (paths := _list_day_folders(spark, folder, days)):
        return create_small_dataframe(spark, [], SCAN_SCHEMA)
    text_df = spark.read.option("recursiveFileLookup", "true").text(paths)
    return _with_file_metadata(text_df).withColumn(
        "_seq", F.monotonically_increasing_id()
    )


def scan_stream(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the lines of newly landed files as ``SCAN_SCHEMA`` rows."""

    # Streaming does not support monotonically_increasing_id, so each task numbers its own rows.
    def add_sequence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            yield batch.append_column(
                "_seq", pa.array(np.arange(offset, offset + len(batch), dtype=np.int64))
            )
            offset += len(batch)

    return _with_file_metadata(
        reader.option("recursiveFileLookup", "true").text(folder)
    ).mapInArrow(add_sequence, SCAN_SCHEMA)


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Replace the scan's position columns with dt, file_name and line_no.

    A file outside a date partition gets a null dt and its full path as the file name.
    Only per-split line counts are shuffled, so files of any size are numbered in parallel.
    ``scan_df`` is read twice and must be persisted or materialized, so that both reads see the same splits.
    """
    splits_df = scan_df.groupBy("_path", "_split").agg(
        F.min("_seq").alias("first"), F.count("*").alias("lines")
    )
    path = _percent_decode(F.col("_path"))
    day = landing_day()
    folder_name, plain_name = (
        F.regexp_extract(path, _LANDED_PATH_PATTERN, group) for group in (2, 3)
    )
    is_plain_file = folder_name.isin("", NULL_PARTITION)
    file_name = (
        F.when(day.isNull(), path)
        .when(is_plain_file, plain_name)
        .otherwise(_percent_decode(folder_name))
    )
    file_window = Window.partitionBy("dt", "file_name").orderBy(
        F.length("_path"), "_path", "_split"
    )
    preceding_lines = F.sum("lines").over(file_window) - F.col("lines")
    offsets_df = splits_df.withColumns({"dt": day, "file_name": file_name}).select(
        "_path",
        "_split",
        "dt",
        "file_name",
        (preceding_lines + 1 - F.col("first")).alias("_shift"),
    )
    joined_df = scan_df.join(materialize(offsets_df), ["_path", "_split"])
    return joined_df.withColumn("line_no", F.col("_seq") + F.col("_shift")).drop(
        "_path", "_split", "_seq", "_shift"
    )


def landing_day() -> Column:
    """Extract the partition date from ``_path``, or null if it has no ``dt=`` folder with a valid date."""
    return F.regexp_extract(
        _percent_decode(F.col("_path")), _LANDED_PATH_PATTERN, 1
    ).try_cast("date")


def _list_day_folders(
    spark: SparkSession, folder: str, days: Sequence[date]
) -> list[str]:
    existing_folders = set(list_subfolders(spark, folder))
    return [f"{folder}/dt={day}" for day in days if f"dt={day}" in existing_folders]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def _percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path without converting plus signs to spaces."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
