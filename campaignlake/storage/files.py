"""Utilities for folder listings and small state files on any file system that Spark can access."""

import bisect
import json
import re
import time
import uuid
from urllib.parse import quote, unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. Nothing was changed, so the job is safe to retry."""


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path. Python tasks cannot use the Hadoop API."""
    uri = urlsplit(quote(path, safe="/:@"))
    fs, _ = FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', uri.scheme)}://{uri.netloc}/"
    )
    bucket = (
        "" if uri.scheme in ("file", "hdfs", "viewfs") else uri.netloc.partition("@")[0]
    )
    return fs, bucket + unquote(uri.path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority, in the format that ``list_files`` returns."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """List data files recursively as (path, length). Spark does the listing and assigns files to tasks by size."""
    return spark.read.load(
        list(folders), "binaryFile", recursiveFileLookup=True
    ).select("path", "length")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if ``folder`` does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_files_in_order(
    spark: SparkSession, staging_folder: str, target_folder: str
) -> None:
    """Move staged part files to ``target_folder`` with increasing mtimes, so that a stream reads them in order."""
    fs, pattern = resolve_hadoop_path(spark, f"{staging_folder}/part-*")
    make_folder(spark, target_folder)
    part_files = [status.getPath() for status in fs.globStatus(pattern)]
    mtime_ms = 0
    for part_file in sorted(
        part_files, key=lambda path: int(path.getName().split("-")[1])
    ):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs.setTimes(part_file, mtime_ms, -1)
        rename(spark, part_file.toString(), f"{target_folder}/{part_file.getName()}")


class StateLog:
    """A single-writer log of small, immutable JSON documents, versioned from 0 and committed atomically.

    Each document is the only file in its version's folder, which is renamed into place. Unlike a
    file, a non-empty folder is never replaced by a rename, so a concurrent writer cannot overwrite
    an earlier commit: it detects that the committed document is not its own, and fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def pattern(self) -> str:
        """The glob pattern for reading all documents with Spark."""
        return f"{self.folder}/[0-9]*/*.json"

    def __len__(self) -> int:
        """Count the documents. Versions are contiguous, so a binary search avoids listing the folder."""
        fs, log_path = resolve_hadoop_path(self.spark, self.folder)

        def is_unused(version: int) -> bool:
            return not fs.exists(log_path.suffix(f"/{version}"))

        upper_bound = 1
        while not is_unused(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_unused
        )

    def get(self, version: int) -> dict:
        fs, document_paths = self._documents(version)
        if len(document_paths) != 1:
            raise LookupError(
                f"{self.folder} has {len(document_paths)} entries with the number {version}"
            )
        stream = fs.open(document_paths[0])
        try:
            return json.loads(
                getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toString(
                    stream, "UTF-8"
                )
            )
        finally:
            stream.close()

    def latest(self) -> dict | None:
        size = len(self)
        return self.get(size - 1) if size else None

    def add(self, document: dict, version: int | None = None) -> None:
        """Commit a document as ``version`` (by default the next one), failing if that version already exists."""
        version, commit_id = len(self) if version is None else version, uuid.uuid4().hex
        write_file(
            self.spark,
            f"{self.folder}/_{commit_id}/{commit_id}.json",
            json.dumps(document).encode(),
        )
        rename(self.spark, f"{self.folder}/_{commit_id}", f"{self.folder}/{version}")
        if [path.getName() for path in self._documents(version)[1]] != [
            f"{commit_id}.json"
        ]:
            raise ConcurrentWriteError(
                f"another writer has made entry {version} of {self.folder}"
            )

    def _documents(self, version: int) -> tuple[JavaObject, list[JavaObject]]:
        fs, pattern = resolve_hadoop_path(self.spark, f"{self.folder}/{version}/*.json")
        return fs, [status.getPath() for status in fs.globStatus(pattern)]
