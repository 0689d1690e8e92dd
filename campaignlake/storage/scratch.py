"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from campaignlake.session import is_local
from campaignlake.storage.files import resolve_hadoop_path

MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="campaignlake-", ignore_cleanup_errors=True
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder under the checkpoint folder, to be deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary folder and read it back.

    This truncates the lineage, lets several readers reuse the result with column pruning, and gives
    Spark accurate size statistics for choosing between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    folder = create_temp_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    materialized = spark.read.schema(df.schema).parquet(folder)
    _MATERIALIZED_FOLDERS[materialized] = folder
    return materialized


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then delete the previous iteration's folder."""
    materialized = materialize(next_df)
    delete_materialized(previous_df)
    return materialized


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the folders that ``materialize`` created for ``dfs``, which must not be read afterwards."""
    for df in dfs:
        fs, hadoop_path = resolve_hadoop_path(
            df.sparkSession, _MATERIALIZED_FOLDERS.pop(df)
        )
        fs.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each action's shuffle files when it ends, without waiting for garbage collection.

    A chain of materialized steps then only needs enough disk space for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the materialized ``df`` is within the size and row limits."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= MAX_BROADCAST_BYTES and df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``can_broadcast`` allows it. Otherwise the join shuffles."""
    return df.hint("broadcast") if can_broadcast(df) else df
