"""Corpus table readers, and the id deduplication and sampling helpers shared by this package's operators."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.operators.dedup import top_n_per_key
from campaignlake.storage.scratch import broadcast_if_small, materialize


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables in ``folder``, each stored as ``<table name>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: (doc_id, text, lang, source, n_chars)."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels table: (doc_id, quality, toxic). Only some documents have labels."""
        return self._read("labels")

    def pages(self) -> DataFrame:
        """Read the pages table: (page_id, url, html)."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: (vec_id, embedding)."""
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate ``df`` so that ``key`` is a primary key.

    Rows with a null key are dropped. For duplicate keys, the row with the greatest ``content`` is
    kept, with nulls ranked last. Duplicate detection reads only the key column, and only rows with
    duplicate keys are ranked.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    duplicates = df.join(duplicate_keys, key, "left_semi").select(
        key, F.struct("*").alias("row")
    )
    order_by = [F.col("row")[content].desc_nulls_last(), F.to_json("row")]
    deduplicated = top_n_per_key(duplicates, [key], order_by, 1, "rank").select("row.*")
    return df.join(
        duplicate_keys, df[key] == duplicate_keys[key], "left_anti"
    ).unionByName(deduplicated)


def select_texts(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text), deduplicated by id, with null text replaced by an empty string.

    Other columns are dropped to avoid name collisions downstream.
    """
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, deduplicated by id and with all columns."""
    docs = deduplicate_by_id(docs)
    rejected_ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def draw(key: str, salt: str) -> Column:
    """Hash ``key`` with ``salt`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.col(key)), 11) / float(
        1 << 53
    )


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest key hashes.

    A pre-filter based on ``total_rows`` limits the sort to slightly more than ``sample_size`` rows.
    """
    key_hash = draw(key, "sample")
    return (
        df.filter(key_hash * total_rows < sample_size + 8 * math.sqrt(sample_size) + 32)
        .orderBy(key_hash)
        .limit(sample_size)
    )
