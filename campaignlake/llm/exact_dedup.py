"""Exact deduplication by composable polynomial fingerprints.

The fingerprint of the bytes b is the sum of b[i] * BASE^i, modulo two primes. The fingerprint of a
concatenation can be derived from its parts: H(xy) = H(x) + BASE^len(x) * H(y). Chunks of a large
document can therefore be hashed by separate tasks: each shifts its hash by the chunk's byte offset,
and the results are summed. Matching fingerprints only identify duplicate candidates: each is then
verified, chunk by chunk, against its group's representative.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.corpus import select_texts, exclude_documents
from campaignlake.llm.tasks import map_rows
from campaignlake.operators.joins import lookup_join, stack
from campaignlake.storage.scratch import broadcast_if_small, materialize

# Characters ignored when comparing texts.
WHITESPACE = " \t\n\x0b\x0c\r"

_FINGERPRINT_COLUMNS = ["n_bytes", "low", "high"]
_CHUNK_SCHEMA = "doc_id long, tag long, start long, chunk binary"
_HASH_TERM_SCHEMA = "doc_id long, n_chars long, n_bytes long, low long, high long"


@dataclass(frozen=True)
class PolynomialHash:
    """Chunked polynomial hash. Primes under 2^31 and chunks of up to 16 MB keep all sums within 64 bits."""

    chunk_bytes: int = 1 << 16
    primes: tuple[int, int] = (2_147_483_647, 2_147_483_629)
    base: int = 1_103_515_245

    def cut(self, docs: Iterator[tuple]) -> Iterator[tuple]:
        """Remove whitespace and split (doc_id, tag, text bytes) rows into (doc_id, tag, start, chunk) rows.

        An empty text yields one empty chunk.
        """
        for doc_id, tag, text in docs:
            content = text.translate(None, WHITESPACE.encode())
            for start in range(0, len(content) or 1, self.chunk_bytes):
                yield doc_id, tag, start, content[start : start + self.chunk_bytes]

    def terms(self, chunks: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each chunk's contribution to its document's length and to its hash for each prime."""
        powers = np.stack([self._powers(prime) for prime in self.primes])
        for doc_id, tag, start, chunk in chunks:
            chunk_hashes = (
                powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
            ).tolist()
            shifted_hashes = (
                chunk_hash * pow(self.base, start, prime) % prime
                for chunk_hash, prime in zip(chunk_hashes, self.primes, strict=True)
            )
            yield doc_id, tag, len(chunk), *shifted_hashes

    def _powers(self, prime: int) -> np.ndarray:
        powers = np.ones(1, np.int64)
        while len(powers) < self.chunk_bytes:
            powers = np.concatenate(
                [powers, powers * pow(self.base, len(powers), prime) % prime]
            )
        return powers


def normalize_text(text: Column) -> Column:
    """Normalize a text for comparison by removing whitespace and replacing null with an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE,
        F.coalesce(text, F.lit("")),
    )


def find_exact_duplicates(
    docs: DataFrame, hasher: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept) for each (doc_id, text) document.

    Texts are duplicates if they are identical ignoring whitespace; null, empty and blank texts form one
    group. Each group keeps its longest original text, with ties broken by smallest id. Fingerprint
    collisions cost an extra pass and never merge different texts. Null and duplicate ids are handled
    as in ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    fingerprints = materialize(compute_fingerprints(texts, hasher))
    pass_results, unresolved = [], fingerprints
    while not pass_results or not unresolved.isEmpty():
        pass_results.append(
            materialize(
                _compare_with_representatives(
                    texts, _find_duplicate_candidates(unresolved), hasher
                )
            )
        )
        unresolved = fingerprints.join(
            pass_results[-1].filter(~F.col("equal")), "doc_id", "left_semi"
        )
    members = stack(pass_results).filter("equal").select("doc_id", "keep_id")
    groups = lookup_join(
        members,
        members.groupBy("keep_id").agg(F.count("*").alias("group_size")),
        ["keep_id"],
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def compute_fingerprints(
    texts: DataFrame, hasher: PolynomialHash = PolynomialHash()
) -> DataFrame:
    """Return (doc_id, n_chars, n_bytes, low, high) for each text. The result is independent of chunk size.

    Single-chunk texts are hashed without a shuffle. Chunks of longer texts are repartitioned across the cluster.
    """
    encoded_texts = texts.select(
        "doc_id", F.length("text"), F.col("text").cast("binary")
    )
    is_long = F.octet_length("text") > hasher.chunk_bytes
    short_text_terms = map_rows(
        encoded_texts.filter(~is_long),
        lambda docs: hasher.terms(hasher.cut(docs)),
        _HASH_TERM_SCHEMA,
    )
    long_text_chunks = map_rows(
        encoded_texts.filter(is_long), hasher.cut, _CHUNK_SCHEMA
    ).repartition("doc_id", "start")
    terms = short_text_terms.unionByName(
        map_rows(long_text_chunks, hasher.terms, _HASH_TERM_SCHEMA)
    )
    low_modulus, high_modulus = hasher.primes
    return terms.groupBy("doc_id", "n_chars").agg(
        F.sum("n_bytes").alias("n_bytes"),
        (F.sum("low") % low_modulus).alias("low"),
        (F.sum("high") % high_modulus).alias("high"),
    )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return (doc_id, keep_id) for documents that share a fingerprint, including each group's representative."""
    representative_id = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"]
    representatives = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
        representative_id.alias("keep_id"), F.count("*").alias("size")
    )
    return materialize(
        lookup_join(
            fingerprints,
            representatives.filter("size > 1"),
            _FINGERPRINT_COLUMNS,
            "inner",
        ).select("doc_id", "keep_id")
    )


def _compare_with_representatives(
    texts: DataFrame, candidates: DataFrame, hasher: PolynomialHash
) -> DataFrame:
    """Return (doc_id, keep_id, equal), comparing chunk by chunk so that no task holds a whole group or document."""
    candidate_texts = texts.join(broadcast_if_small(candidates), "doc_id")
    candidate_texts = candidate_texts.select(
        "doc_id", "keep_id", F.col("text").cast("binary")
    )
    chunks = materialize(
        map_rows(candidate_texts, hasher.cut, _CHUNK_SCHEMA).withColumnRenamed(
            "tag", "keep_id"
        )
    )
    representative_chunks = chunks.filter("doc_id = keep_id").select(
        "keep_id", "start", F.col("chunk").alias("original")
    )
    chunk_pairs = lookup_join(chunks, representative_chunks, ["keep_id", "start"])
    return chunk_pairs.groupBy("doc_id", "keep_id").agg(
        F.every(F.col("chunk") == F.col("original")).alias("equal")
    )
