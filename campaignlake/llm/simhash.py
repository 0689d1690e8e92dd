"""SimHash near-duplicate detection, matching fingerprints through the anchor points of a covering code."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from campaignlake.llm.anchors import find_hamming_edges
from campaignlake.llm.corpus import select_texts, exclude_documents
from campaignlake.llm.tasks import map_rows
from campaignlake.operators.graph import connected_components
from campaignlake.operators.joins import lookup_join
from campaignlake.storage.scratch import materialize

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster (doc_id, text) documents by SimHash and return (doc_id, fingerprint, component_id).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    component_id is the smallest doc_id in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Fingerprints are deduplicated before the search.
    Null and duplicate ids are handled as in ``deduplicate_by_id``, other columns are ignored, and
    empty input returns no rows.
    """

    def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, simhash(text, shingle_words)) for doc_id, text in rows)

    texts = select_texts(docs).select("doc_id", F.col("text").cast("binary"))
    fingerprints = materialize(
        map_rows(texts, compute_fingerprints, "doc_id long, fingerprint long")
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_hamming_edges(vertices.select("fingerprint"), max_distance)
    )
    vertices = vertices.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    vertices = vertices.withColumn("root", F.coalesce("root", "fingerprint"))
    components = lookup_join(
        vertices,
        vertices.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, with all its columns."""
    return exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id != component_id"
        ),
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )
