"""Approximate nearest neighbours by multi-index hashing.

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantisation (Gong and
Lazebnik, 2011). The codes are split into substrings, each with its own hash table. A code within a
Hamming radius of a query's has a substring within that substring's share of the radius, so probing
the tables finds all such codes (Norouzi et al., 2012). Their vectors are then ranked by exact distance.

Rows are hash-partitioned into shards by id, which distributes even identical vectors evenly. Each
task indexes one shard and processes one block of queries.
"""

import functools
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.corpus import bounded_sample, deduplicate_by_id
from campaignlake.llm.tasks import Batches, map_batches, concat_ranges
from campaignlake.operators.dedup import top_n_per_key
from campaignlake.storage.scratch import materialize

CODE_BITS = 64
_ROTATION_ITERATIONS = 30
_ROW_BATCH_SIZE = 2048
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Coder:
    """Encodes vectors as binary codes: subtracts ``centre``, projects onto the columns of ``axes`` and takes the signs."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray) -> "Coder":
        """Fit a rotation of the principal axes that minimises the quantisation error on the sample."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -CODE_BITS:
        ]
        projected = centred @ principal_axes
        rotation = _orthonormalize(
            np.random.default_rng(0).standard_normal((projected.shape[1], CODE_BITS))
        )
        for _ in range(_ROTATION_ITERATIONS):
            rotation = _orthonormalize(projected.T @ np.sign(projected @ rotation))
        return cls(centre, principal_axes @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return (
            np.packbits((vectors - self.centre) @ self.axes > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )

    def with_codes(self, vectors: DataFrame) -> DataFrame:
        """Return (vec_id, embedding, code) for the already validated ``vectors`` that match this coder's dimension."""

        def encode(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "code",
                    pa.array(self.codes(_to_matrix(batch["embedding"])).view(np.int64)),
                )

        matching_vectors = vectors.filter(F.size("embedding") == len(self.centre))
        return map_batches(
            matching_vectors,
            encode,
            f"vec_id long, embedding {dict(matching_vectors.dtypes)['embedding']}, code long",
        )


class MultiIndexHashTables:
    """One hash table per substring of the ``codes``, each with about as many buckets as there are codes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        num_tables = math.ceil(CODE_BITS / min(max(len(codes).bit_length() - 1, 4), 16))
        for shift, end in pairwise(
            CODE_BITS * i // num_tables for i in range(num_tables + 1)
        ):
            width = end - shift
            keys = (codes >> shift & (1 << width) - 1).astype(np.int64)
            sizes = np.bincount(keys, minlength=1 << width)
            self.tables.append(
                (shift, width, np.argsort(keys), np.cumsum(sizes) - sizes, sizes)
            )

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance ``radius`` of ``code``."""
        matches = []
        for table_index, (shift, width, order, starts, sizes) in enumerate(self.tables):
            # A code exceeding this radius in every substring would differ in at least radius + 1 bits.
            substring_radius = (radius - table_index) // len(self.tables)
            buckets = _bit_flip_masks(width, substring_radius) ^ (
                code >> shift & (1 << width) - 1
            )
            candidates = order[concat_ranges(starts[buckets], sizes[buckets])]
            matches.append(
                candidates[np.bitwise_count(self.codes[candidates] ^ code) <= radius]
            )
        return np.unique(np.concatenate(matches))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    sample_size: int = 8192,
    shard_rows: int = 16384,
    num_probes: int = 512,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate ``k`` nearest vectors by Euclidean distance.

    Both inputs are (vec_id, embedding), and a query never matches the row with its own id. Ties go to
    the smaller vec_id. Every row is indexed; only the rotation is fitted on a sample of at most
    ``sample_size`` rows. The search radius comes from ``calibrate_radius`` on at most ``num_probes`` rows,
    and is widened for a query that would get fewer than ``k`` results. With ``recall`` 1 it covers all
    codes, and the search is exact.

    Vectors that are null, all zero, contain null or non-finite components, or do not have the most common
    dimension are excluded. Null and duplicate ids are handled by ``deduplicate_by_id``, other columns are
    ignored, and empty input returns no rows.
    """
    vectors = filter_valid_vectors(vectors)
    sample = _sample_vectors(vectors, sample_size)
    coder = Coder.learn(sample)
    sample_codes = coder.codes(sample)
    encoded_vectors = materialize(coder.with_codes(vectors))
    encoded_queries = materialize(coder.with_codes(filter_valid_vectors(queries)))
    radius = calibrate_radius(encoded_vectors, k, recall, num_probes)

    def get_search_radius(code: int) -> int:
        """Widen the radius to cover k + 1 sample codes. The sample is also indexed, so this guarantees k results."""
        distances = np.bitwise_count(sample_codes ^ code)
        return max(
            radius,
            int(np.partition(distances, k)[k]) if len(distances) > k else CODE_BITS,
        )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [_NEIGHBOUR_SCHEMA.empty_table()]
        if shard.num_rows and query_block.num_rows:
            ids, points, codes = _to_numpy_columns(shard)
            tables = MultiIndexHashTables(codes)
            for query_id, query, code in zip(
                *_to_numpy_columns(query_block), strict=True
            ):
                candidates = tables.within(int(code), get_search_radius(int(code)))
                candidates = candidates[ids[candidates] != query_id]
                scores = _euclidean_distances(points[candidates], query)
                top_k = _top_k_indices(scores, ids[candidates], k)
                results.append(
                    pa.table(
                        [
                            np.full(len(top_k), query_id),
                            ids[candidates[top_k]],
                            scores[top_k],
                        ],
                        schema=_NEIGHBOUR_SCHEMA,
                    )
                )
        return pa.concat_tables(results).combine_chunks()

    num_shards, num_blocks = (
        max(1, math.ceil(df.count() / shard_rows))
        for df in (encoded_vectors, encoded_queries)
    )
    grouped_vectors = _replicate_to_shards(
        encoded_vectors, ("shard", num_shards), ("block", num_blocks)
    ).groupBy("shard", "block")
    grouped_queries = _replicate_to_shards(
        encoded_queries, ("block", num_blocks), ("shard", num_shards)
    ).groupBy("shard", "block")
    shard_results = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    ranked = top_n_per_key(
        shard_results, ["query_id"], [F.col("score"), F.col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def calibrate_radius(
    encoded_vectors: DataFrame, k: int, recall: float, num_probes: int
) -> int:
    """Return the smallest Hamming radius that achieves the target ``recall`` on rows of (vec_id, embedding, code).

    A single scan finds the exact ``k`` nearest neighbours of ``num_probes`` sampled rows. Neighbours get
    closer as a table grows, so the radius shrinks, and with it the fraction of rows that a query scans.
    """
    num_rows = encoded_vectors.count()
    if recall >= 1 or num_rows <= k:
        return CODE_BITS
    probe_ids, probe_points, probe_codes = _to_numpy_columns(
        bounded_sample(encoded_vectors, "vec_id", num_probes, num_rows).toArrow()
    )
    # Squared distances are computed from dot products, which lose precision far from the origin.
    origin = np.median(probe_points, axis=0)

    def find_nearest_in_partition(batches: Batches) -> Batches:
        scores = np.full((len(probe_ids), k), np.inf)
        hamming_distances = np.zeros((len(probe_ids), k), np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                ids, points, codes = _to_numpy_columns(
                    pa.table(batch.slice(start, _ROW_BATCH_SIZE))
                )
                batch_scores = (
                    np.square(points - origin).sum(axis=1)
                    - 2 * (probe_points - origin) @ (points - origin).T
                )
                scores = np.hstack(
                    [scores, np.where(probe_ids[:, None] == ids, np.inf, batch_scores)]
                )
                hamming_distances = np.hstack(
                    [hamming_distances, np.bitwise_count(probe_codes[:, None] ^ codes)]
                )
                top_k = np.argpartition(scores, k - 1, axis=1)[:, :k]
                scores = np.take_along_axis(scores, top_k, 1)
                hamming_distances = np.take_along_axis(hamming_distances, top_k, 1)
        yield pa.record_batch(
            {
                "probe": np.repeat(probe_ids, k),
                "farness": scores.ravel(),
                "bits": hamming_distances.ravel(),
            }
        )

    candidates = map_batches(
        encoded_vectors,
        find_nearest_in_partition,
        "probe long, farness double, bits int",
    )
    nearest = top_n_per_key(
        candidates, ["probe"], [F.col("farness"), F.desc("bits")], k, "rank"
    )
    return int(
        np.quantile(nearest.select("bits").toArrow()["bits"], recall, method="higher")
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, embedding) for vectors whose components are all finite and not all zero."""
    vectors = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    ).select(F.col("vec_id").cast("long"), "embedding")


def _sample_vectors(vectors: DataFrame, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` vectors of the most common dimension. Empty input gives a placeholder with no matches."""
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if not most_common:
        return np.zeros((1, 1))
    matching_vectors = vectors.filter(F.size("embedding") == most_common.length)
    return _to_matrix(
        bounded_sample(matching_vectors, "vec_id", sample_size, most_common["count"])
        .toArrow()["embedding"]
        .combine_chunks()
    )


def _replicate_to_shards(
    df: DataFrame, hash_axis: tuple[str, int], replicate_axis: tuple[str, int]
) -> DataFrame:
    """Hash each row to one partition of ``hash_axis`` and replicate it to every partition of ``replicate_axis``."""
    df = df.withColumn(
        hash_axis[0], F.pmod(F.xxhash64("vec_id"), hash_axis[1]).cast("int")
    )
    return df.withColumn(
        replicate_axis[0], F.explode(F.sequence(F.lit(0), F.lit(replicate_axis[1] - 1)))
    )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    candidates = (
        np.flatnonzero(scores <= np.partition(scores, k)[k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.lexsort((ids[candidates], scores[candidates]))[:k]]


def _euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - query).sum(axis=1))


@functools.cache
def _bit_flip_masks(width: int, max_set_bits: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_set_bits`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) <= max_set_bits)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _to_numpy_columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = table["code"].to_numpy().view(np.uint64)
    return (
        table["vec_id"].to_numpy(),
        _to_matrix(table["embedding"].combine_chunks()),
        codes,
    )
