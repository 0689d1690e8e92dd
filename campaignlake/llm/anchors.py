"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

Anchors are the codewords of a covering code, so every fingerprint has a home anchor within the
covering radius. Each fingerprint also probes every anchor within the covering radius plus the
distance threshold. By the triangle inequality, this includes the home anchor of every fingerprint
it matches. At each anchor, resident fingerprints (those with this home anchor) are compared with
the probes. See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014).

A code over all 64 bits needs thousands of probes per fingerprint to be selective. Instead, each half
of the fingerprint has its own anchors and a share of the threshold: a pair within 4 bits is within 2
on the first half or within 1 on the second. The code is the perfect Hamming code on 31 bits, which
gives 2^26 anchors per half for about 172 probes per fingerprint.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.tasks import Batches, map_batches, concat_ranges, split_by_size
from campaignlake.operators.joins import lookup_join
from campaignlake.storage.scratch import broadcast_if_small, materialize

CODE_BITS = 31
COVERING_RADIUS = 1
# The bit-flip lookup table depends only on the distance threshold, and has about 73,000 rows at this limit.
MAX_SUPPORTED_DISTANCE = 7

_PAIR_BATCH_SIZE = 1 << 20
# Anchor skew is estimated from a sample with about this many fingerprints per full tile.
_SAMPLES_PER_TILE = 32


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 4096
) -> DataFrame:
    """Return (one, other) edges with the same connected components as all pairs within ``max_distance``.

    Expects distinct ``fingerprint`` values. Every matching pair is compared, but each task returns
    only a spanning forest of its matches. An anchor with more than about ``tile_size`` residents or
    probes is split into tiles that can run in separate tasks.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    # Each row fans out roughly 100x, so input file size is a poor guide to the partition count.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    assignments = assign_anchors(
        fingerprints.repartition(num_partitions, "fingerprint"), max_distance
    )
    tiled = _assign_tiles(
        assignments, _find_skewed_anchors(fingerprints, max_distance, tile_size)
    )
    return map_batches(
        tiled.repartition("tile").sortWithinPartitions("tile"),
        lambda batches: _compare_tiles(batches, max_distance),
        "one long, other long",
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to its home anchor and to every anchor within the probe radius, per half.

    Returns (anchor, fingerprint, resident), where ``resident`` is false for probe rows.
    """
    flip_masks = [
        {
            "half": half,
            "syndrome": reduce(xor, positions, 0),
            "flips": _bit_mask(positions),
            "resident": is_resident,
        }
        for half, threshold in enumerate((max_distance // 2, (max_distance - 1) // 2))
        for is_resident, radius in (
            (True, COVERING_RADIUS),
            (False, COVERING_RADIUS + threshold),
        )
        for weight in range(radius + 1)
        for positions in combinations(range(1, CODE_BITS + 1), weight)
    ]
    flip_masks = fingerprints.sparkSession.createDataFrame(
        pa.Table.from_pylist(flip_masks)
    )
    words = [
        F.shiftright("fingerprint", shift).bitwiseAND((1 << CODE_BITS) - 1)
        for shift in (0, 32)
    ]
    halves = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*words)).alias("half", "word")
    )
    # A flip mask turns a word into a codeword if and only if both have the same syndrome.
    assignments = halves.withColumn("syndrome", _syndrome(F.col("word"))).join(
        F.broadcast(flip_masks), ["half", "syndrome"]
    )
    anchor = F.col("word").bitwiseXOR(F.col("flips")) * 2 + F.col("half")
    return assignments.select(anchor.alias("anchor"), "fingerprint", "resident")


def _bit_mask(positions: tuple[int, ...]) -> int:
    return sum(1 << (pos - 1) for pos in positions)


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of a word's set bits, which is 0 for codewords."""
    positions = range(1, CODE_BITS + 1)
    parity_masks = [
        _bit_mask(tuple(pos for pos in positions if pos >> bit & 1))
        for bit in range(CODE_BITS.bit_length())
    ]
    return reduce(
        add,
        (
            F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << bit)
            for bit, mask in enumerate(parity_masks)
        ),
    )


def _find_skewed_anchors(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return (anchor, rows, columns) grid sizes for anchors that need more than one tile.

    Sizes are estimated from a sample, which affects load balancing but not correctness.
    """
    stride = max(1, tile_size // _SAMPLES_PER_TILE)
    sampled = assign_anchors(
        fingerprints.filter(F.pmod(F.hash("fingerprint"), stride) == 0), max_distance
    )

    def estimate_splits(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) * stride / tile_size), F.lit(1))

    is_resident = F.col("resident")
    grids = sampled.groupBy("anchor").agg(
        estimate_splits(is_resident).alias("rows"),
        estimate_splits(~is_resident).alias("columns"),
    )
    return broadcast_if_small(
        materialize(grids.filter(F.col("rows") * F.col("columns") > 1))
    )


def _assign_tiles(assignments: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Replicate each resident across one row of its anchor's tile grid, and each probe across one column.

    Returns (tile, fingerprint, resident).
    """
    num_rows = F.coalesce("rows", F.lit(1))
    num_cols = F.coalesce("columns", F.lit(1))
    is_resident = F.col("resident")
    salt = F.xxhash64("fingerprint")
    replica = F.col("step")
    num_replicas = F.when(is_resident, num_cols).otherwise(num_rows)
    replicated = lookup_join(assignments, skewed_anchors, ["anchor"]).withColumn(
        "step", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    tile_index = F.when(
        is_resident, F.pmod(salt, num_rows) * num_cols + replica
    ).otherwise(replica * num_cols + F.pmod(salt, num_cols))
    return replicated.select(
        (F.shiftleft(tile_index, CODE_BITS + 1) + F.col("anchor")).alias("tile"),
        "fingerprint",
        is_resident,
    )


def _compare_tiles(batches: Batches, max_distance: int) -> Batches:
    for tiles, fingerprints, is_resident in _rebatch_by_tile(batches):
        residents = fingerprints[is_resident]
        probes = fingerprints[~is_resident]
        probe_tiles = tiles[~is_resident]
        starts = np.searchsorted(probe_tiles, tiles[is_resident], "left")
        sizes = np.searchsorted(probe_tiles, tiles[is_resident], "right") - starts
        for chunk in split_by_size(sizes, _PAIR_BATCH_SIZE):
            src = np.repeat(residents[chunk], sizes[chunk])
            dst = probes[concat_ranges(starts[chunk], sizes[chunk])]
            distance = np.bitwise_count((src ^ dst).view(np.uint64))
            is_match = (distance > 0) & (distance <= max_distance)
            if is_match.any():
                yield pa.record_batch(
                    _reduce_to_star_edges(src[is_match], dst[is_match]),
                    names=["one", "other"],
                )


def _rebatch_by_tile(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Yield column arrays, rebatched so that no tile is split. Input must be sorted by tile, its first column."""
    pending = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if pending:
            columns = [
                np.concatenate(parts) for parts in zip(pending, columns, strict=True)
            ]
        last_tile_start = np.searchsorted(columns[0], columns[0][-1])
        yield [column[:last_tile_start] for column in columns]
        pending = [column[last_tile_start:] for column in columns]
    if pending:
        yield pending


def _reduce_to_star_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = parent != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[parent[is_leaf]]]
