import random
from itertools import combinations

import pyarrow as pa
import pytest

from campaignlake.llm import queries
from campaignlake.llm.anchors import assign_anchors, find_hamming_edges
from campaignlake.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    reference_connected_components,
)
from tests.llm.definitions import reference_simhash

ALL_BITS = (1 << 64) - 1


def close(left: int, right: int, max_distance: int) -> bool:
    return ((left ^ right) & ALL_BITS).bit_count() <= max_distance


def generate_fingerprints() -> list[int]:
    """Generate fingerprint chains that flip up to eight random bits per step, plus one dense cluster."""
    rng, fingerprints = random.Random(3), set()
    for _ in range(80):
        value = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
            )
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(28, 64), rng.randint(2, 5)))
        for _ in range(150)
    }
    return sorted(value - (value >> 63 << 64) for value in fingerprints)


def test_query_matches_brute_force_pairwise_comparison(spark, corpus_dir, corpus_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in corpus_texts.items()
    }
    component_ids = reference_connected_components(
        fingerprints,
        (
            ids
            for ids in combinations(fingerprints, 2)
            if close(*map(fingerprints.get, ids), 4)
        ),
    )
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }
    assert (
        index_by_id(
            queries.near_duplicates(spark, corpus_dir), "fingerprint", "component_id"
        )
        == expected
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root]
        for doc_id, root in component_ids.items()
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 4096), (3, 4096), (4, 4096), (4, 8), (6, 4096)]
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, tile_size):
    fingerprints = generate_fingerprints()
    edges = find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        tile_size,
    ).collect()
    pairs = [pair for pair in combinations(fingerprints, 2) if close(*pair, distance)]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_primary_anchors_are_within_covering_radius_and_probed_anchors_within_search_radius(
    spark,
):
    fingerprint = 0x0123_4567_89AB_CDEF
    assignments = assign_anchors(
        spark.createDataFrame(pa.table({"fingerprint": [fingerprint]})), 4
    ).collect()
    distances = {
        (half, is_primary): [] for half in (0, 1) for is_primary in (True, False)
    }
    for anchor, _, is_primary in assignments:
        half_bits = fingerprint >> 32 * (anchor % 2) & (1 << 31) - 1
        distances[anchor % 2, is_primary].append((half_bits ^ anchor // 2).bit_count())
    assert distances[0, True] in ([0], [1]) and distances[1, True] in ([0], [1])
    assert (max(distances[0, False]), len(distances[0, False])) == (3, 156)
    assert max(distances[1, False]) <= 2


def test_dense_cluster_is_connected_with_far_fewer_edges_than_matching_pairs(spark):
    cluster = [sum(1 << bit for bit in bits) for bits in combinations(range(40), 2)]
    edges = find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": cluster})), 4
    ).collect()
    assert len(set(reference_connected_components(cluster, edges).values())) == 1
    assert len(edges) < 20 * len(cluster)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS.values(), "One", "one TWO three", "ÄB c d e", "a " * 70000],
    ids=len,
)
def test_simhash_matches_reference_on_edge_case_texts(text):
    assert simhash(text.encode(), 4) & ALL_BITS == reference_simhash(text)


def test_handles_edge_case_rows(odd_docs):
    deduplicated_docs = drop_near_duplicates(odd_docs)
    assert deduplicated_docs.columns == odd_docs.columns
    assert index_by_id(deduplicated_docs, "fingerprint") == dict.fromkeys(
        set(EDGE_CASE_TEXTS) - {2, 3}, "mine"
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
