import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignlake.llm import queries
from campaignlake.llm.neighbours import (
    Coder,
    MultiIndexHashTables,
    calibrate_radius,
    find_nearest_neighbours,
)


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def brute_force_knn(
    points: dict[int, list[float]], query_id: int, k: int = 10
) -> list[tuple[float, int]]:
    return sorted(
        (math.dist(points[query_id], points[vec_id]), vec_id)
        for vec_id in points
        if vec_id != query_id
    )[:k]


def collect_neighbours(result) -> dict[int, list[tuple[float, int]]]:
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        neighbours_by_query[query_id].append((score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def generate_clustered_points(count: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, dimension)) * np.linspace(2, 0.2, dimension)
    return (
        centres[rng.integers(30, size=count)]
        + 0.3 * rng.standard_normal((count, dimension))
    ).astype("f4")


def compute_recall(neighbours_by_query: dict, points: dict) -> float:
    hits = sum(
        len(
            {i for _, i in neighbours}
            & {i for _, i in brute_force_knn(points, query_id)}
        )
        for query_id, neighbours in neighbours_by_query.items()
    )
    return hits / (10 * len(neighbours_by_query))


@pytest.mark.parametrize("count", [1, 40, 3000])
def test_probing_returns_exactly_the_codes_within_the_radius(count):
    rng = np.random.default_rng(1)
    codes = (
        np.packbits(rng.random((count, 64)) < rng.random((count, 1)), axis=1)
        .view(np.uint64)
        .ravel()
    )
    tables = MultiIndexHashTables(codes)
    for code in (0, 2**64 - 1, int(codes[0])):
        for radius in (*range(14), 29, 64):
            assert list(tables.within(code, radius)) == list(
                np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            )


def test_learned_rotation_has_lower_quantisation_error_than_random_rotation():
    sample = generate_clustered_points(2000, 64).astype(float)
    coder = Coder.learn(sample)
    random_axes = np.linalg.qr(np.random.default_rng(5).standard_normal((64, 64))).Q
    assert coder.axes @ coder.axes.T == pytest.approx(np.eye(64))
    learned_margin, random_margin = (
        np.abs((sample - coder.centre) @ axes).mean()
        for axes in (coder.axes, random_axes)
    )
    assert learned_margin > 1.08 * random_margin


def test_query_has_high_recall_and_exact_distances(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").to_pydict()
    points = dict(zip(table["vec_id"], table["embedding"], strict=True))
    neighbours_by_query = collect_neighbours(
        queries.embedding_neighbours(spark, str(data_dir / "sf0.1"))
    )
    assert set(neighbours_by_query) == {
        vec_id for vec_id in points if vec_id % 100 == 0
    }
    for query_id, neighbours in neighbours_by_query.items():
        assert len(neighbours) == 10 and neighbours == sorted(neighbours)
        assert [score for score, _ in neighbours] == pytest.approx(
            [math.dist(points[query_id], points[i]) for _, i in neighbours]
        )
    assert compute_recall(neighbours_by_query, points) >= 0.9


@pytest.mark.parametrize("dimension", [8, 100])
def test_recall_stays_high_with_small_sample_and_multiple_shards_and_blocks(
    spark, dimension
):
    points = dict(enumerate(generate_clustered_points(900, dimension).tolist()))
    vectors = embeddings(spark, points.items())
    neighbours_by_query = collect_neighbours(
        find_nearest_neighbours(
            vectors, vectors.filter("vec_id < 250"), sample_size=400, shard_rows=200
        )
    )
    assert (
        len(neighbours_by_query) == 250
        and compute_recall(neighbours_by_query, points) >= 0.95
    )


def test_calibrated_radius_matches_true_neighbour_quantile_and_shrinks_as_table_grows(
    spark,
):
    points = np.random.default_rng(3).standard_normal((30_000, 8)).astype("f4")
    coder = Coder.learn(points[:300].astype(float))
    indexed = coder.with_codes(embeddings(spark, enumerate(points.tolist())))
    sample = dict(enumerate(points[:300].tolist()))
    codes = coder.codes(points[:300])
    hamming_distances = [
        int(codes[query_id] ^ codes[vec_id]).bit_count()
        for query_id in sample
        for _, vec_id in brute_force_knn(sample, query_id)
    ]
    radius = calibrate_radius(
        indexed.filter("vec_id < 300").repartition(40), 10, 0.9, 300
    )
    assert radius == np.quantile(hamming_distances, 0.9, method="higher")
    assert calibrate_radius(indexed, 10, 0.9, 300) < 0.7 * radius


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_points = {
        0: [1.0, 0.0],
        9: [1.0, 1.0],
        3: [1.0, -1.0],
        5: [1.0, 0.0],
        -4: [2.0**100, 0.0],
    }
    invalid_points = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_points.items(),
        (9, [1.0, 1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_points, 20),
    ]
    vectors = embeddings(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("code", "shard", "rank", "score")}
    )
    assert collect_neighbours(find_nearest_neighbours(vectors, vectors)) == {
        query_id: brute_force_knn(valid_points, query_id) for query_id in valid_points
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        find_nearest_neighbours(
            embeddings(spark, []), embeddings(spark, [(1, [1.0])])
        ).collect()
        == []
    )
