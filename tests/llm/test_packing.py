import math
import struct
import sys
import zlib
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campaignlake.llm import packing, queries
from campaignlake.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_chunk,
    pack_sequences,
)
from campaignlake.llm.tasks import BATCH_BYTES, map_batches
from campaignlake.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.definitions import count_gapless_sequences


def reference_chunks(
    texts: dict[int, str], capacity: int
) -> dict[tuple[int, int], bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    chunks = {}
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch([*texts.values()], False, False), strict=True
    ):
        ids = [*encoding.ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks[doc_id, start // capacity] = struct.pack(f"<{len(chunk)}I", *chunk)
    return chunks


def test_replaces_smallest_item_with_tighter_fitting_pair():
    # Greedy packing alone would produce three bins: 5+4, 4+3+2 and 2.
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]


def test_replacement_pair_does_not_use_same_item_twice():
    assert list(best_two_fit({6: 1, 3: 1, 2: 1}, 10)) == [
        ({6: 1, 3: 1}, 1),
        ({2: 1}, 1),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)
    )
)
def test_packs_each_item_once_with_plan_size_bounded_by_distinct_lengths(histogram):
    plan = list(best_two_fit(histogram, 40))
    packed = Counter()
    for pattern, num_bins in plan:
        assert (
            num_bins > 0
            and sum(length * count for length, count in pattern.items()) <= 40
        )
        packed.update({length: count * num_bins for length, count in pattern.items()})
    assert packed == histogram
    assert len(plan) <= 7 * len(histogram)


def test_query_matches_reference_token_ids_and_packs_within_one_sequence_of_optimal(
    spark, corpus_dir, corpus_texts
):
    rows = queries.packed_documents(spark, corpus_dir).collect()
    chunks = reference_chunks(corpus_texts, 4096)
    expected = [
        (*key, key[1] * 4096, len(ids) // 4, zlib.crc32(ids))
        for key, ids in chunks.items()
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_gapless_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_many_equal_length_chunks_fill_sequences_to_capacity(spark):
    chunks = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 4L, 3L) AS length", "7 AS lot"
    )
    rows = pack_sequences(
        chunks.withColumn("offset", F.lit("stale")), capacity=10
    ).collect()
    assert count_gapless_sequences(rows, 10) == 2000
    assert len({row.doc_id for row in rows}) == len(rows) == 6000 and {
        row.lot for row in rows
    } == {7}


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="no length between"):
        pack_sequences(
            spark.range(2).selectExpr(
                "id AS doc_id", "0 AS piece", "id + 10 AS length"
            ),
            capacity=10,
        )


def test_edge_case_rows_round_trip_through_assembled_sequences(odd_docs):
    packed = pack_sequences(
        tokenize_and_chunk(
            odd_docs, resolve_tokenizer_path(queries.TOKENIZER_FILE), capacity=512
        ),
        capacity=512,
    )
    sequences = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    actual = {
        (row.doc_id, row.piece): sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        for row in packed.collect()
    }
    assert actual == reference_chunks(EDGE_CASE_TEXTS, 512)


def test_empty_input_returns_no_rows(no_docs):
    assert queries.packing_layout(no_docs).collect() == []


def test_token_id_cache_stays_bounded_without_evicting_frequent_words():
    encode_counts = Counter()

    def fake_encode(pre_token: str) -> list[int]:
        encode_counts[pre_token] += 1
        return [int(pre_token), 7]

    cache = packing._TokenIdCache(SimpleNamespace(ids=fake_encode))
    for token_id in range(1_000_000):
        assert cache[str(token_id)] == struct.pack("<2I", token_id, 7)
        if token_id % 50_000 == 0:
            assert cache["0"] == struct.pack("<2I", 0, 7)
            assert sum(map(sys.getsizeof, [cache, *cache, *cache.values()])) < 48 << 20
    assert encode_counts["0"] == 1


def test_map_batches_passes_all_rows_in_size_limited_batches(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"texts": [batch.num_rows], "size": [batch.nbytes]})
            for batch in batches
        )

    texts = spark.range(3000, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    batch_stats = map_batches(texts, measure_batches, "texts long, size long").collect()
    assert sum(batch.texts for batch in batch_stats) == 3000
    assert max(batch.size for batch in batch_stats) < 1.1 * BATCH_BYTES
