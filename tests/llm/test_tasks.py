import sys
from types import SimpleNamespace

import pytest
from tokenizers import Tokenizer

from campaignlake.llm import packing, queries, tokenizer
from campaignlake.llm.tasks import map_rows
from campaignlake.llm.tokenizer import distribute_tokenizer, resolve_tokenizer_path

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


@pytest.fixture
def several_tasks_per_worker(spark):
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    return spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id AS doc_id", "'a few words' AS text"
    )


def test_worker_tokenizer_and_token_id_caches_are_cleared_between_steps(
    several_tasks_per_worker,
):
    def count_cache_entries(rows):
        return (
            (
                tokenizer._load_tokenizer.cache_info().currsize
                + packing._get_token_id_cache.cache_info().currsize,
            )
            for _ in rows
        )

    packing.tokenize_and_chunk(
        several_tasks_per_worker, resolve_tokenizer_path(queries.TOKENIZER_FILE)
    ).collect()
    assert set(
        map_rows(several_tasks_per_worker, count_cache_entries, "cached int").collect()
    ) == {(0,)}


def test_worker_caches_tokenizer_across_tasks_of_same_step(
    spark, several_tasks_per_worker
):
    load_tokenizer = distribute_tokenizer(
        spark, resolve_tokenizer_path(queries.TOKENIZER_FILE)
    )

    def count_cache_hits(rows):
        load_tokenizer()
        return ((tokenizer._load_tokenizer.cache_info().hits,) for _ in rows)

    assert any(
        row.reuses
        for row in map_rows(
            several_tasks_per_worker, count_cache_hits, "reuses int"
        ).collect()
    )


@pytest.mark.parametrize(
    "chosen, expected",
    [
        (None, "false"),
        (VECTORED_READS, "true"),
        (f"spark.hadoop.{VECTORED_READS}", None),
    ],
)
def test_vectored_reads_are_disabled_unless_set_in_session_config(
    spark, request, chosen, expected
):
    spark.conf.unset(VECTORED_READS)
    if chosen:
        spark.conf.set(chosen, "true")
        request.addfinalizer(lambda: spark.conf.unset(chosen))
    map_rows(spark.range(1), list, "id long")
    assert spark.conf.get(VECTORED_READS, None) == expected


def test_worker_token_id_cache_stays_under_24_mib():
    cache = packing._TokenIdCache(
        SimpleNamespace(ids=lambda pre_token: [int(pre_token), 7])
    )
    for token_id in range(240_000):
        assert cache[str(token_id)]
    assert sum(map(sys.getsizeof, [cache, *cache, *cache.values()])) < 24 << 20


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_byte_level_encoding_matches_reference_tokenizer(spark, name):
    code_points = [
        *range(0x800),
        *range(0x800, 0xD800, 61),
        *range(0xE000, 0x110000, 4001),
    ]
    text = " ".join(
        f"{chr(code_point)} a{chr(code_point)}" for code_point in code_points
    )
    subword_tokenizer = distribute_tokenizer(spark, resolve_tokenizer_path(name))()
    actual = [
        token_id
        for window in subword_tokenizer.pre_tokens(text)
        for pre_token in window
        for token_id in subword_tokenizer.ids(pre_token)
    ]
    assert (
        actual
        == Tokenizer.from_file(resolve_tokenizer_path(name))
        .encode(text, add_special_tokens=False)
        .ids
    )
