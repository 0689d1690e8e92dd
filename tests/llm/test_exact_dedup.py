from collections import defaultdict
from itertools import product

from campaignlake.llm import queries
from campaignlake.llm.exact_dedup import (
    PolynomialHash,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from campaignlake.sql import get_query_sql
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, index_by_id, documents


def expected_groups(texts: dict[int, str]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[b"".join(text.encode().split())].append(doc_id)
    resolved_groups = [
        (min(ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id)), ids)
        for ids in groups.values()
    ]
    return {
        doc_id: (keep_id, len(ids), doc_id == keep_id)
        for keep_id, ids in resolved_groups
        for doc_id in ids
    }


def collect_duplicate_groups(docs_df, *args) -> dict[int, tuple]:
    return index_by_id(
        find_exact_duplicates(docs_df, *args), "keep_id", "group_size", "kept"
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(get_query_sql(queries.exact_duplicates), corpus_dir)
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, corpus_dir)), expected
    )
    assert not all(row["kept"] for row in expected)


def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark):
    texts = {1: "", 2: "a b", 3: LONG_TEXT[:5000]}
    expected = {}
    for doc_id, text in texts.items():
        content = b"".join(text.encode().split())
        hashes = [
            sum(
                byte * pow(PolynomialHash.base, i, prime)
                for i, byte in enumerate(content)
            )
            % prime
            for prime in PolynomialHash.primes
        ]
        expected[doc_id] = (len(content), *hashes)
    for chunk_bytes in (7, 1 << 16):
        fingerprints_df = compute_fingerprints(
            documents(spark, texts), PolynomialHash(chunk_bytes)
        )
        assert index_by_id(fingerprints_df, "n_bytes", "low", "high") == expected


def test_resolves_hash_collisions_by_comparing_chunks(spark):
    suffixes = ["".join(chars) for chars in product("abc", repeat=2)]
    texts = dict(
        enumerate(
            f"same start{separator}{suffix}"
            for suffix in suffixes
            for separator in ("", "\n", "\t")
        )
    )
    weak_hash = PolynomialHash(chunk_bytes=4, primes=(3, 3), base=2)
    assert (
        compute_fingerprints(documents(spark, texts), weak_hash)
        .select("low", "high")
        .distinct()
        .count()
        == 3
    )
    assert collect_duplicate_groups(
        documents(spark, texts), weak_hash
    ) == expected_groups(texts)


def test_matches_long_duplicates_across_shifted_chunks_ignoring_only_ascii_whitespace(
    spark,
):
    texts = {
        1: LONG_TEXT,
        2: LONG_TEXT.replace(" ", "\r\n"),
        3: f"{LONG_TEXT}.",
        4: "a b",
        5: "a\xa0b",
        6: "A b",
    }
    actual = collect_duplicate_groups(documents(spark, texts))
    assert actual == expected_groups(texts)
    assert [doc_id for doc_id, (_, _, is_kept) in actual.items() if not is_kept] == [1]


def test_handles_edge_case_rows(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert index_by_id(deduplicated_df, "kept") == {
        doc_id: "mine"
        for doc_id, group in expected_groups(EDGE_CASE_TEXTS).items()
        if group[2]
    }


def test_empty_input_returns_no_rows(no_docs):
    assert collect_duplicate_groups(no_docs) == {}
