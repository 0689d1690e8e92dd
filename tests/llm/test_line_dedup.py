import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campaignlake.llm import edit_similarity, line_dedup, queries
from campaignlake.llm.edit_keys import find_shared_blocking_keys
from campaignlake.llm.edit_similarity import is_similar
from campaignlake.llm.line_dedup import (
    find_close_fingerprint_pairs,
    dedup_lines,
    fingerprint_lines,
)
from campaignlake.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    replace_random_words,
)
from tests.llm.definitions import (
    edit_distance,
    line_fingerprint,
    reference_deduplicate_lines,
)


def test_query_matches_all_pairs_reference(spark, corpus_dir, corpus_texts):
    result_df = queries.deduplicated_lines(spark, corpus_dir)
    assert index_by_id(result_df, "text") == reference_deduplicate_lines(corpus_texts)


def test_keeps_first_occurrence_and_preserves_non_duplicate_lines(spark):
    long_line = generate_text(1, 2000)
    texts = {
        2: f"Accept ALL cookies!\n\nsecond page\n{replace_random_words(long_line, 1)}\n---\nsecond page",
        1: f"accept all  cookies\n\nfirst page\r\n{long_line}\n---",
        3: "Accept all cookies.",
        4: "Copyright 2019 Example Press\nScores: 10 20 30",
        5: "Copyright 2024, Example Press\nScores: 10 20 31\nScores: 47 58 69",
    }
    actual = index_by_id(
        dedup_lines(documents(spark, texts), count_as="removed"), "text", "removed"
    )
    expected_changes = {
        2: ("\nsecond page\n---", 3),
        3: ("", 1),
        5: ("Scores: 47 58 69", 2),
    }
    assert (
        actual
        == {doc_id: (text, 0) for doc_id, text in texts.items()} | expected_changes
    )


def test_clusters_chains_and_false_positives_match_reference_components(spark):
    rng = random.Random(5)
    original = generate_text(2, 60)
    cluster = [
        replace_random_words(original, seed, rng.randint(1, 2)) for seed in range(60)
    ]
    chain = [generate_text(3, 80)]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], seed))
    # Permutations of the same words share a fingerprint but are not similar. Each gets its own near-duplicates.
    shuffled_lines = [" ".join(rng.sample(original.split(), 60)) for _ in range(4)]
    variants = [f"{line.split()[i]} {line}" for line in shuffled_lines for i in (5, 9)]
    lines = [original, *cluster, *chain, *shuffled_lines, *variants]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::30]) for doc_id in range(30)}
    actual = index_by_id(dedup_lines(documents(spark, texts), max_distance=4), "text")
    assert actual == reference_deduplicate_lines(texts)
    retained_lines = {line for text in actual.values() for line in text.split("\n")}
    assert len(retained_lines.intersection(shuffled_lines + variants)) == len(
        shuffled_lines
    )
    assert len(retained_lines.intersection(cluster)) < len(cluster) / 2


@pytest.fixture(scope="module")
def edited_copies(spark) -> tuple[dict, dict]:
    """Return the actual and expected deduplicated texts by doc_id.

    The documents hold original lines (1), reworded copies (2), and short (3) and long (4) copies with typos.
    """
    # Synthetic lines, plus copies with a tenth of the words replaced or a typo in every twelfth character.
    lines = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([1, 2, 3, 5, 8, 12, 20, 40, 60, 150] * 6)
    ]
    reworded = [
        replace_random_words(line, seed, (line.count(" ") + 3) // 10)
        for seed, line in enumerate(lines[:30])
    ]
    mistyped = [
        "".join("ø" if i % 12 == 2 else char for i, char in enumerate(line))
        for line in lines[30:]
    ]
    short_lines = [line for line in mistyped if len(line) <= 80]
    long_lines = [line for line in mistyped if len(line) > 80]
    texts = dict(
        enumerate(map("\n".join, (lines, reworded, short_lines, long_lines)), 1)
    )
    return index_by_id(
        dedup_lines(documents(spark, texts)), "text"
    ), reference_deduplicate_lines(texts)


def test_removes_similar_lines_regardless_of_fingerprint_distance(edited_copies):
    actual, expected = edited_copies
    assert [actual[doc_id] for doc_id in (1, 2, 3)] == [expected[1], "", expected[3]]


@pytest.mark.xfail(
    strict=True,
    reason="a typo in most words leaves a long line too few whole shingles to share a band",
)
def test_removes_long_lines_with_typos_in_most_words(edited_copies):
    actual, expected = edited_copies
    assert actual[4] == expected[4]


@pytest.mark.parametrize("key_blocks", [1, 2, 3])
def test_finds_all_close_fingerprints_for_any_key_block_count(spark, key_blocks):
    rng = random.Random(8)
    base_fingerprints = [rng.getrandbits(64) for _ in range(40)]
    variants = {
        base ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for base in base_fingerprints
        for n in range(5)
    }
    fingerprints = sorted(value - (value >> 63 << 64) for value in variants)
    pairs = find_close_fingerprint_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 3, key_blocks
    ).collect()
    assert sorted(pairs) == [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= 3
    ]


def test_fingerprints_cover_entire_long_lines_and_differ_for_shared_small_vocabulary(
    spark,
):
    rng = random.Random(1)
    vocabulary = generate_text(5, 40).split()
    lines = {0: generate_text(6, 140_000)} | {
        doc_id: " ".join(rng.choices(vocabulary, k=3000)) for doc_id in (1, 2)
    }
    actual = {
        row.doc_id: row.fingerprint % (1 << 64)
        for row in fingerprint_lines(documents(spark, lines)).collect()
    }
    assert actual == {doc_id: line_fingerprint(line) for doc_id, line in lines.items()}
    assert (actual[1] ^ actual[2]).bit_count() > 16


def evaluate_similarity(
    spark, pairs: list[tuple[str, str]], min_similarity: float
) -> list[bool]:
    pairs_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs, strict=True))), names=["one", "other"])
    )
    return [
        similar
        for (similar,) in pairs_df.select(
            is_similar(F.col("one"), F.col("other"), min_similarity)
        ).collect()
    ]


@pytest.mark.parametrize("tenths", [5, 8, 10])
def test_similarity_fast_paths_agree_with_exact_edit_distance(spark, tenths):
    rng = random.Random(tenths)
    vocabulary = ["a", "b", "ab", "é", "words", "sword"]
    pairs = []
    for _ in range(300):
        words = rng.choices(vocabulary, k=rng.randint(1, 40))
        edited = [
            token
            for word in words
            for token in rng.choices([[word], [], ["b"], [word, "ab"]], [12, 1, 1, 1])[
                0
            ]
        ]
        pairs.append((" ".join(words), " ".join(edited or ["a"])))
    expected = [
        10 * edit_distance(*pair) <= (10 - tenths) * max(map(len, pair))
        for pair in pairs
    ]
    assert (
        evaluate_similarity(spark, pairs, tenths / 10) == expected
        and len(set(expected)) == 2
    )


def test_matches_lines_too_long_for_edit_distance_despite_scattered_insertions(spark):
    words = generate_text(7, 150_000).split()
    edited = [f"{word} new" if i % 1000 == 0 else word for i, word in enumerate(words)]
    assert evaluate_similarity(spark, [(" ".join(words), " ".join(edited))], 0.8) == [
        True
    ]


def test_matches_shifted_and_mistyped_lines_without_full_edit_distance(
    spark, monkeypatch
):
    # Synthetic lines: one varied and one repetitive, plus copies missing every twentieth word or character.
    lines = [generate_text(8, 300), " ".join([generate_text(9, 27)] * 20)]
    fewer_words = [
        " ".join(word for i, word in enumerate(line.split()) if i % 20)
        for line in lines
    ]
    fewer_chars = [
        "".join(char for i, char in enumerate(line) if i % 20) for line in lines
    ]
    pairs = [
        *zip(lines * 2, fewer_words + fewer_chars, strict=True),
        (lines[0], generate_text(10, 300)),
    ]
    monkeypatch.setattr(edit_similarity, "within_edits", lambda *_: F.lit(False))
    assert evaluate_similarity(spark, pairs, 0.8) == [True, True, True, True, False]


def test_matches_repetitive_lines_with_changed_word_without_full_edit_distance(
    spark, monkeypatch
):
    # Each synthetic line repeats a single word, so no probe substring from one line occurs in the other.
    pairs = [
        (" ".join(["spam"] * 5000), " ".join([word] * 5000))
        for word in ("spams", "eggs")
    ]
    monkeypatch.setattr(edit_similarity, "within_edits", lambda *_: F.lit(False))
    assert evaluate_similarity(spark, pairs, 0.8) == [True, False]


def test_rejects_lines_sharing_only_a_passage_without_computing_edit_costs(
    spark, monkeypatch
):
    passage = generate_text(11, 60)
    lines = [
        f"{generate_text(n, n)} {passage} {generate_text(100 + n, 61 - n)}"
        for n in (1, 2, 30, 59, 60)
    ]
    for function_name in (
        "_replacing_words",
        "_replacing_the_middle",
        "_keeping_shared_runs",
        "_editing_piece_by_piece",
    ):
        monkeypatch.setattr(
            edit_similarity,
            function_name,
            lambda left, _: F.raise_error(left).cast("int"),
        )
    assert evaluate_similarity(spark, list(combinations(lines, 2)), 0.8) == [False] * 10


@pytest.mark.parametrize("tenths", [5, 8, 10])
def test_histogram_filter_has_no_false_negatives(spark, tenths):
    rng = random.Random(tenths)
    alphabet = "ab éÁÀя漢🙂"
    pairs = []
    for _ in range(300):
        chars = rng.choices(alphabet, k=rng.randint(1, 12))
        edited = [
            rng.choices([char, "", rng.choice(alphabet), 2 * char], [6, 1, 1, 1])[0]
            for char in chars
        ]
        pairs.append(("".join(chars), "".join(edited) or "a"))
    pairs_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs, strict=True))), names=["one", "other"])
    )
    histograms = [
        edit_similarity.char_histogram(F.col(name)) for name in pairs_df.columns
    ]
    rows = pairs_df.select(
        "*",
        histograms[0],
        edit_similarity.passes_histogram_filter(*histograms, tenths / 10),
    ).collect()
    for left, right, left_histogram, is_candidate in rows:
        assert sum(left_histogram.counts) == left_histogram.length == len(left)
        assert is_candidate or 10 * edit_distance(left, right) > (10 - tenths) * max(
            len(left), len(right)
        )
    assert not all(is_candidate for *_, is_candidate in rows)


def test_shared_passage_bucket_keeps_matches_and_prunes_remaining_pairs_by_histogram(
    spark, monkeypatch
):
    # Synthetic lines: a shared passage, then either words built from a different letter per line or the same words shuffled.
    suffixes = [
        [char * count for count in range(1, 17)] for char in "abcdefghijklmnopqrst"
    ]
    suffixes += [
        random.Random(seed).sample(generate_text(13, 30).split(), 30)
        for seed in range(4)
    ]
    lines = [" ".join([generate_text(12, 40), *suffix]) for suffix in suffixes]
    texts = {
        1: "\n".join(lines),
        2: "\n".join(replace_random_words(line, 1) for line in lines[:3]),
    }
    original_verify = line_dedup._verified
    compared_batches = []

    def record_and_verify(pairs_df, *args):
        compared_batches.append(pairs_df.select("line", "other_line").collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", record_and_verify)
    assert index_by_id(
        dedup_lines(documents(spark, texts), max_distance=0), "text"
    ) == {1: texts[1], 2: ""}
    assert {line.line_no for pair in compared_batches[-1] for line in pair} <= {
        20,
        21,
        22,
        23,
    }
    assert compared_batches[-1] and all(
        len(set(pairs)) == len(pairs) for pairs in compared_batches
    )


@pytest.fixture
def quoting_lines() -> list[str]:
    # Synthetic lines: a shared passage followed by one of 70 word permutations, plus a near-duplicate of each line.
    lines = [
        " ".join(
            [
                generate_text(12, 15),
                *random.Random(seed).sample(generate_text(13, 30).split(), 30),
            ]
        )
        for seed in range(70)
    ]
    return lines + [replace_random_words(line, seed) for seed, line in enumerate(lines)]


def test_hot_key_tiles_emit_only_similar_pairs_without_duplicates(
    spark, monkeypatch, quoting_lines
):
    monkeypatch.setattr(line_dedup, "TILE_SIZE", 50, raising=False)
    texts_df = documents(spark, dict(enumerate(quoting_lines))).selectExpr(
        "doc_id AS line", "text"
    )
    members_df = texts_df.select(F.explode(F.lit([1, 2, 3])).alias("key"), "line")
    members_df = line_dedup._find_cross_group_keys(
        members_df, materialize(texts_df.selectExpr("line", "line AS group"))
    )
    pairs_df = line_dedup._find_candidate_pairs(
        members_df, find_shared_blocking_keys(texts_df, 0.8)[1], texts_df, 0.8
    )
    assert sorted(pairs_df.select("line", "other_line").collect()) == [
        (i, i + 70) for i in range(70)
    ]


def test_removes_duplicates_under_both_hot_and_regular_keys(
    spark, monkeypatch, quoting_lines
):
    original_with_leaders = line_dedup._with_leaders
    monkeypatch.setattr(
        line_dedup, "_with_leaders", lambda *args: original_with_leaders(*args).limit(0)
    )
    monkeypatch.setattr(line_dedup, "CROWD_SIZE", 10, raising=False)
    docs_df = documents(spark, {1: "\n".join(quoting_lines)})
    assert index_by_id(dedup_lines(docs_df, max_distance=0), "text") == {
        1: "\n".join(quoting_lines[:70])
    }


def test_handles_edge_case_rows(odd_docs):
    result_df = dedup_lines(odd_docs)
    assert result_df.columns == odd_docs.columns
    assert index_by_id(result_df, "text", "cut") == {
        doc_id: (text, "mine") for doc_id, text in (EDGE_CASE_TEXTS | {1: None}).items()
    }


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_lines(no_docs).collect() == []
