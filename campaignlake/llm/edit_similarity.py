"""Exact edit-similarity checks that run in linear time for most similar texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the n-gram of up to five words that starts at each word.
_WORD_NGRAM_PATTERN = "(?<![^ ])(?=((?:[^ ]++ ){1,5}))"
# In characters. A prime stride avoids aligning with periodic edits. Longer segments cost a full replacement.
_PROBE_EVERY = 43
_PROBE_LENGTH = 8
_LONGEST_PIECE = 400
# Up to this length, the word-level upper bounds take more time than they save.
_ORDINARY_LENGTH = 4000
# Number of probes used to estimate how far from either end two texts are unrelated.
_QUICK_PROBE_COUNT = 16
# Enough buckets to avoid collisions within an alphabet, and between plain Latin letters and most accented ones.
_CHAR_BUCKETS = 96


def is_similar(one: Column, other: Column, min_similarity: float) -> Column:
    """Return whether 1 - Levenshtein distance / max length is at least ``min_similarity``.

    Both texts must be words joined by single spaces. The distance takes quadratic time, so it is only
    computed if no cheaper upper bound is within the edit limit. Long texts try four bounds; others try
    one, or none if their ends are unrelated. The distance is computed from the end that differs more,
    because it exits early once the limit is exceeded. None of these optimizations affects the result.
    """
    max_length = F.greatest(F.length(one), F.length(other))
    max_edits = max_edit_distance(max_length, min_similarity)
    passes_segment_bound = _editing_piece_by_piece(one, other) <= max_edits
    passes_word_bound = (
        (_replacing_words(one, other) <= max_edits)
        | (_replacing_the_middle(one, other) <= max_edits)
        | (_keeping_shared_runs(one, other) <= max_edits)
    )

    def check_similarity(probe_hits: Column) -> Column:
        leading_misses, trailing_misses = (
            F.array_position(F.array_append(hits, True), True) - 1
            for hits in (probe_hits, F.reverse(probe_hits))
        )
        ends_related = 3 * (leading_misses + trailing_misses) < _QUICK_PROBE_COUNT
        passes_fast_path = F.when(
            max_length <= _ORDINARY_LENGTH, ends_related & passes_segment_bound
        ).otherwise(passes_word_bound | passes_segment_bound)
        oriented_texts = (
            F.when(trailing_misses > leading_misses, F.reverse(text)).otherwise(text)
            for text in (one, other)
        )
        return passes_fast_path | within_edits(*oriented_texts, max_edits)

    return (F.abs(F.length(one) - F.length(other)) <= max_edits) & F.exists(
        F.array(_match_probes(one, other)), check_similarity
    )


def char_histogram(text: Column) -> Column:
    """Return a struct of the text's length and its character counts per code point bucket."""
    buckets = F.sequence(F.lit(0), F.lit(_CHAR_BUCKETS - 1))
    bucketed_text = F.array_join(
        F.transform(
            F.split(text, ""), lambda char: F.char(F.ascii(char) % _CHAR_BUCKETS)
        ),
        "",
    )

    def count_per_bucket(codes: Column) -> Column:
        return F.transform(
            buckets,
            lambda own: F.octet_length(codes)
            - F.octet_length(F.replace(codes, F.char(own))),
        )

    return F.struct(
        F.length(text).alias("length"),
        F.transform(F.array(bucketed_text), count_per_bucket)[0].alias("counts"),
    )


def passes_histogram_filter(
    one: Column, other: Column, min_similarity: float
) -> Column:
    """Compare two ``char_histogram`` values. Similar texts always pass, as each unmatched character needs an edit."""
    max_length = F.greatest(one["length"], other["length"])
    shared_counts = F.zip_with(
        one["counts"], other["counts"], lambda a, b: F.least(a, b)
    )
    return max_length - F.aggregate(
        shared_counts, F.lit(0), lambda a, b: a + b
    ) <= max_edit_distance(max_length, min_similarity)


def within_edits(one: Column, other: Column, max_edits: Column) -> Column:
    """Return whether the Levenshtein distance is at most ``max_edits``."""
    return F.call_function("levenshtein", one, other, max_edits) >= 0


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum Levenshtein distance between similar texts, given the longer text's ``length``."""
    return F.floor(length * (1 - min_similarity) + 1e-9).cast("int")


def _match_probes(one: Column, other: Column) -> Column:
    """Return whether each evenly spaced probe substring of ``one`` occurs anywhere in ``other``."""
    stride = F.greatest(
        F.floor(F.length(one) / _QUICK_PROBE_COUNT).cast("int"), F.lit(1)
    )
    positions = F.sequence(F.lit(1), stride * _QUICK_PROBE_COUNT, stride)
    return F.transform(
        positions, lambda pos: F.contains(other, F.substring(one, pos, _PROBE_LENGTH))
    )


def _segment_edit_distance(own: Column, other: Column) -> Column:
    max_length = F.greatest(F.length(own), F.length(other))
    return (
        F.when(own == other, 0)
        .when(max_length <= _LONGEST_PIECE, F.levenshtein(own, other))
        .otherwise(max_length)
    )


def _replacing_words(one: Column, other: Column) -> Column:
    """Upper-bound the edit distance by aligning words by position and inserting the unpaired ones."""

    def word_cost(left_word: Column, right_word: Column) -> Column:
        is_unpaired = left_word.isNull() | right_word.isNull()
        return F.when(
            is_unpaired, F.length(F.coalesce(left_word, right_word)) + 1
        ).otherwise(_segment_edit_distance(left_word, right_word))

    return F.aggregate(
        F.zip_with(F.split(one, " "), F.split(other, " "), word_cost),
        F.lit(0),
        lambda a, b: a + b,
    )


def _replacing_the_middle(one: Column, other: Column) -> Column:
    """Upper-bound the edit distance by replacing everything between the common word prefix and suffix."""

    def common_prefix_length(left: Column, right: Column) -> Column:
        prefix_word_count = (
            F.array_position(
                F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
            )
            - 1
        )
        return F.length(
            F.array_join(
                F.slice(left, 1, F.greatest(prefix_word_count, F.lit(0)).cast("int")),
                " ",
            )
        )

    left_words = F.split(one, " ")
    right_words = F.split(other, " ")
    lengths = (F.length(one), F.length(other))
    common_length = common_prefix_length(
        left_words, right_words
    ) + common_prefix_length(F.reverse(left_words), F.reverse(right_words))
    return F.greatest(*lengths) - F.least(common_length, *lengths)


def _keeping_shared_runs(one: Column, other: Column) -> Column:
    """Upper-bound the edit distance by deleting and inserting all but the first word of each shared n-gram.

    Shared n-grams count only if they appear in the same order in both texts.
    """
    left_ngrams, right_ngrams = (
        F.regexp_extract_all(F.concat(text, F.lit(" ")), F.lit(_WORD_NGRAM_PATTERN))
        for text in (one, other)
    )
    shared_ngrams = F.array_intersect(left_ngrams, right_ngrams)
    matched_length = F.aggregate(
        shared_ngrams, F.lit(0), lambda acc, ngram: acc + F.instr(ngram, " ")
    )
    in_order = shared_ngrams == F.array_intersect(right_ngrams, left_ngrams)
    return (
        F.length(one)
        + F.length(other)
        + 2
        - 2 * F.when(in_order, matched_length).otherwise(0)
    )


def _editing_piece_by_piece(one: Column, other: Column) -> Column:
    """Upper-bound the edit distance by splitting both texts at nearby probe matches and summing segment costs."""

    def add_segment(acc: Column, left_end: Column, right_end: Column) -> Column:
        left_segment = F.array(F.substring(one, acc.ours + 1, left_end - acc.ours))
        right_segment = F.array(
            F.substring(other, acc.theirs + 1, right_end - acc.theirs)
        )
        cost = (
            acc.cost
            + F.zip_with(left_segment, right_segment, _segment_edit_distance)[0]
        )
        return F.struct(
            left_end.alias("ours"), right_end.alias("theirs"), cost.alias("cost")
        )

    def process_probe(acc: Column, probe_pos: Column) -> Column:
        probe = F.substring(one, probe_pos + 1, _PROBE_LENGTH)
        stride = probe_pos - acc.ours
        is_aligned = F.substring(other, acc.theirs + stride + 1, _PROBE_LENGTH) == probe
        shifted_pos = (
            F.position(probe, other, acc.theirs + F.shiftright(stride, 1) + 1) - 1
        )
        probe_match = F.array(
            F.when(is_aligned, acc.theirs + stride).otherwise(shifted_pos)
        )

        def add_segment_if_near(match_pos: Column) -> Column:
            return F.when(
                match_pos.between(acc.theirs, acc.theirs + 2 * stride),
                add_segment(acc, probe_pos, match_pos),
            ).otherwise(acc)

        return F.transform(probe_match, add_segment_if_near)[0]

    initial_state = F.struct(
        *(F.lit(0).alias(name) for name in ("ours", "theirs", "cost"))
    )
    positions = F.sequence(
        F.lit(0),
        F.greatest(F.length(one) - _PROBE_LENGTH, F.lit(0)),
        F.lit(_PROBE_EVERY),
    )
    return F.aggregate(
        positions,
        initial_state,
        process_probe,
        lambda acc: add_segment(acc, F.length(one), F.length(other)).cost,
    )
