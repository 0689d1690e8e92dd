"""Blocking keys for edit-similarity joins, built with native DataFrame functions only.

A short text's keys are its deletion neighborhood (all variants within the allowed number of
deletions), so two similar short texts are guaranteed to share a key. A longer text's keys are MinHash
bands: its character shingles are sorted by hash, the hash range is split into bins, and the first few
shingles from the start of each bin form a key. This can produce false negatives, especially for long
texts with single-character edits spread over most of their words.

The keys are several times larger than the texts, and few are shared. They are therefore processed
in multiple passes, each of which retains only the keys that yield a candidate pair.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.llm.edit_similarity import max_edit_distance, within_edits
from campaignlake.operators.joins import stack
from campaignlake.storage.scratch import (
    delete_materialized,
    materialize,
    replace_materialized,
)

# Target probability of missing a pair right at the similarity threshold. Determines the number of bands.
FALSE_NEGATIVE_RATE = 0.01
# The pass count does not affect which texts are found. More passes use less disk, but each shuffles the sketches.
MOST_PASSES, TEXTS_PER_PASS = 6, 50_000

# Above these limits, deletions would generate thousands of keys per text, so shingles are used instead.
_SHORT_LENGTH, _SHORT_EDITS = 19, 3
# If more bands than this would be needed, use fewer shingles per band instead.
_BAND_COUNT_THRESHOLD = 400
# A sample (1 to 255) represents a band's first shingle. Seven are packed per long, each with a guard bit above it.
_SAMPLE_BITS, _SAMPLES_PER_LONG = 9, 7
_SAMPLE_LOW_BITS_MASK = sum(
    1 << _SAMPLE_BITS * slot for slot in range(_SAMPLES_PER_LONG)
)
_SKETCH_FIELDS = ("length", "text", "samples")


class _LengthTier(NamedTuple):
    """LSH parameters for pairs whose longer text has up to ``longest`` characters, with edits in runs of ``burst``.

    Edits preserve the relative order of unaffected shingles. If ``ordered`` is set, bands therefore match only
    when their shingles appear in the same order in both texts, which eliminates most chance matches.
    """

    longest: int
    burst: int
    shingle_length: int
    band_length: int
    bins_per_order: int
    ordered: bool

    def overlap(self, min_similarity: float) -> float:
        """Return the expected shingle Jaccard similarity of a pair right at the similarity threshold."""
        intact_fraction = min_similarity ** (1 + (self.shingle_length - 1) / self.burst)
        return min(max(intact_fraction / (2 - intact_fraction), 0.01), 0.99)

    def bands(self, min_similarity: float) -> tuple[range, int, int]:
        """Return the (permutations, bins per permutation, shingles per band) that meet ``FALSE_NEGATIVE_RATE``."""
        for band_length in range(self.band_length, 0, -1):
            num_bands = math.ceil(
                math.log(FALSE_NEGATIVE_RATE)
                / math.log1p(-(self.overlap(min_similarity) ** band_length))
            )
            if num_bands <= _BAND_COUNT_THRESHOLD:
                break
        num_permutations = math.ceil(num_bands / self.bins_per_order)
        return (
            range(num_permutations),
            math.ceil(num_bands / num_permutations),
            band_length,
        )

    def shortest(self, min_similarity: float) -> int:
        """Return the tier's minimum text length. Tiers overlap because a text may match one in a longer tier."""
        lower_tier_limits = [
            tier.longest for tier in _LENGTH_TIERS if tier.longest < self.longest
        ]
        return max(
            1,
            math.floor(
                (
                    max(
                        lower_tier_limits,
                        default=_max_deletion_key_length(min_similarity),
                    )
                    + 1
                )
                * min_similarity
            ),
        )


# Unrelated texts share more short shingles the longer they are, so longer ones need longer shingles.
_LENGTH_TIERS = (
    _LengthTier(40, 1, 3, 4, 8, True),
    _LengthTier(80, 2, 4, 4, 16, True),
    _LengthTier(2**31 - 1, 7, 8, 3, 48, False),
)
*_BRIEF_SCALES, _LONG_SCALE = _LENGTH_TIERS
# Up to this length, the sketch stores the full text.
_SHORT_TIER_MAX_LENGTH = _BRIEF_SCALES[-1].longest


def find_shared_blocking_keys(
    texts: DataFrame, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the (ids, key) postings of shared blocking keys and the (ids, sketch) rows of their texts.

    The input has a ``text`` column plus id columns. Two texts that share a blocking key and pass
    ``may_be_similar`` appear under a common output key.
    """
    id_cols = texts.drop("text").columns
    texts = materialize(texts.withColumn("length", F.length("text")))
    num_passes = min(1 + texts.count() // TEXTS_PER_PASS, MOST_PASSES)
    short_texts = materialize(
        texts.filter(F.col("length").between(1, _SHORT_TIER_MAX_LENGTH))
    )
    # Long texts use too few permutations to split across passes, so compute their bands up front.
    bands = replace_materialized(
        texts,
        _compute_bands(
            texts,
            id_cols,
            _LONG_SCALE,
            _LONG_SCALE.bands(min_similarity)[0],
            min_similarity,
        ),
    )
    samples = bands.groupBy(*id_cols, "length").agg(
        _pack_samples(min_similarity).alias("samples")
    )
    sketches = materialize(samples.join(short_texts, [*id_cols, "length"], "full"))

    pass_results = []
    for pass_index in range(num_passes):
        postings = stack(
            _build_postings(
                bands, short_texts, id_cols, pass_index, num_passes, min_similarity
            )
        )
        pass_results.append(
            materialize(
                _filter_candidate_postings(
                    _filter_shared_postings(postings, id_cols),
                    sketches,
                    id_cols,
                    min_similarity,
                )
            )
        )
    candidate_postings = materialize(stack(pass_results).distinct())
    delete_materialized(short_texts, bands, *pass_results)
    candidate_sketches = sketches.join(candidate_postings, id_cols, "left_semi").select(
        *id_cols, F.struct(*_SKETCH_FIELDS).alias("sketch")
    )
    return candidate_postings, replace_materialized(sketches, candidate_sketches)


def may_be_similar(one: Column, other: Column, min_similarity: float) -> Column:
    """Return false if two sketches differ too much in length or have under a fifth of the expected sample overlap.

    The result is exact when both texts are short.
    """

    def nonzero_masks(packed_longs: Iterable[Column]) -> list[Column]:
        """Return a mask for each long, with the guard bit set above every nonzero sample."""
        return [
            (samples + 255 * _SAMPLE_LOW_BITS_MASK).bitwiseAND(
                256 * _SAMPLE_LOW_BITS_MASK
            )
            for samples in packed_longs
        ]

    left_samples, right_samples = (
        [sketch["samples"][i] for i in _sample_long_indices(min_similarity)]
        for sketch in (one, other)
    )
    equal_masks = map(
        F.bitwise_not,
        nonzero_masks(
            left.bitwiseXOR(right)
            for left, right in zip(left_samples, right_samples, strict=True)
        ),
    )
    match_count = sum(
        F.bit_count(nonzero.bitwiseAND(equal))
        for nonzero, equal in zip(nonzero_masks(left_samples), equal_masks, strict=True)
    )
    min_sample_count = F.least(
        *(
            sum(map(F.bit_count, nonzero_masks(packed_longs)))
            for packed_longs in (left_samples, right_samples)
        )
    )
    has_min_overlap = 5 * match_count >= min_sample_count * min(
        tier.overlap(min_similarity) for tier in _LENGTH_TIERS
    )

    max_length = F.greatest(one["length"], other["length"])
    max_edits = max_edit_distance(max_length, min_similarity)
    is_candidate = F.when(
        max_length <= _SHORT_TIER_MAX_LENGTH,
        within_edits(one["text"], other["text"], max_edits),
    ).otherwise(has_min_overlap)
    return (F.abs(one["length"] - other["length"]) <= max_edits) & is_candidate


def _build_postings(
    bands: DataFrame,
    short_texts: DataFrame,
    id_cols: Sequence[str],
    pass_index: int,
    num_passes: int,
    min_similarity: float,
) -> Iterable[DataFrame]:
    """Yield the (ids, key) postings for one pass, from the long texts' ``bands`` and from ``short_texts``."""
    key = F.expr("(bigint(band) << 40) + (bigint(sample) << 32) + digest AS key")
    yield bands.filter(F.col("sample") % num_passes == pass_index).select(*id_cols, key)
    for tier in _BRIEF_SCALES:
        if permutations := tier.bands(min_similarity)[0][pass_index::num_passes]:
            yield _compute_bands(
                short_texts, id_cols, tier, permutations, min_similarity
            ).select(*id_cols, key)
    if pass_index == num_passes - 1:
        deletion_key_texts = short_texts.filter(
            F.col("length") <= _max_deletion_key_length(min_similarity)
        )
        yield deletion_key_texts.select(
            *id_cols,
            F.explode(_deletion_keys(F.col("text"), min_similarity)).alias("key"),
        )


def _filter_shared_postings(postings: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Keep postings whose key is shared by multiple texts, merging keys that cover the same set of texts."""
    key_window = Window.partitionBy("key")
    key_stats = {
        "sharers": F.count("*").over(key_window),
        "circle": F.bit_xor(F.xxhash64(*id_cols)).over(key_window),
    }
    # Repartition first so that the id hash is not included in the shuffle.
    shared_postings = (
        postings.repartition("key").withColumns(key_stats).filter("sharers > 1")
    )
    return (
        shared_postings.select(*id_cols, F.col("circle").alias("key"))
        .repartition(*id_cols)
        .distinct()
    )


def _filter_candidate_postings(
    postings: DataFrame,
    sketches: DataFrame,
    id_cols: Sequence[str],
    min_similarity: float,
) -> DataFrame:
    """Keep postings whose text may be similar to another with the same key. The semi join stops at the first match."""
    with_sketches = postings.join(sketches, list(id_cols))

    def struct_per_side(columns: Sequence[str]) -> list[Column]:
        return [
            F.struct(*(f"{side}.{name}" for name in columns))
            for side in ("ours", "theirs")
        ]

    left_id, right_id = struct_per_side(id_cols)
    join_condition = (
        F.expr("ours.key = theirs.key")
        & (left_id != right_id)
        & may_be_similar(*struct_per_side(_SKETCH_FIELDS), min_similarity)
    )
    return (
        with_sketches.alias("ours")
        .join(with_sketches.alias("theirs"), join_condition, "left_semi")
        .select(*id_cols, "key")
    )


def _max_deletion_key_length(min_similarity: float) -> int:
    return max(
        length
        for length in range(_SHORT_LENGTH + 1)
        if length * (1 - min_similarity) + 1e-9 < _SHORT_EDITS + 1
    )


def _deletion_keys(text: Column, min_similarity: float) -> Column:
    def delete_up_to_one_char(variant: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(variant) + 1),
            lambda pos: F.overlay(variant, F.lit(""), pos, 1),
        )

    def expand_variants(variants: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(variants, delete_up_to_one_char)))

    steps = F.array_repeat(F.lit(0), max_edit_distance(F.length(text), min_similarity))
    return F.transform(
        F.aggregate(steps, F.array(text), expand_variants),
        lambda variant: F.xxhash64(variant),
    )


def _hash_shingles(text: Column, shingle_length: int, seed: Column) -> Column:
    """Return the distinct, non-negative hashes of a text's shingles, in order of appearance."""

    def hash_encoded_text(encoded: Column) -> Column:
        shingle_bytes = 2 * shingle_length
        positions = F.sequence(
            F.lit(1),
            F.greatest(F.length(encoded) - shingle_bytes + 1, F.lit(1)),
            F.lit(2),
        )
        return F.transform(
            positions,
            lambda pos: F.xxhash64(
                seed, F.substring(encoded, pos, shingle_bytes)
            ).bitwiseAND(2**63 - 1),
        )

    # Binary can be sliced without scanning from the start. Passing it as a lambda argument avoids a copy on each use.
    encoded = F.array(F.encode(F.concat(F.lit("  "), text, F.lit("  ")), "UTF-16BE"))
    return F.array_distinct(F.transform(encoded, hash_encoded_text)[0])


def _compute_bands(
    texts: DataFrame,
    id_cols: Sequence[str],
    tier: _LengthTier,
    permutations: range,
    min_similarity: float,
) -> DataFrame:
    """Return (ids, length, band, sample, digest) for each non-empty bin of the permutations, indexed by ``band``."""
    _, num_bins, band_length = tier.bands(min_similarity)
    permutation = F.col("order")
    hashes = F.col("hashes")
    hash_index = F.col("at")

    def bin_at(index: Column) -> Column:
        return F.call_function(
            "div", hashes[index], F.lit((2**63 - 1) // num_bins)
        ).cast("int")

    # Explode the indices into rows so that the filter uses codegen. In a lambda it would be interpreted.
    bin_starts = (
        texts.filter(
            F.col("length").between(tier.shortest(min_similarity), tier.longest)
        )
        .withColumn("order", F.explode(F.lit(list(permutations))))
        .withColumn(
            "shingles",
            _hash_shingles(F.col("text"), tier.shingle_length, permutation + 1),
        )
        .withColumn("hashes", F.sort_array("shingles"))
        .withColumn(
            "at",
            F.explode_outer(
                F.sequence(F.lit(0), F.greatest(F.size(hashes) - band_length, F.lit(0)))
            ),
        )
        .filter(
            (hash_index == 0)
            | (bin_at(hash_index) != bin_at(F.greatest(hash_index - 1, F.lit(0))))
        )
    )
    band_hashes = [F.get(hashes, hash_index + offset) for offset in range(band_length)]
    positions = (
        [F.array_position("shingles", shingle) for shingle in band_hashes]
        if tier.ordered
        else []
    )
    digest = F.xxhash64(
        *band_hashes, *(left < right for left, right in combinations(positions, 2))
    )
    return bin_starts.select(
        *id_cols,
        "length",
        (permutation * num_bins + bin_at(hash_index)).alias("band"),
        (hashes[hash_index] % 255 + 1).cast("int").alias("sample"),
        F.shiftright(digest, 32).cast("int").alias("digest"),
    )


def _sample_long_indices(min_similarity: float) -> range:
    permutations, num_bins, _ = _LONG_SCALE.bands(min_similarity)
    return range(math.ceil(len(permutations) * num_bins / _SAMPLES_PER_LONG))


def _pack_samples(min_similarity: float) -> Column:
    """Return an aggregate that bit-packs a text's band samples into an array of longs, with 0 for empty bins."""
    shifted_sample = f"bigint(sample) << {_SAMPLE_BITS} * (band % {_SAMPLES_PER_LONG})"
    agg_exprs = (
        f"bit_or(IF(band div {_SAMPLES_PER_LONG} = {i}, {shifted_sample}, 0))"
        for i in _sample_long_indices(min_similarity)
    )
    return F.array(*map(F.expr, agg_exprs))
