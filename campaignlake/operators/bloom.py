"""Bloom filter for pruning rows of a large table that cannot match a load's keys, before any shuffle."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.numbers import fingerprint

# One 64-bit word per key gives a false positive rate of about 1 in 20,000. Filters are capped at 32 MB.
MOST_WORDS = 1 << 22
_BITS_PER_KEY = 6


def build_bloom_filter(df: DataFrame, key: Sequence[str], row_count: int) -> Column:
    """Build a Bloom filter predicate on the ``key`` values of ``df``, sized for ``row_count`` rows.

    Key matching is null-safe and there are no false negatives. Beyond ``MOST_WORDS`` keys the
    false positive rate rises, reaching about 1 in 15 at ten times that number.
    """
    num_words = min(max(row_count, 1), MOST_WORDS)
    key_hash = fingerprint(key)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), num_words).cast(
        "int"
    )
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    used_indices, masks = df.groupBy(word_index).agg(F.bit_or(mask)).toArrow().columns
    words = np.zeros(num_words, np.int64)
    words[used_indices.to_numpy()] = masks.to_numpy()
    bitset = df.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return F.get(bitset, word_index).bitwiseAND(mask) == mask
