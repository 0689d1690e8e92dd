"""Pack tokenised documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of the same length are interchangeable, so the packing is planned on the length histogram,
which has at most ``capacity`` rows regardless of corpus size. Each chunk is then assigned a slot by
its rank among chunks of the same length. The packing is global rather than per partition.
"""

import bisect
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.llm.corpus import select_texts
from campaignlake.llm.tasks import cached_for_step, map_rows
from campaignlake.llm.tokenizer import SubwordTokenizer, distribute_tokenizer
from campaignlake.storage.scratch import materialize

ID_BYTES = 4
# Number of hash buckets used to rank chunks of the same length, so that a common length does not cause skew.
RANKING_BUCKETS = 1024

# Each Python worker keeps its cache between tasks, on top of the executor's heap.
_CACHE_BYTES = 24 << 20
_BYTES_PER_CACHE_ENTRY = 180
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "from_rank", "to_rank", "per_sequence", "first", "offset"],
        pa.int64(),
    )
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_token_id: int = 1
) -> DataFrame:
    """Tokenise (doc_id, text) documents into chunks of (doc_id, piece, start, length, ids).

    ``ids`` holds little-endian 32-bit token ids. ``eos_token_id`` is appended to every document, so
    null or empty text produces one chunk of length 1. Only documents longer than ``capacity`` are
    split, into full chunks and a remainder. Null and duplicate ids are handled as in
    ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    get_tokenizer = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    chunk_bytes = capacity * ID_BYTES

    def tokenize_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = get_tokenizer()
        eos_suffix = [struct.pack("<I", eos_token_id)]
        get_ids = _get_token_id_cache(tokenizer).__getitem__
        for doc_id, text in rows:
            ids = b"".join(
                chain(
                    (
                        b"".join(map(get_ids, window))
                        for window in tokenizer.pre_tokens(text)
                    ),
                    eos_suffix,
                )
            )
            for chunk_index, byte_offset in enumerate(range(0, len(ids), chunk_bytes)):
                chunk = ids[byte_offset : byte_offset + chunk_bytes]
                yield doc_id, chunk_index, byte_offset // ID_BYTES, len(
                    chunk
                ) // ID_BYTES, chunk

    return map_rows(
        select_texts(docs),
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_sequences(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk. ``chunks`` must be unique by (doc_id, piece).

    Sequences are numbered from 0 and have no gaps. Existing ``sequence_id`` and ``offset`` columns are
    replaced and all others are preserved. Raises ValueError if a ``length`` is null or not between 1
    and ``capacity``. Chunks of equal length are assigned in an order that depends only on (doc_id, piece).
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(best_two_fit(histogram, capacity))
    )

    bucket = F.pmod(F.xxhash64("doc_id", "piece"), RANKING_BUCKETS)
    bucketed = chunks.select("length", bucket.alias("lot"), F.struct("*").alias("row"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", rank_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("row.doc_id", "row.piece")
    )
    ranked = bucketed.join(bucket_offsets, ["length", "lot"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= from_rank AND rank < to_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first + (rank - from_rank) div per_sequence AS sequence_id",
        "offset + (rank - from_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks into training rows of (sequence_id, ids, offsets, doc_ids)."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
        F.col("parts.doc_id").alias("doc_ids"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Bin-pack a length histogram, yielding each bin pattern (item counts by length) and its number of bins.

    A bin is filled greedily, longest item first. Its smallest item is then repeatedly swapped for the
    two unpacked items that best fill the freed space, as long as utilisation improves. The pattern is
    reused until one of its lengths runs short, so the number of patterns is bounded by the capacity alone.
    """
    available = np.zeros(capacity + 1, np.int64)
    available[list(histogram)] = list(histogram.values())
    while available.any():
        remaining = available.copy()
        pattern, free_space = _fill_greedily(remaining, capacity)
        while free_space and pattern.total() > 1:
            smallest = min(pattern)
            pair = _find_best_fit_pair(remaining, free_space + smallest)
            if sum(pair) <= smallest:
                break
            pattern = pattern + Counter(pair) - Counter([smallest])
            np.add.at(remaining, [smallest, *pair], [1, -1, -1])
            free_space += smallest - sum(pair)
        n_bins = int(
            min(available[length] // count for length, count in pattern.items())
        )
        available -= n_bins * (available - remaining)
        yield pattern, n_bins


def _fill_greedily(available: np.ndarray, free_space: int) -> tuple[Counter, int]:
    """Remove the longest items that fit from ``available`` in place. Return them and the remaining space."""
    pattern = Counter()
    lengths = np.flatnonzero(available)
    index = len(lengths)
    while (index := bisect.bisect_right(lengths, free_space, hi=index) - 1) >= 0:
        length = int(lengths[index])
        pattern[length] = int(min(available[length], free_space // length))
        available[length] -= pattern[length]
        free_space -= length * pattern[length]
    return pattern, free_space


def _find_best_fit_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum that fits, breaking ties by the most balanced pair."""
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (available[shorter] > 1), shorter + longer, 0)
    return (
        (int(shorter[sums.argmax()]), int(longer[sums.argmax()])) if sums.any() else ()
    )


def _build_slot_table(plan: Iterator[tuple[Counter, int]]) -> pa.Table:
    """Build one row per bin pattern and length, with its rank range, first sequence id and offset in the bin."""
    slots = []
    next_rank = Counter()
    first_sequence_id = 0
    for pattern, n_bins in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_bins * count,
                    count,
                    first_sequence_id,
                    offset,
                )
            )
            next_rank[length] += n_bins * count
            offset += length * count
        first_sequence_id += n_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_SCHEMA)).T),
        schema=_SLOT_SCHEMA,
    )


class _TokenIdCache(dict):
    """Cache of packed ids by pre-token. Evicts the newest half when full, since common words are seen first."""

    def __init__(self, tokenizer: SubwordTokenizer):
        self.subwords, self.size = tokenizer, 0

    def __missing__(self, pre_token: str) -> bytes:
        if self.size > _CACHE_BYTES:
            while self.size > _CACHE_BYTES // 2:
                self.size -= _entry_bytes(*self.popitem())
        ids = self.subwords.ids(pre_token)
        self[pre_token] = packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        self.size += _entry_bytes(pre_token, packed_ids)
        return packed_ids


def _entry_bytes(pre_token: str, packed_ids: bytes) -> int:
    return _BYTES_PER_CACHE_ENTRY + len(pre_token) + len(packed_ids)


@cached_for_step
def _get_token_id_cache(tokenizer: SubwordTokenizer) -> _TokenIdCache:
    return _TokenIdCache(tokenizer)
