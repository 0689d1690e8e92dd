"""Fuzzy line deduplication using only built-in DataFrame functions.

Two lines share an edge if their normalized texts have a high edit similarity. The first occurrence
in the corpus is kept from each connected component (group). A SimHash search clusters near-duplicate
lines first; blocking on ``edit_keys``, sized to the similarity threshold, then finds the remaining edges.

The search avoids shuffling long texts. Lines are hashed as they are read, identical fingerprints
are searched once, and only distinct lines that have a candidate match are read again for
verification.
"""

import math
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.corpus import deduplicate_by_id
from campaignlake.llm.edit_keys import may_be_similar, find_shared_blocking_keys
from campaignlake.llm.edit_similarity import (
    is_similar,
    char_histogram,
    passes_histogram_filter,
)
from campaignlake.operators.graph import connected_components
from campaignlake.operators.joins import lookup_join
from campaignlake.storage.scratch import (
    broadcast_if_small,
    materialize,
    releasing_shuffles,
)

# Matches any character other than a Unicode letter, mark or digit.
WORD_SEPARATOR_PATTERN = r"\P{L}(?<![\p{M}\p{N}])"

# SimHash vote counts fit in four bits for 15 words, and in 32 bits for any line.
_WORDS_PER_ROW = 15
_NIBBLE_LOW_BITS_MASK = 0x1111_1111_1111_1111
_TWO_BITS = 0x1_0000_0001
_TWO_NIBBLES = 0xF_0000_000F
# Shuffling and sorting a row costs about as much as this many fingerprint comparisons.
_COMPARISONS_PER_ROW = 150
# A key with more lines than this is a hot key: attaching texts per line takes less space than per pair.
CROWD_SIZE = 128
# Approximate maximum number of a key's lines on each side of one task's pairwise comparison.
TILE_SIZE = 4096


def dedup_lines(
    docs: DataFrame,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text``, counting them in column ``count_as`` if given.

    Every document is kept, along with all its other columns regardless of their names. Text becomes
    empty if all lines are removed, null text stays null, and remaining lines are unchanged and in order.
    Null and duplicate ids are handled by ``deduplicate_by_id``, and empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    duplicates = _collect_line_numbers(
        find_duplicate_lines(docs, max_distance, min_similarity)
    )
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(
        duplicates, "doc_id", "left"
    )
    lines = F.col("lines")
    removed_indices = F.col("numbers")
    joined = joined.withColumn(
        "lines", F.when(removed_indices.isNotNull(), F.split("doc.text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    columns = {name: F.col("doc")[name] for name in docs.columns}
    columns["text"] = F.coalesce(
        F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n"),
        "doc.text",
    )
    if count_as:
        columns[count_as] = F.coalesce(F.array_size(removed_indices), F.lit(0))
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def find_duplicate_lines(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Return (doc_id, line_no) for all but the first line of each group. Document ids must be unique.

    Lines are split on line feeds and numbered from 0; the first has the smallest (doc_id, line_no).
    A line is normalized by lowercasing its words and joining them with spaces. Lines without words are ignored.
    Edit similarity is 1 - Levenshtein distance / the longer length, over whole lines of any length.
    Lines are exact duplicates if both a 64-bit hash of the normalized text and the fingerprint match.
    ``max_distance`` limits only the SimHash search; more distant lines are matched by blocking keys.
    """
    with releasing_shuffles(docs.sparkSession):
        exact_duplicates, groups = _find_exact_and_near_duplicates(
            docs, max_distance, min_similarity
        )
        members, sketches = find_shared_blocking_keys(
            _get_line_texts_except(docs, exact_duplicates).select("line.*", "text"),
            min_similarity,
        )
        return exact_duplicates.unionByName(
            _merge_groups_by_keys(
                docs, members, sketches, groups, min_similarity
            ).select("line.*")
        )


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return (doc_id, line_no, digest, fingerprint) for each line that contains words.

    The fingerprint is a SimHash: the bits set in over half of the hashes of the line's distinct words.
    Counting repeats would let frequent words give all long lines the same fingerprint. If at most a
    fifth of the normalized text is digits, each number is replaced by 0, so that even short lines that
    differ only in a date or counter become candidates. A line that averages over four occurrences per
    word is poorly identified by its vocabulary, so the four-word shingles starting at each word are used instead.
    """
    line = F.col("line")
    numeric = F.col("numeric")
    words = F.col("words")
    has_few_digits = 5 * F.regexp_count(numeric, F.lit("[0-9]")) <= F.length(numeric)
    template = F.when(
        has_few_digits, F.regexp_replace(numeric, "[0-9]+", "0")
    ).otherwise(F.lower(line))
    word_hashes = F.transform(
        F.split(template, WORD_SEPARATOR_PATTERN), lambda word: F.xxhash64(word)
    )
    shingles = F.array_distinct(
        F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, 4)))
    )
    hashes = F.when(F.size(words) > 4 * F.size("vocabulary"), shingles).otherwise(
        F.col("vocabulary")
    )
    return _with_simhash(
        docs.select(
            "doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("numeric", F.when(line.rlike("[0-9]"), _normalize_line(line)))
        .withColumn("words", F.array_remove(word_hashes, F.xxhash64(F.lit(""))))
        .withColumn("vocabulary", F.array_distinct(words))
        .select(
            "doc_id",
            "line_no",
            F.xxhash64(words, numeric).alias("digest"),
            hashes.alias("hashes"),
        )
    )


def find_close_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int, key_blocks: int
) -> DataFrame:
    """Return each pair (one, other) within Hamming distance ``max_distance`` once, given distinct fingerprints.

    When split into ``max_distance + key_blocks`` blocks, such a pair matches on at least ``key_blocks``
    of them, so each combination of that many is a join key. The result does not depend on ``key_blocks``.
    Spark splits a skewed key across tasks, and the distance alone bounds the matches per fingerprint.
    """
    num_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        (sum(subset) + (1 << 63)) % (1 << 64) - (1 << 63)
        for subset in combinations(blocks, key_blocks)
    ]
    masks = F.array(*(F.lit(mask).cast("long") for mask in masks))
    postings = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    left = postings.toDF("one", "mask")
    right = postings.toDF("other", "other_mask")
    keys_match = "xxhash64(one & mask, mask) = xxhash64(other & other_mask, other_mask)"
    pairs = left.join(
        right,
        F.expr(
            f"{keys_match} AND bit_count(one ^ other) <= {max_distance} AND one < other"
        ),
    )
    return pairs.select("one", "other").distinct()


def _normalize_line(line: Column) -> Column:
    return F.array_join(
        F.array_remove(F.split(F.lower(line), WORD_SEPARATOR_PATTERN), ""), " "
    )


def _with_simhash(lines: DataFrame) -> DataFrame:
    """Replace ``hashes`` with a ``fingerprint`` of the bits set in over half of them. Drop rows without hashes.

    Per-bit vote counters are packed into 64-bit integers and summed per chunk of 15 hashes, then per line.
    """
    key_columns = lines.drop("hashes").columns
    chunks = lines.selectExpr(
        "*", f"explode_outer(sequence(0, size(hashes), {_WORDS_PER_ROW})) AS start"
    )
    hashes = [
        f"coalesce(get(hashes, start + {i}), 0) AS hash_{i}"
        for i in range(_WORDS_PER_ROW)
    ]
    nibbles = [f"{_nibble_votes_sql(bit)} AS nibbles_{bit}" for bit in range(4)]
    chunks = chunks.selectExpr(
        *key_columns, "size(hashes) AS voters", *hashes
    ).selectExpr(*key_columns, "voters", *nibbles)
    votes = [
        f"sum(nibbles_{bit % 4} >> {bit - bit % 4} & {_TWO_NIBBLES}) AS votes_{bit}"
        for bit in range(32)
    ]
    vote_counts = chunks.groupBy(*key_columns, "voters").agg(*map(F.expr, votes))

    # Subtracting a majority from half the hash count borrows: from the sign in the upper 32 bits, from 2^31 in the lower.
    vote_counts = vote_counts.withColumn(
        "half", F.expr(f"(voters div 2) * {_TWO_BITS} + {1 << 31}")
    )
    borrow_bits = " | ".join(
        f"((half - coalesce(votes_{bit}, 0)) >> 31 & {_TWO_BITS}) << {bit}"
        for bit in range(32)
    )
    fingerprint = F.expr(borrow_bits).bitwiseXOR((1 << 32) - 1)
    # Spark would push down a plain filter on ``voters`` and split every line again to evaluate it.
    return vote_counts.select(
        *key_columns,
        F.explode(F.when(F.col("voters") > 0, F.array(fingerprint))).alias(
            "fingerprint"
        ),
    )


def _nibble_votes_sql(bit: int) -> str:
    """Build SQL that sums a row's votes for every fourth bit from ``bit``. The sign is flipped to avoid overflow."""
    first, *rest = (
        f"(hash_{i} >> {bit} & {_NIBBLE_LOW_BITS_MASK})" for i in range(_WORDS_PER_ROW)
    )
    return f"(({first} ^ 1L << 63) + {' + '.join(rest)}) ^ 1L << 63"


def _choose_key_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest number of blocks per key. Longer keys mean more keys but fewer collisions."""

    def estimate_cost(key_blocks: int) -> float:
        num_blocks = max_distance + key_blocks
        return math.comb(num_blocks, key_blocks) * (
            _COMPARISONS_PER_ROW
            + num_fingerprints / 2 ** (64 * key_blocks / num_blocks)
        )

    return min(range(1, 8), key=estimate_cost)


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return broadcast_if_small(
        materialize(
            lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("numbers"))
        )
    )


def _find_exact_and_near_duplicates(
    docs: DataFrame, max_distance: int, min_similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, line_no) for exact duplicates of earlier lines, and the groups from ``_cluster_similar_lines``."""
    occurrences = materialize(fingerprint_lines(docs))
    aggregations = F.count("*").alias("mass"), (
        F.min("digest") != F.max("digest")
    ).alias("mixed")
    fingerprints = materialize(occurrences.groupBy("fingerprint").agg(*aggregations))
    close_pairs = materialize(
        find_close_fingerprint_pairs(
            fingerprints,
            max_distance,
            _choose_key_block_count(fingerprints.count(), max_distance),
        )
    )

    # Most lines have a unique fingerprint with no close match, and are filtered out here.
    shared = fingerprints.filter("mass > 1").select(
        "fingerprint", F.col("mixed").alias("suspect")
    )
    candidates = shared.union(
        close_pairs.select(F.explode(F.array("one", "other")), F.lit(True))
    )
    candidates = broadcast_if_small(
        materialize(
            candidates.groupBy("fingerprint").agg(F.max("suspect").alias("suspect"))
        )
    )
    occurrences = occurrences.join(candidates, "fingerprint")

    # Identify each distinct line by the position of its first occurrence.
    position = F.struct("doc_id", "line_no")
    content_key = ["digest", "fingerprint", "suspect"]
    lines = materialize(
        occurrences.groupBy(*content_key).agg(
            F.min(position).alias("line"), F.count("*").alias("weight")
        )
    )
    exact_duplicates = lookup_join(
        occurrences, lines.filter("weight > 1"), content_key, "inner"
    ).filter(position != F.col("line"))
    exact_duplicates = materialize(exact_duplicates.select("doc_id", "line_no"))
    return exact_duplicates, _cluster_similar_lines(
        docs, lines.filter("suspect"), close_pairs, min_similarity
    )


def _cluster_similar_lines(
    docs: DataFrame,
    candidates: DataFrame,
    close_pairs: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return (line, group) for distinct lines connected to an earlier line. The group id is its earliest line.

    Verifying all candidate pairs would be quadratic in the group size. Instead, verify one likely
    edge per line first, then one pair for any two groups that still have candidates between them,
    and only then every candidate pair that still spans two groups.
    """
    texts = materialize(_get_line_texts_at(docs, candidates.select("line.*")))

    def verify_and_merge(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        edges = (
            _verified(pairs, texts, min_similarity)
            .select("cell.group", "other_cell.group")
            .toDF("one", "other")
        )
        return _merge_groups(groups, edges)

    initial_edges = _verified(
        _find_likely_edges(candidates, close_pairs), texts, min_similarity
    )
    groups = connected_components(initial_edges).toDF("line", "group")
    for select_pairs in (_select_representative_pairs, _expand_cell_pairs):
        cell = F.struct("fingerprint", F.coalesce("group", "line").alias("group"))
        members = candidates.join(broadcast_if_small(groups), "line", "left").select(
            "line", cell.alias("cell")
        )
        cell_pairs = materialize(_find_cross_group_cell_pairs(members, close_pairs))
        if cell_pairs.isEmpty():
            break
        groups = verify_and_merge(select_pairs(cell_pairs, members), groups)
    return groups


def _merge_groups_by_keys(
    docs: DataFrame,
    members: DataFrame,
    sketches: DataFrame,
    groups: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Extend and merge ``groups`` using all similar lines that share a key from ``find_shared_blocking_keys``.

    Lines outside a key's largest group are first compared with one line of that group, which merges
    a large cluster in linear time. Lines still outside it are then compared with every line sharing the key.
    """
    line = F.struct("doc_id", "line_no").alias("line")
    members = _find_cross_group_keys(members.select("key", line), groups)
    sketches = sketches.select(line, "sketch")
    leader_pairs = materialize(_with_leaders(members, sketches, min_similarity))
    if not leader_pairs.isEmpty():
        texts = materialize(
            _get_line_texts_at(
                docs,
                leader_pairs.select(F.inline(F.array("line", "other_line"))).distinct(),
            )
        )
        groups = _merge_groups(
            groups,
            _verified(leader_pairs, texts, min_similarity).select(
                "group", "other_group"
            ),
        )
        members = _find_cross_group_keys(members.select("key", "line"), groups)
    if members.isEmpty():
        return groups
    texts = materialize(_get_line_texts_at(docs, members.select("line.*").distinct()))
    pairs = _find_candidate_pairs(members, sketches, texts, min_similarity)
    pairs = materialize(pairs.join(leader_pairs, ["line", "other_line"], "left_anti"))
    if pairs.isEmpty():
        return groups
    edges = pairs.filter("verified").union(
        _verified(pairs.filter("NOT verified"), texts, min_similarity)
    )
    return _merge_groups(groups, edges.select("group", "other_group"))


def _find_cross_group_keys(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return (key, line, group, leader, sharers) for keys spanning several groups. The leader is a line of the largest."""
    members = lookup_join(members, broadcast_if_small(groups), ["line"]).withColumn(
        "group", F.coalesce("group", "line")
    )
    group_stats = members.groupBy("key", "group").agg(
        F.count("*").alias("size"), F.min("line").alias("line")
    )
    leader = F.max(F.struct("size", "line", "group"))
    key_stats = group_stats.groupBy("key").agg(
        leader.alias("leader"),
        F.sum("size").alias("sharers"),
        F.count("*").alias("cells"),
    )
    return materialize(
        lookup_join(
            members, key_stats.filter("cells > 1").drop("cells"), ["key"], "inner"
        )
    )


def _with_leaders(
    members: DataFrame, sketches: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ordered pairs of each key's leader and its lines in other groups, filtered by ``may_be_similar``."""
    pairs = _build_ordered_pairs(
        members.filter("group != leader.group"), F.struct("leader.line", "leader.group")
    )
    return _filter_pairs(pairs.distinct(), sketches, may_be_similar, min_similarity)


def _find_candidate_pairs(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Return ordered cross-group line pairs that share a key and pass ``may_be_similar`` and ``passes_histogram_filter``.

    Lines that merely quote the same passage share many keys. Each pair is assigned to one of them by
    hash to balance the load, and is filtered in the join condition, so that neither duplicate nor rejected
    pairs are shuffled. For a hot key the pair is also ``verified`` in the join, and is emitted only if similar.
    """
    features = (
        members.groupBy("line")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .join(sketches, "line")
    )
    features = materialize(
        features.join(
            texts.withColumn("letters", char_histogram(F.col("text"))), "line"
        )
    )
    is_hot_key = F.col("sharers") > CROWD_SIZE
    left = F.col("ours")
    right = F.col("theirs")
    payload = F.struct(
        "keys", "sketch", "letters", F.when(is_hot_key, F.col("text")).alias("text")
    )
    members = lookup_join(members, features, ["line"], "inner").select(
        *members.columns, payload.alias("ours")
    )
    tiled_unmerged = _replicate_to_tiles(
        members.filter("group != leader.group"), "row", "column"
    )
    tiled_members = _replicate_to_tiles(members, "column", "row").select(
        "tile", F.struct("line", "group"), "ours"
    )

    def should_emit_pair(shared_keys: Column) -> Column:
        key_index = F.pmod(
            F.hash("line").bitwiseXOR(F.hash("partner.line")), F.size(shared_keys)
        )
        return (
            (F.col("key") == shared_keys[key_index])
            & passes_histogram_filter(left["letters"], right["letters"], min_similarity)
            & (~is_hot_key | is_similar(left["text"], right["text"], min_similarity))
        )

    join_condition = (
        F.expr(
            "tile = other_tile AND (partner.group = leader.group OR partner.group < group)"
        )
        & may_be_similar(left["sketch"], right["sketch"], min_similarity)
        & F.exists(
            F.array(F.array_intersect(left["keys"], right["keys"])), should_emit_pair
        )
    )
    pairs = tiled_members.toDF("other_tile", "partner", "theirs").join(
        tiled_unmerged.hint("merge"), join_condition
    )
    return _build_ordered_pairs(
        pairs.withColumn("verified", is_hot_key), F.col("partner"), "verified"
    )


def _replicate_to_tiles(
    members: DataFrame, hash_axis: str, replicate_axis: str
) -> DataFrame:
    """Salt a key's members over a square grid of tiles: hash along ``hash_axis``, replicate along ``replicate_axis``.

    Spark splits a join by input bytes, which poorly predict the number of pairs a hot key produces.
    """
    grid_size = F.ceil(F.col("sharers") / TILE_SIZE)
    members = members.withColumn(hash_axis, F.pmod(F.xxhash64("line"), grid_size))
    members = members.withColumn(
        replicate_axis, F.explode(F.sequence(F.lit(0), grid_size - 1))
    )
    return members.withColumn("tile", F.struct("key", "row", "column")).repartition(
        "tile"
    )


def _build_ordered_pairs(
    members: DataFrame, partner: Column, *extra_columns: str
) -> DataFrame:
    """Pair each member with ``partner`` as (line, group, other_line, other_group, *extra_columns), earlier line first."""
    endpoints = F.struct("line", "group"), partner
    pairs = members.select(
        F.least(*endpoints).alias("one"),
        F.greatest(*endpoints).alias("other"),
        *extra_columns,
    )
    return pairs.select("one.*", "other.*", *extra_columns).toDF(
        "line", "group", "other_line", "other_group", *extra_columns
    )


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge groups connected by two-column ``edges`` and return (line, group). An ungrouped line is its own group."""
    components = connected_components(edges).toDF("group", "into")
    remapped = lookup_join(groups, broadcast_if_small(components), ["group"])
    return materialize(
        remapped.select("line", F.coalesce("into", "group").alias("group")).union(
            components
        )
    )


def _get_line_texts_except(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return (line, text) with the normalized text of all lines except those at the given (doc_id, line_no)."""
    doc_lines = docs.select("doc_id", "text").join(
        _collect_line_numbers(positions), "doc_id", "left"
    )
    doc_lines = doc_lines.select(
        "doc_id", "numbers", F.split("text", "\n").alias("lines")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1),
        F.coalesce("numbers", F.array()),
    )
    return _select_line_texts(doc_lines.withColumn("numbers", retained_indices))


def _get_line_texts_at(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return (line, text) with the normalized text of the lines at the given (doc_id, line_no)."""
    matched_docs = docs.select("doc_id", "text").join(
        _collect_line_numbers(positions), "doc_id"
    )
    return _select_line_texts(
        matched_docs.select("doc_id", "numbers", F.split("text", "\n").alias("lines"))
    )


def _select_line_texts(doc_lines: DataFrame) -> DataFrame:
    doc_lines = doc_lines.select(
        "doc_id", "lines", F.explode("numbers").alias("line_no")
    )
    text = _normalize_line(F.expr("lines[line_no]"))
    return doc_lines.select(
        F.struct("doc_id", "line_no").alias("line"), text.alias("text")
    )


def _find_likely_edges(candidates: DataFrame, close_pairs: DataFrame) -> DataFrame:
    """Pair each line with its fingerprint's first line, and that with the most frequent close fingerprint's first line.

    Near-duplicates cluster around their original, so these edges connect nearly all of a group to one line.
    """
    representatives = candidates.groupBy("fingerprint").agg(
        F.min("line").alias("head"), F.sum("weight").alias("mass")
    )
    representatives = materialize(representatives)
    lookup = broadcast_if_small(representatives)
    same_fingerprint_pairs = (
        lookup_join(candidates, lookup, ["fingerprint"])
        .filter("line != head")
        .select("line", "head")
    )
    neighbours = lookup_join(
        close_pairs.union(close_pairs.select("other", "one")),
        lookup.toDF("one", "line", "own"),
        ["one"],
    )
    neighbours_by_line = lookup_join(
        neighbours, lookup.withColumnRenamed("fingerprint", "other"), ["other"]
    ).groupBy("line")
    pairs = same_fingerprint_pairs.union(
        neighbours_by_line.agg(F.max(F.struct("mass", "head"))["head"])
    )
    return (
        pairs.select(F.least("line", "head"), F.greatest("line", "head"))
        .toDF("line", "other_line")
        .distinct()
    )


def _find_cross_group_cell_pairs(
    members: DataFrame, close_pairs: DataFrame
) -> DataFrame:
    """Return (cell, line, other_cell, other_line) for close cells in different groups, with one line per cell.

    A cell is the set of lines with the same group and fingerprint.
    """
    cells = members.groupBy("cell").agg(F.min("line").alias("line"))
    cells = materialize(
        cells.select(F.col("cell.fingerprint").alias("one"), "cell", "line")
    )
    lookup = broadcast_if_small(cells)
    left_cells = lookup_join(close_pairs, lookup, ["one"], "inner").unionByName(
        cells.withColumn("other", F.col("one"))
    )
    pairs = lookup_join(
        left_cells, lookup.toDF("other", "other_cell", "other_line"), ["other"], "inner"
    )
    is_cross_group = F.expr(
        "IF(one = other, cell.group < other_cell.group, cell.group != other_cell.group)"
    )
    return pairs.filter(is_cross_group).drop("one", "other")


def _select_representative_pairs(
    cell_pairs: DataFrame, members: DataFrame
) -> DataFrame:
    return (
        cell_pairs.groupBy("cell.group", "other_cell.group")
        .agg(F.min(F.struct("*")).alias("pair"))
        .select("pair.*")
    )


def _expand_cell_pairs(cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
    pairs = lookup_join(
        cell_pairs.select("cell", "other_cell"), members, ["cell"], "inner"
    )
    return lookup_join(
        pairs, members.toDF("other_line", "other_cell"), ["other_cell"], "inner"
    )


def _verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``pairs`` whose normalized texts for line and other_line meet ``min_similarity``."""
    return _filter_pairs(pairs, texts, is_similar, min_similarity)


def _filter_pairs(
    pairs: DataFrame,
    features: DataFrame,
    predicate: Callable[[Column, Column, float], Column],
    min_similarity: float,
) -> DataFrame:
    """Filter ``pairs`` by applying ``predicate`` to the values for line and other_line in two-column ``features``."""
    joined = lookup_join(pairs, features.toDF("line", "ours"), ["line"], "inner")
    joined = lookup_join(
        joined, features.toDF("other_line", "theirs"), ["other_line"], "inner"
    )
    return joined.filter(
        predicate(F.col("ours"), F.col("theirs"), min_similarity)
    ).select(*pairs.columns)
