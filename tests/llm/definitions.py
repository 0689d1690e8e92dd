"""Reference implementations of the operators, written for clarity rather than scalability."""

import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import regex
from xxhash import xxh64_intdigest

from tests.llm.corpora import reference_connected_components


def reference_simhash(text: str) -> int:
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0"
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def normalize_line(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def hash_onto(seed: int, number: int) -> int:
    return xxh64_intdigest(number.to_bytes(8, "little"), seed)


def line_fingerprint(normalized_line: str) -> int:
    if 5 * len(re.findall("[0-9]", normalized_line)) <= len(normalized_line):
        normalized_line = re.sub("[0-9]+", "0", normalized_line)
    features = [
        xxh64_intdigest(word.encode(), 42) for word in normalized_line.split(" ")
    ]
    if len(features) > 4 * len(set(features)):
        features = [
            reduce(hash_onto, features[i : i + 4], 42) for i in range(len(features))
        ]
    hashes = np.array(list(set(features)), "<u8")
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<u8")[0])


def edit_distance(left: str, right: str) -> int:
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    costs = offsets
    for char in left:
        costs = np.concatenate(
            [
                [costs[0] + 1],
                np.minimum(costs[1:] + 1, costs[:-1] + (right_chars != char)),
            ]
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs[-1]


def lcs_length(left: str, right: str) -> int:
    """Return the length of the longest common subsequence, using Hyyrö's bit-parallel algorithm."""
    char_masks, row = defaultdict(int), (full_mask := (1 << len(left)) - 1)
    for i, char in enumerate(left):
        char_masks[char] |= 1 << i
    for char in right:
        row = (row + (matches := row & char_masks[char]) | row - matches) & full_mask
    return len(left) - row.bit_count()


def find_similar_pairs(normalized_lines: list[str]) -> Iterator[tuple[str, str]]:
    """Yield the pairs of lines with an edit similarity of at least 0.8.

    An edit changes at most four character 4-grams, which prunes most pairs without false negatives.
    To save time, lines over 160 characters must also share an eighth of their 6-grams.
    """
    normalized_lines, inverted_index = sorted(normalized_lines, key=len), defaultdict(
        list
    )
    lengths = [len(line) for line in normalized_lines]

    def count_shared_ngrams(i: int, n: int) -> np.ndarray:
        padded, ngram_counts, earlier_matches = (
            f"###{normalized_lines[i]}###",
            Counter(),
            [],
        )
        first_candidate = bisect_left(lengths, lengths[i] - lengths[i] // 5)
        for start in range(len(padded) - n + 1):
            ngram_counts[ngram := padded[start : start + n]] += 1
            postings = inverted_index[ngram, ngram_counts[ngram]]
            earlier_matches += postings[bisect_left(postings, first_candidate) :]
            postings.append(i)
        return np.bincount(np.array(earlier_matches, int), minlength=i)

    for i, line in enumerate(normalized_lines):
        length, max_edits = len(line), len(line) // 5
        is_candidate = count_shared_ngrams(i, 4) >= length + 3 - 4 * max_edits
        for j in np.flatnonzero(
            is_candidate & ((8 * count_shared_ngrams(i, 6) >= length) | (length <= 160))
        ):
            pair = line, normalized_lines[j]
            if (
                lcs_length(*pair) >= length - max_edits
                and edit_distance(*pair) <= max_edits
            ):
                yield pair


def reference_deduplicate_lines(texts: dict[int, str]) -> dict[int, str]:
    """Deduplicate lines by edit similarity alone, keeping the first line of each connected component."""
    lines_by_doc = {
        doc_id: [(line, normalize_line(line)) for line in texts[doc_id].split("\n")]
        for doc_id in sorted(texts)
    }
    normalized_lines = sorted(
        {
            normalized
            for doc_lines in lines_by_doc.values()
            for _, normalized in doc_lines
        }
        - {""}
    )
    component_by_line = reference_connected_components(
        normalized_lines, find_similar_pairs(normalized_lines)
    )
    seen, result = set(), {}
    for doc_id, doc_lines in lines_by_doc.items():
        retained_lines = []
        for line, normalized in doc_lines:
            if not normalized or component_by_line[normalized] not in seen:
                retained_lines.append(line)
            seen.add(component_by_line.get(normalized))
        result[doc_id] = "\n".join(retained_lines)
    return result


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for segments in sequences.values():
        offsets, lengths = zip(*sorted(segments), strict=True)
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)
