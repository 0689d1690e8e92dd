"""Subword tokenizers with separate pre-tokenisation and encoding steps.

Merges never cross pre-token boundaries, so a text's ids are the concatenated ids of its pre-tokens,
and each distinct pre-token only needs to be encoded once.
"""

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Protocol

import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from campaignlake.llm.sentence_pieces import SentencePieceTokenizer
from campaignlake.llm.tasks import cached_for_step

# The built-in split pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Test string that places a character next to letters, digits, punctuation, whitespace and combining marks.
PROBE_TEMPLATE = "a{0} {0}a 1{0}1 .{0}. '{0}  {0}\n{0}{0} a\N{COMBINING ACUTE ACCENT}{0}\N{COMBINING DOT BELOW}"

_WINDOW_CHARS = 1 << 16
_WORD_END = re.compile(r"(?<=\S) ")
# Byte-level vocabularies represent printable bytes as Latin-1 and map the rest to code points starting at U+0100.
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


class SubwordTokenizer(Protocol):
    """A tokenizer that encodes a text by concatenating the ``ids`` of its ``pre_tokens``."""

    def pre_tokens(self, text: str) -> Iterator[list[str]]: ...

    def ids(self, pre_token: str) -> list[int]: ...


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def distribute_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], SubwordTokenizer]:
    """Broadcast the tokenizer at ``path`` and return a loader for tasks. Executors need no access to the file.

    A .json file is read by ``tokenizers`` and a .model file by ``sentencepiece``.
    """
    kind = {".json": ByteLevelBPETokenizer, ".model": SentencePieceTokenizer}.get(
        Path(path).suffix
    )
    if kind is None:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    definition = spark.sparkContext.broadcast(Path(path).read_bytes())
    return lambda: _load_tokenizer(kind, definition.value)


class ByteLevelBPETokenizer:
    """A byte-level BPE tokenizer whose ids exactly match the ``tokenizers`` library's ``encode``.

    The library tracks the offset of every character, which makes its pre-tokenisation slow. The same
    pattern therefore runs in Python whenever the results are known to match. The two may use different
    Unicode versions, so each new character is first checked against both implementations.
    """

    def __init__(self, definition: bytes):
        self._library = Tokenizer.from_buffer(definition)
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must be matched literally")
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pattern = regex.compile(
            _get_split_pattern(
                _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
            )
        )
        self._normalisers = _get_python_normalisers(
            _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        self._agreed, self._disputed = set(), set()
        self._ascii_agreed = self._agrees_on("".join(map(chr, range(128))))

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """Yield all normalised pre-tokens of ``text``, one window at a time. A special token is one pre-token."""
        for index, segment in enumerate(self._around_special.split(text)):
            if index % 2:
                yield [segment]
                continue
            for window in _chunk_text(segment):
                use_python = (
                    self._ascii_agreed and window.isascii() or self._agrees_on(window)
                )
                yield (
                    self._split_in_python(window)
                    if use_python
                    else self._split_in_library(window)
                )

    def ids(self, pre_token: str) -> list[int]:
        if pre_token in self._special:
            return [self._special[pre_token]]
        byte_level_text = (
            pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        )
        return [piece.id for piece in self._library.model.tokenize(byte_level_text)]

    def _split_in_python(self, text: str) -> list[str]:
        for normalise in self._normalisers:
            text = normalise(text)
        return self._pattern.findall(text, concurrent=False)

    def _split_in_library(self, text: str) -> list[str]:
        normaliser = self._library.normalizer
        text = text if normaliser is None else normaliser.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _agrees_on(self, text: str) -> bool:
        if self._normalisers is None:
            return False
        if self._agreed.issuperset(text):
            return True
        for char in set(text) - self._agreed - self._disputed:
            # Recent combining marks may compose with each other in only one Unicode version, which no single probe detects.
            is_recent_mark = (
                unicodedata.category(char)[0] == "M"
                and unicodedata.ucd_3_2_0.category(char) == "Cn"
            )
            probe = PROBE_TEMPLATE.format(char)
            splits_match = not is_recent_mark and self._split_in_python(
                probe
            ) == self._split_in_library(probe)
            (self._agreed if splits_match else self._disputed).add(char)
        return self._disputed.isdisjoint(text)


@cached_for_step
def _load_tokenizer(
    kind: Callable[[bytes], SubwordTokenizer], definition: bytes
) -> SubwordTokenizer:
    return kind(definition)


def _get_pipeline_steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("the tokenizer must split by one pattern and work on bytes")


def _get_python_normalisers(steps: list[dict]) -> list[Callable[[str], str]] | None:
    """Return Python equivalents of the normalisation steps, or None if any step is unsupported."""
    normalisers = []
    for step in steps:
        match step:
            case {"type": "NFC"}:
                normalisers.append(functools.partial(unicodedata.normalize, "NFC"))
            case {"type": "Lowercase"}:
                normalisers.append(str.lower)
            case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                # Redundant if the split pattern drops whitespace. Otherwise every probe fails and the library is used.
                continue
            case _:
                return None
    return normalisers


def _chunk_text(text: str) -> Iterator[str]:
    """Split a long text into windows before spaces that follow a word, which are already pre-token boundaries."""
    start = 0
    while boundary := _WORD_END.search(text, start + _WINDOW_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
