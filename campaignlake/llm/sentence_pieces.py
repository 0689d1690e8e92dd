"""A ``sentencepiece`` wrapper that pre-tokenises text at word boundaries."""

import re
from collections.abc import Iterator
from itertools import batched

from sentencepiece import SentencePieceProcessor

# SentencePiece replaces spaces with this marker and prepends it to the first word.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_PRE_TOKEN_PATTERN = re.compile(f"{SPACE_MARKER}+[^{SPACE_MARKER}]*")
_WINDOW_WORDS = 1 << 13


class SentencePieceTokenizer:
    """Splits text into pre-tokens and encodes them as ids, exactly matching SentencePiece's ``encode``.

    A pre-token is a word with its leading spaces. Models whose pieces span word boundaries, or that
    treat the first word differently, cannot be applied word by word and are rejected.
    """

    def __init__(self, model: bytes):
        self._library = SentencePieceProcessor(model_proto=model)
        pieces = map(self._library.id_to_piece, range(len(self._library)))
        if self._library.normalize("a") != f"{SPACE_MARKER}a" or any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        ):
            raise ValueError(
                "the model must begin every word with a space, and no piece may span two words"
            )

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """Iterate over all normalised pre-tokens of ``text``, one window at a time."""
        words = (
            match[0]
            for match in _PRE_TOKEN_PATTERN.finditer(self._library.normalize(text))
        )
        return map(list, batched(words, _WINDOW_WORDS))

    def ids(self, pre_token: str) -> list[int]:
        """Encode a pre-token. SentencePiece restores the stripped leading space, except for empty input."""
        return self._library.encode(pre_token.removeprefix(SPACE_MARKER)) or [
            self._library.piece_to_id(SPACE_MARKER)
        ]
