import sys
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from campaignlake.llm import queries
from campaignlake.llm.token_counts import count_document_tokens
from campaignlake.llm.tokenizer import distribute_tokenizer, resolve_tokenizer_path
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, index_by_id

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
# Fragments on which normalisers and split patterns tend to disagree.
EDGE_CASE_FRAGMENTS = [
    *"aZ1.' \n\t\x1c\x85\xa0ΣİßǅK½²é漢🙂\N{LINE SEPARATOR}\N{ZERO WIDTH SPACE}\N{KELVIN SIGN}",
    *"\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}\N{COMBINING DOT BELOW}",
    *("\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}", "\U00011935\U00011930"),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "'s", "'LL"),
    *("<s>", "<unk>", "<0x0A>", "\N{LOWER ONE EIGHTH BLOCK}", " " * 19),
]


def load_reference_encoder(tokenizer_file: str):
    """Return a function that encodes text to token IDs using the tokenizer file's native library."""
    if tokenizer_file.endswith(".model"):
        return SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_file)
        ).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def both_ways(spark, request):
    """Return a function that encodes text with both our tokenizer (via pre-tokens) and the reference library."""
    subword_tokenizer = distribute_tokenizer(
        spark, resolve_tokenizer_path(request.param)
    )()
    reference_encode = load_reference_encoder(request.param)

    def encode(text: str) -> tuple[list[int], list[int]]:
        actual = [
            token_id
            for pre_token in chain.from_iterable(subword_tokenizer.pre_tokens(text))
            for token_id in subword_tokenizer.ids(pre_token)
        ]
        return actual, reference_encode(text)

    return encode


def reference_counts(
    texts: dict[int, str], tokenizer_file: str
) -> dict[int, tuple[int, int]]:
    encode = load_reference_encoder(tokenizer_file)
    return {
        doc_id: (len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    }


@settings(max_examples=400, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    )
)
def test_pre_token_encoding_matches_reference(both_ways, parts):
    actual, expected = both_ways("".join(parts))
    assert actual == expected


def test_encoding_matches_reference_for_unicode_range_and_long_text(both_ways):
    code_points = (
        code_point
        for code_point in chain(range(0x600), range(0x600, sys.maxunicode, 397))
        if not 0xD800 <= code_point <= 0xDFFF
    )
    for text in (
        LONG_TEXT.replace("a ", "a   "),
        *(f"Q{chr(code_point)}'s {chr(code_point)}7" for code_point in code_points),
    ):
        actual, expected = both_ways(text)
        assert actual == expected


def test_query_token_counts_match_reference(spark, corpus_dir, corpus_texts):
    expected_counts = reference_counts(corpus_texts, queries.TOKENIZER_FILE)
    actual = index_by_id(
        queries.document_token_counts(spark, corpus_dir),
        "n_bytes",
        "n_tokens",
        "over_limit",
    )
    assert actual == {
        doc_id: (n_bytes, n_tokens, n_tokens > 2048)
        for doc_id, (n_bytes, n_tokens) in expected_counts.items()
    }
    assert any(over_limit for _, _, over_limit in actual.values())


@pytest.mark.parametrize(
    ("name", "broadcast_size"),
    [(TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[1], 1000), (TOKENIZER_FILES[2], 1000)],
)
def test_edge_case_counts_match_reference_regardless_of_join_strategy(
    odd_docs, name, broadcast_size
):
    counts = count_document_tokens(
        odd_docs, resolve_tokenizer_path(name), broadcast_size
    )
    assert index_by_id(counts, "n_bytes", "n_tokens") == reference_counts(
        EDGE_CASE_TEXTS, name
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        count_document_tokens(
            no_docs, resolve_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_format(no_docs):
    with pytest.raises(ValueError, match="neither"):
        count_document_tokens(no_docs, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
