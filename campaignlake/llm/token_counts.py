"""Count tokens without materialising token ids, by encoding each distinct pre-token in the corpus once."""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.corpus import select_texts
from campaignlake.llm.tasks import map_rows
from campaignlake.llm.tokenizer import SubwordTokenizer, distribute_tokenizer
from campaignlake.operators.joins import lookup_join, stack
from campaignlake.storage.scratch import materialize

# A task flushes its partial counts once it holds this many distinct pre-tokens.
_MAX_COUNTER_SIZE = 300_000
_MAX_BROADCAST_TOKEN_BYTES = 64
_BINS_PER_DOUBLING = 8


def count_document_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_size: int = 250_000
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each (doc_id, text) document.

    n_tokens is the length of the tokenizer library's encoding without added special tokens; a special
    token within the text counts as one. Each document's pre-token frequencies are joined to the output
    of ``count_pre_token_pieces`` and summed. Up to ``broadcast_size`` of the most frequent pre-tokens,
    the join's hot keys, are broadcast and joined map-side. The rest go through a shuffle join, so
    ``broadcast_size`` does not affect the result.

    Null text is treated as empty and long texts are not truncated. Null and duplicate ids are handled
    as in ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    get_tokenizer = distribute_tokenizer(spark, tokenizer_path)
    vocabulary = materialize(count_pre_token_pieces(texts, get_tokenizer))
    broadcast_counts = spark.sparkContext.broadcast(
        _collect_top_pre_tokens(vocabulary, broadcast_size)
    )

    def join_hot_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = get_tokenizer()
        get_piece_count = broadcast_counts.value.get
        for doc_id, text in rows:
            n_tokens, unmatched = 0, []
            for pre_token, frequency in Counter(
                chain.from_iterable(tokenizer.pre_tokens(text))
            ).items():
                if n_pieces := get_piece_count(pre_token):
                    n_tokens += n_pieces * frequency
                else:
                    unmatched.append((pre_token, frequency))
            yield doc_id, len(text.encode()), n_tokens, unmatched

    partial_counts = materialize(
        map_rows(
            texts,
            join_hot_keys,
            "doc_id long, n_bytes long, n_tokens long, rare map<string,long>",
        )
    )
    rare = partial_counts.select(
        "doc_id", F.explode("rare").alias("pre_token", "frequency")
    )
    rare_counts = lookup_join(rare, vocabulary, ["pre_token"], "inner").selectExpr(
        "doc_id", "frequency * n_pieces AS n_tokens"
    )
    all_counts = stack([partial_counts.drop("rare"), rare_counts])
    return all_counts.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")
    )


def count_pre_token_pieces(
    texts: DataFrame, get_tokenizer: Callable[[], SubwordTokenizer]
) -> DataFrame:
    """Return (pre_token, occurrences, n_pieces) for each distinct pre-token in ``texts``."""

    def count_occurrences(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer, counts = get_tokenizer(), Counter()
        for window in chain.from_iterable(
            tokenizer.pre_tokens(text) for (text,) in rows
        ):
            counts.update(window)
            if len(counts) >= _MAX_COUNTER_SIZE:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    def count_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = get_tokenizer()
        return (
            (pre_token, occurrences, len(tokenizer.ids(pre_token)))
            for pre_token, occurrences in rows
        )

    partial_counts = map_rows(
        texts.select("text"), count_occurrences, "pre_token string, occurrences long"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(F.sum("occurrences"))
    return map_rows(
        total_counts, count_pieces, "pre_token string, occurrences long, n_pieces long"
    )


def _collect_top_pre_tokens(vocabulary: DataFrame, limit: int) -> dict[str, int]:
    """Collect piece counts for up to ``limit`` frequent pre-tokens. A histogram cutoff avoids sorting the vocabulary."""
    candidates = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    )
    frequency_bin = F.floor(F.log2("occurrences") * _BINS_PER_DOUBLING)
    histogram = sorted(
        candidates.groupBy(frequency_bin).count().collect(), reverse=True
    )
    running_totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals, strict=True)
            if total > limit
        ),
        -1,
    )
    top = candidates.filter(frequency_bin > cutoff).toArrow()
    return dict(
        zip(top["pre_token"].to_pylist(), top["n_pieces"].to_pylist(), strict=True)
    )
