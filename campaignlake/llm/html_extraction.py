"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of words, which have positive scores, and tags, which have negative scores. The
weights are naive Bayes log odds estimated from labelled pages, and one linear scan finds the
contiguous span with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.corpus import deduplicate_by_id
from campaignlake.llm.html_tokens import Token, find_article_span, tokenize
from campaignlake.llm.tasks import map_rows

# Fallback weights for token kinds that do not occur in the labelled pages.
DEFAULT_WEIGHTS = {
    "word": 1.0,
    "title word": 1.0,
    "link word": 0.1,
    "paragraph": -0.1,
    "inline": -0.1,
    "table": -0.5,
    "list": -1.0,
    "link": -2.0,
    "section": -3.0,
    "clutter": -3.0,
}
# Words score at least LEAST_WEIGHT and tags at most -LEAST_WEIGHT. Kind weights are clipped to +/-GREATEST_WEIGHT.
LEAST_WEIGHT, GREATEST_WEIGHT = 0.01, 3.0
# When labels are inferred from markup: the fraction of the maximum tag penalty that is offset inside a declared
# article, and the fraction of a word's weight that is deducted outside it.
DECLARED_ARTICLE_SHARE = 2 / 3


@dataclass(frozen=True)
class TokenWeights:
    """Log odds of being main text, by token kind and by location "inside" or "outside" a declared article."""

    kinds: Mapping[str, float] = field(default_factory=lambda: DEFAULT_WEIGHTS)
    places: Mapping[str, float] = field(default_factory=dict)

    def score(self, token: Token, location: str) -> float:
        log_odds = self.kinds[token.kind] + self.places.get(location, 0.0)
        return (
            token.words * max(log_odds, LEAST_WEIGHT)
            if token.text
            else min(log_odds, -LEAST_WEIGHT)
        )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return (page_id, url, text, start, end) for each (page_id, url, html) page; start and end are HTML offsets.

    The highest-scoring span is expanded to block boundaries. Blocks have their character references
    decoded and their whitespace collapsed, and are joined by newlines. Scripts, styles and elements
    marked as menus, ads, comments or similar are treated as markup, not text. Null, empty and textless
    pages return an empty text and the span (0, 0); malformed and very long HTML is parsed in full.
    Ties go to the first span. Null and duplicate ids are handled by ``deduplicate_by_id``, other
    columns are ignored, and empty input returns no rows.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (page_id, url, *extract_page_text(html or "", weights))
            for page_id, url, html in rows
        )

    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    return map_rows(
        pages,
        extract_partition,
        "page_id long, url string, text string, start long, end long",
    )


def fit_weights(pages: DataFrame, span: tuple[str, str] | None = None) -> TokenWeights:
    """Estimate token weights from the ``html`` column of all labelled pages.

    ``span`` names the two columns holding the start and end offsets of each page's main text. If it is
    omitted, labels are inferred from article or main elements, and the weights learned from them carry
    over to pages that have neither. A token's location then leaks its label and would dominate every
    kind weight, so its weight is capped using ``DECLARED_ARTICLE_SHARE``. Unlabelled pages are skipped.
    """

    def count_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        token_counts = Counter()
        for html, *explicit_span in rows:
            tokens = tokenize(html)
            article_span = find_article_span(tokens)
            if label_span := explicit_span or article_span:
                for token in tokens:
                    is_main = label_span[0] <= token.start < label_span[1]
                    token_counts[token.kind, _place(token, article_span), is_main] += (
                        token.words if token.text else 1
                    )
        return ((*key, count) for key, count in token_counts.items())

    labelled_pages = pages.select("html", *span or ()).dropna()
    partial_counts = map_rows(
        labelled_pages,
        count_tokens,
        "kind string, place string, is_main boolean, tokens long",
    )
    # Safe to collect: at most one row per kind, location and label.
    count_rows = (
        partial_counts.groupBy("kind", "place", "is_main")
        .agg(F.sum("tokens").alias("tokens"))
        .collect()
    )
    kind_weights = {
        kind: max(-GREATEST_WEIGHT, min(log_odds, GREATEST_WEIGHT))
        for kind, log_odds in _log_odds(count_rows, "kind").items()
    }
    kind_weights, location_weights = DEFAULT_WEIGHTS | kind_weights, _log_odds(
        count_rows, "place"
    )
    if not span:
        min_weight = -DECLARED_ARTICLE_SHARE * max(kind_weights["word"], 0.0)
        max_weight = DECLARED_ARTICLE_SHARE * GREATEST_WEIGHT
        location_weights = {
            location: max(min_weight, min(log_odds, max_weight))
            for location, log_odds in location_weights.items()
        }
    return TokenWeights(kind_weights, location_weights)


def extract_page_text(html: str, weights: TokenWeights) -> tuple[str, int, int]:
    """Return a page's main text and its start and end offsets in the HTML."""
    tokens = [token for token in tokenize(html) if not token.hidden]
    article_span = find_article_span(tokens)
    start, end = find_max_subarray(
        [weights.score(token, _place(token, article_span)) for token in tokens]
    )
    if start == end:
        return "", 0, 0
    while start and not tokens[start - 1].breaks:
        start -= 1
    while end < len(tokens) and not tokens[end].breaks:
        end += 1
    runs = groupby(tokens[start:end], lambda token: token.breaks)
    blocks = (" ".join("".join(token.text for token in run).split()) for _, run in runs)
    return (
        "\n".join(filter(None, blocks)),
        tokens[start].start,
        tokens[end].start if end < len(tokens) else len(html),
    )


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum slice (Kadane's algorithm), or (0, 0) if no score is positive."""
    best_sum = 0.0
    best_bounds = (0, 0)
    current_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_bounds = (start, i + 1)
    return best_bounds


def _place(token: Token, article_span: tuple[int, int] | None) -> str:
    if not article_span:
        return "undeclared"
    return "inside" if article_span[0] <= token.start < article_span[1] else "outside"


def _log_odds(count_rows: list, feature: str) -> dict[str, float]:
    """Return each feature value's log odds of being main text, relative to the prior, with add-one smoothing."""
    main_counts, other_counts = Counter(), Counter()
    for row in count_rows:
        (main_counts if row.is_main else other_counts)[row[feature]] += row.tokens
    prior_odds = (main_counts.total() + 1) / (other_counts.total() + 1)
    return {
        value: math.log(
            (main_counts[value] + 1) / (other_counts[value] + 1) / prior_odds
        )
        for value in main_counts + other_counts
    }
