"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a sparse logistic regression on word and word-prefix counts. Labelled data often
mention some groups mostly in abusive text, so a plain fit learns the identity term itself as toxic.
To mitigate this bias, each identity term in a labelled sentence is replaced with the other terms in
its category and with a neutral term, and the loss penalises any resulting change in score. Each term
is also paired on its own, which covers groups that no labelled sentence mentions.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.corpus import (
    bounded_sample,
    deduplicate_by_id,
    select_texts,
    exclude_documents,
)
from campaignlake.llm.paired_regression import Entries, Penalties, fit_paired_regression
from campaignlake.llm.tasks import map_rows
from campaignlake.operators.joins import stack
from campaignlake.storage.scratch import materialize

# Identity terms grouped by category. Terms in the same category are substituted for each other.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "latino",
        "indian",
        "chinese",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)
NEUTRAL_TERM = "people"
PREFIX_LENGTHS = range(3, 9)

_WORD_SEPARATOR = re.compile(r"\W+")
_SENTENCE_SEPARATOR = re.compile(r"[.!?\n]+")
_MAX_WORD_LENGTH = 40
_TYPICAL_WORD_COUNT = 500
# A task flushes a label's feature counter whenever it reaches this many entries.
_MAX_COUNTER_SIZE = 80_000


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and penalties for training.

    Training samples at most ``examples_per_label`` documents per label by id hash, without truncating
    them. The regression uses up to ``max_features`` features most associated with toxic documents,
    as long as their total number of occurrences in the sample stays within ``max_entries``.
    """

    examples_per_label: int = 10_000
    max_features: int = 30_000
    max_entries: int = 5_000_000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    penalties: Penalties = Penalties()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model over word prefixes (" prefix") and whole words (" word "). Weights are non-negative,
    so benign words cannot offset toxic ones; ``length_weight`` corrects for chance matches in long texts.
    """

    weights: dict[str, float]
    bias: float
    length_weight: float

    def scorer(self) -> Callable[[str], float]:
        match_features = _build_feature_matcher(list(self.weights))
        weights = list(self.weights.values())

        def score(text: str) -> float:
            normalised = _normalise_text(text)
            weighted_sum = math.fsum(
                weights[index] * value
                for index, value in match_features(normalised).items()
            )
            return 0.5 + 0.5 * math.tanh(
                (
                    self.bias
                    + self.length_weight * _length_feature(normalised)
                    + weighted_sum
                )
                / 2
            )

        return score


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Other label values are ignored, and conflicting labels resolve to the maximum. If either class
    has no examples, the returned model scores every text 0.5.
    """
    examples = _sample_examples(docs, labels, config.examples_per_label)
    label_counts = dict(examples.groupBy("toxic").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel({}, 0.0, 0.0)
    features = _select_features(examples, label_counts, config)

    def vectorise_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        match_features = _build_feature_matcher(features)
        for doc_id, toxic, text in rows:
            normalised = _normalise_text(text)
            matches = match_features(normalised)
            yield doc_id, toxic, _length_feature(normalised), list(matches), list(
                matches.values()
            )

    def count_feature_diffs(rows: Iterator[tuple]) -> Iterator[tuple]:
        match_features = _build_feature_matcher(features)
        diff_counts = Counter()
        for (text,) in rows:
            for sentence, counterfactual in generate_counterfactuals(
                text, config.identity_terms
            ):
                before = match_features(sentence).keys()
                after = match_features(counterfactual).keys()
                diff_counts[
                    tuple(sorted(before - after)), tuple(sorted(after - before))
                ] += 1
        return ((*diff, pair_count) for diff, pair_count in diff_counts.items())

    schema = "doc_id long, toxic int, length double, features array<int>, strengths array<float>"
    vectors = (
        map_rows(examples, vectorise_partition, schema).toArrow().sort_by("doc_id")
    )
    terms = F.lit(
        [term for category in config.identity_terms for term in category]
    ).cast("array<string>")
    texts = examples.select("text").union(
        docs.sparkSession.range(1, numPartitions=1).select(F.explode(terms))
    )
    feature_diffs = map_rows(
        texts, count_feature_diffs, "lost array<int>, gained array<int>, pairs long"
    )
    feature_diffs = sorted(
        feature_diffs.groupBy("lost", "gained").agg(F.sum("pairs")).collect()
    )
    weights, (bias, length_weight) = fit_paired_regression(
        Entries.of_lists(
            vectors["features"].combine_chunks(),
            vectors["strengths"].combine_chunks(),
            len(features),
        ),
        np.column_stack([np.ones(len(vectors)), vectors["length"].to_numpy()]),
        vectors["toxic"].to_numpy(),
        feature_diffs,
        config.penalties,
    )
    nonzero_weights = {
        feature: float(weight)
        for feature, weight in zip(features, weights, strict=True)
        if weight
    }
    return ToxicityModel(nonzero_weights, float(bias), float(length_weight))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Score documents (doc_id, text) and return (doc_id, score, predicted); predicted is 1 if score >= ``threshold``.

    The full text is scored without truncation, and null text is treated as empty. Null and duplicate ids
    are handled by ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        score = model.scorer()
        return ((doc_id, score(text)) for doc_id, text in rows)

    scores = map_rows(select_texts(docs), score_partition, "doc_id long, score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, model, threshold).filter("predicted = 1")
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a (normalised sentence, counterfactual) pair for each substitution of one identity term."""
    words = set(_normalise_text(text).split())
    categories = [
        category for category in identity_terms if not words.isdisjoint(category)
    ]
    for sentence in map(
        _normalise_text, _SENTENCE_SEPARATOR.split(text) if categories else ()
    ):
        for category in categories:
            for term in (term for term in category if f" {term} " in sentence):
                for replacement in (
                    other for other in (*category, NEUTRAL_TERM) if other != term
                ):
                    yield sentence, " ".join(
                        replacement if word == term else word
                        for word in sentence.split(" ")
                    )


def _normalise_text(text: str) -> str:
    return _WORD_SEPARATOR.sub(" ", f" {text.lower()} ")


def _length_feature(normalised_text: str) -> float:
    return math.log1p((normalised_text.count(" ") - 1) / _TYPICAL_WORD_COUNT)


def _extract_features(text: str) -> set[str]:
    words = set(_normalise_text(text).split())
    prefixes = {
        word[:length]
        for length in PREFIX_LENGTHS
        for word in words
        if len(word) >= length
    }
    return {f" {prefix}" for prefix in prefixes} | {
        f" {word} " for word in words if len(word) <= _MAX_WORD_LENGTH
    }


def _build_feature_matcher(
    features: Sequence[str],
) -> Callable[[str], dict[int, float]]:
    """Build a single-pass matcher that maps normalised text to {feature index: sqrt(count)}."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, feature in enumerate(features):
        automaton.add_word(feature, index)
    automaton.make_automaton()

    def match_features(normalised_text: str) -> dict[int, float]:
        counts = (
            Counter(index for _, index in automaton.iter(normalised_text))
            if features
            else {}
        )
        return {index: math.sqrt(count) for index, count in counts.items()}

    return match_features


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` rows of (doc_id, toxic, text) per label, which bounds the broadcast size."""
    texts = select_texts(docs)
    labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labels = materialize(
        deduplicate_by_id(labels, content="toxic").join(
            texts.select("doc_id"), "doc_id", "left_semi"
        )
    )
    counts = Counter(dict(labels.groupBy("toxic").count().collect()))
    sampled = stack(
        bounded_sample(
            labels.filter(f"toxic = {label}"), "doc_id", max_per_label, counts[label]
        )
        for label in (0, 1)
    )
    return materialize(
        texts.join(F.broadcast(sampled), "doc_id")
        .select("doc_id", "toxic", "text")
        .hint("rebalance")
    )


def _select_features(
    examples: DataFrame, label_counts: dict[int, int], config: TrainingConfig
) -> list[str]:
    """Select features at least twice as frequent in toxic documents as in clean ones, ranked by log-likelihood ratio."""

    def count_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        counters = [Counter(), Counter()]
        for _, label, text in rows:
            counters[label].update(_extract_features(text))
            if len(counters[label]) >= _MAX_COUNTER_SIZE:
                yield from (
                    (feature, label, count)
                    for feature, count in counters[label].items()
                )
                counters[label].clear()
        yield from (
            (feature, label, count)
            for label in (0, 1)
            for feature, count in counters[label].items()
        )

    n_clean = F.col("clean")
    n_toxic = F.col("abusive")

    def log_likelihood_term(count: Column, label: int) -> Column:
        return F.coalesce(
            count
            * F.log(
                count
                / (n_clean + n_toxic)
                * sum(label_counts.values())
                / label_counts[label]
            ),
            F.lit(0),
        )

    by_feature = map_rows(
        examples, count_features, "feature string, toxic int, docs long"
    ).groupBy("feature")
    counts = by_feature.agg(
        F.expr("sum(docs * (1 - toxic)) AS clean"),
        F.expr("sum(docs * toxic) AS abusive"),
    )
    candidates = counts.filter(
        (n_toxic >= min(2, label_counts[1]))
        & (n_toxic / label_counts[1] >= 2 * n_clean / label_counts[0])
    )
    ranked = candidates.orderBy(
        (log_likelihood_term(n_clean, 0) + log_likelihood_term(n_toxic, 1)).desc(),
        "feature",
    )
    top = (
        ranked.limit(config.max_features)
        .select("feature", (n_clean + n_toxic).alias("docs"))
        .toArrow()
    )
    return top["feature"].to_pylist()[
        : np.searchsorted(np.cumsum(top["docs"]), config.max_entries, "right")
    ]
