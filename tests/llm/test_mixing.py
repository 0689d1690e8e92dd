import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlake.llm import queries
from campaignlake.llm.mixing import (
    Marginal,
    MixConfig,
    mix,
    compute_sampling_decisions,
    build_mix_report,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents

TARGET_SHARES = {
    "source": {"crawl": 0.4, "books": 0.35, "forum": 0.25},
    "lang": {"en": 0.5, "de": 0.3, "fr": 0.2},
    "topic": {"sport": 0.5, "general": 0.5},
}


def make_recipe(token_share: float) -> MixConfig:
    marginals = {name: Marginal(shares) for name, shares in TARGET_SHARES.items()}
    return MixConfig(
        **marginals, token_share=token_share, topic_cues={"sport": ("goal", "match")}
    )


@pytest.fixture(scope="module")
def skewed_docs(spark):
    """Return documents skewed towards one source, with language and topic both correlated with the source."""
    rng, rows = random.Random(1), []
    for doc_id in range(6000):
        source = rng.choices(list(TARGET_SHARES["source"]), [7, 2, 1.5])[0]
        lang = rng.choices(
            list(TARGET_SHARES["lang"]), [6, 1, 1] if source == "crawl" else [2, 2, 1]
        )[0]
        keyword = (
            "goal" if rng.random() < (0.6 if source == "forum" else 0.3) else "word"
        )
        rows.append((doc_id, f"{keyword} " * rng.randint(1, 30), lang, source))
    return documents(spark, rows)


def test_uncapped_probabilities_match_reference_raking(skewed_docs):
    rows = compute_sampling_decisions(skewed_docs, make_recipe(0.1)).toPandas()
    weights = np.ones(len(rows))
    for _ in range(50):
        for name, shares in TARGET_SHARES.items():
            fitted = (weights * rows.n_tokens).groupby(rows[name]).transform("sum")
            weights = (
                weights * rows[name].map(shares) * 0.1 * rows.n_tokens.sum() / fitted
            )
    assert weights.max() < 1
    assert rows.probability.to_numpy() == pytest.approx(weights.to_numpy(), rel=2e-3)


def test_marginals_meet_targets_when_some_probabilities_are_capped(skewed_docs):
    decisions = compute_sampling_decisions(skewed_docs, make_recipe(0.45))
    assert decisions.where("probability = 1").count() > 0
    report = build_mix_report(decisions, make_recipe(0.45)).collect()
    token_budget = 0.45 * sum(row.available for row in report) / len(TARGET_SHARES)
    assert len(report) == 8
    for row in report:
        assert row.wanted == pytest.approx(
            TARGET_SHARES[row.dimension][row.value] * token_budget
        )
        assert row.expected == pytest.approx(row.wanted, rel=2e-3)
        assert row.drawn == pytest.approx(row.wanted, rel=0.08)


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    rows = [
        (doc_id, "two words", "en", source)
        for doc_id, source in enumerate(["big"] * 90 + ["small", "spam"] * 5)
    ]
    config = MixConfig(source=Marginal({"big": 0.5, "small": 0.5}))
    probabilities = (
        compute_sampling_decisions(documents(spark, rows), config)
        .select("source", "probability")
        .distinct()
    )
    assert index_by_id(probabilities, "probability") == pytest.approx(
        {"big": 25 / 90, "small": 1, "spam": 0}
    )


def test_topic_column_treats_null_as_its_own_topic(spark):
    docs = documents(spark, dict.fromkeys(range(100), "Copyright notice"))
    docs = docs.withColumn("subject", F.when(F.col("doc_id") < 20, "maths"))
    config = MixConfig(
        topic=Marginal({"maths": 0.5}), token_share=0.2, topic_column="subject"
    )
    probabilities = (
        compute_sampling_decisions(docs, config)
        .select("topic", "probability")
        .distinct()
    )
    assert index_by_id(probabilities, "probability") == pytest.approx(
        {"maths": 10 / 20, None: 10 / 80}
    )


def test_query_meets_default_targets_and_sample_is_independent_of_partitioning(
    spark, corpus_dir
):
    decisions = queries.source_mix(spark, corpus_dir)
    assert all(
        row.expected == pytest.approx(row.wanted, rel=2e-3)
        for row in build_mix_report(decisions).collect()
    )
    sampled_docs = mix(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(5)
    )
    assert index_by_id(sampled_docs, "source") == index_by_id(
        decisions.where("kept"), "source"
    )


def test_handles_edge_case_rows(odd_docs):
    decisions = index_by_id(
        compute_sampling_decisions(odd_docs), "n_tokens", "probability", "kept"
    )
    assert {doc_id: row[0] for doc_id, row in decisions.items()} == {
        doc_id: len(text.encode().split()) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert all(0 <= probability <= 1 for _, probability, _ in decisions.values())
    sampled_docs = mix(odd_docs)
    assert sampled_docs.columns == odd_docs.columns
    assert index_by_id(sampled_docs, "kept") == {
        doc_id: "mine" for doc_id, (_, _, is_sampled) in decisions.items() if is_sampled
    }


def test_empty_input_returns_no_rows(no_docs):
    assert compute_sampling_decisions(no_docs).collect() == []


def test_rejects_shares_summing_to_more_than_one():
    with pytest.raises(ValueError):
        Marginal({"a": 0.7, "b": 0.4})
