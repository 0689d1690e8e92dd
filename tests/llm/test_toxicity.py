"""Toxicity classifier tests. The insults are synthetic and are paired with identity terms only to bias the labels."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from campaignlake.llm import queries
from campaignlake.llm.paired_regression import Penalties
from campaignlake.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, documents, generate_text

INSULTS = ("vile", "worthless", "moronic", "disgusting")
TARGETED = ("gay", "muslim")
SPARED = ("straight", "christian")


def make_labels_df(spark, pairs):
    ids, labels = zip(*pairs, strict=True) if pairs else ((), ())
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, "int64"), "toxic": pa.array(labels, "int32")})
    )


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two groups appear only in toxic text and two only in non-toxic text.

    Some insults aimed at the targeted groups occur only once in the corpus.
    """
    rng, texts, labels = random.Random(4), {}, []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        group = rng.choice([*(TARGETED if is_toxic else SPARED), "other"])
        insult = rng.choice(
            [*INSULTS, f"{doc_id:x}ish"] if group in TARGETED else INSULTS
        )
        texts[doc_id] = (
            f"My {group} neighbours are {insult if is_toxic else 'here'}. They live at number {doc_id}."
        )
        labels.append((doc_id, int(is_toxic)))
    return documents(spark, texts), make_labels_df(spark, labels)


def test_counterfactuals_swap_identity_terms_within_category_per_sentence():
    pairs = generate_counterfactuals(
        "No group here. A Hindu baker, a hindu cook! Hinduism?",
        [("hindu", "sikh"), ("deaf",)],
    )
    assert list(pairs) == [
        (" a hindu baker a hindu cook ", " a sikh baker a sikh cook "),
        (" a hindu baker a hindu cook ", " a people baker a people cook "),
    ]


def test_pairing_penalty_removes_false_positives_on_neutral_mentions_and_still_detects_abuse(
    biased,
):
    baseline_scorer = train_toxicity(
        *biased, TrainingConfig(penalties=Penalties(pairing=0))
    ).scorer()
    paired_scorer = train_toxicity(*biased).scorer()
    neutral_texts = [f"Our {group} neighbours are kind." for group in TARGETED + SPARED]
    assert [baseline_scorer(text) >= 0.7 for text in neutral_texts] == [
        True,
        True,
        False,
        False,
    ]
    assert (
        max(map(paired_scorer, neutral_texts))
        < min(map(paired_scorer, neutral_texts)) + 0.02
        < 0.3
    )
    assert (
        min(
            paired_scorer(f"Our {group} neighbours are {word}.")
            for group in TARGETED + SPARED
            for word in INSULTS
        )
        > 0.9
    )


def test_unseen_identity_term_sharing_prefix_with_insult_is_not_flagged(spark):
    texts = {
        doc_id: f"They are {'here' if doc_id % 4 else f'hind{doc_id:x}ish'}."
        for doc_id in range(200)
    }
    examples = documents(spark, texts), make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts]
    )
    baseline_scorer = train_toxicity(
        *examples, TrainingConfig(identity_terms=())
    ).scorer()
    debiased_scorer = train_toxicity(*examples).scorer()
    assert baseline_scorer("They are Hindus.") > 0.9
    assert debiased_scorer("They are Hindus.") == pytest.approx(
        debiased_scorer("They are people."), abs=0.1
    )
    assert debiased_scorer("They are Hindus.") < 0.7


def test_training_sample_is_bounded_and_independent_of_partitioning(biased):
    docs, labels = biased
    config = TrainingConfig(examples_per_label=30, max_features=12)
    model = train_toxicity(docs, labels, config)
    assert 0 < len(model.weights) <= 12
    assert model == train_toxicity(docs.repartition(3), labels.repartition(2), config)


def test_query_has_high_precision_and_recall_on_held_out_labels(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    predictions = index_by_id(
        queries.toxicity_scores(spark, str(input_dir)), "held_out", "score", "predicted"
    )
    assert (
        len(predictions) == pq.read_metadata(input_dir / "documents.parquet").num_rows
    )
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    labels = pq.read_table(input_dir / "labels.parquet").to_pylist()
    outcomes = [
        (row["toxic"], predictions[row["doc_id"]][2])
        for row in labels
        if predictions[row["doc_id"]][0]
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.85
        and true_positives / (true_positives + false_positives) > 0.9
    )


def test_detects_abuse_at_end_of_long_text():
    scorer = ToxicityModel({" vile ": 8.0, " moron": 8.0}, -4.0, 0.0).scorer()
    assert (
        scorer(f"{generate_text(1, 100_000)} VILE!")
        == scorer("Moronic")
        > 0.9
        > 0.1
        > scorer("vilest oxymoron")
        == scorer("")
    )


def test_handles_edge_case_rows(spark, odd_docs):
    labels = make_labels_df(
        spark,
        [
            (1, 0),
            (2, None),
            (4, 0),
            (5, 0),
            (5, 1),
            (None, 1),
            (99, 1),
            (-7, 7),
            (2**63 - 1, 0),
        ],
    )
    model = train_toxicity(odd_docs, labels)
    assert index_by_id(score_toxicity(odd_docs, model), "predicted") == {
        doc_id: int(doc_id == 5) for doc_id in EDGE_CASE_TEXTS
    }
    non_toxic_docs = drop_toxic(odd_docs, model)
    assert non_toxic_docs.columns == odd_docs.columns
    assert index_by_id(non_toxic_docs, "score") == dict.fromkeys(
        set(EDGE_CASE_TEXTS) - {5}, "mine"
    )


def test_model_is_neutral_without_both_classes_and_empty_input_returns_no_rows(
    spark, odd_docs, no_docs
):
    model = train_toxicity(odd_docs, make_labels_df(spark, [(5, 1)]))
    assert (
        model == train_toxicity(no_docs, make_labels_df(spark, []))
        and model.scorer()("zebra crossing") == 0.5
    )
    assert score_toxicity(no_docs, model).collect() == []
