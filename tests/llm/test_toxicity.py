"""Tests for the toxicity classifier chain, using invented words as test-only placeholders for insults and threats."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.llm import toxicity
from tallycast.llm.logistic import FeatureBatch, LogisticModel
from tallycast.llm.toxicity import ChainSettings, train_chain
from tests.llm.corpora import documents, generate_text, row_counts
from tests.support import to_pandas

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
INSULTS = ("zorblax", "Quuxling", "snarfwit")
THREATS = ("grimblast", "vexterminate")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts, labels = [], []
    for doc_id in range(900):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.08
        toxic_words = [rng.choice(INSULTS)] * has_insult + [
            rng.choice(THREATS)
        ] * has_threat
        texts.append(
            (
                doc_id,
                ", ".join(
                    [
                        generate_text(rng.randint(5, 80), doc_id),
                        *toxic_words,
                        generate_text(5, -doc_id),
                    ]
                ),
            )
        )
        labels.append(
            (
                doc_id,
                int(has_insult),
                int(has_threat) if doc_id % 50 else None,
                int(has_insult or has_threat),
            )
        )
    return documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def chain(corpus):
    docs, labels = corpus
    return train_chain(docs, labels.filter("doc_id < 700"), CATEGORIES)


def test_classifies_held_out_documents_accurately(chain, corpus):
    docs, labels = corpus
    predictions = to_pandas(
        chain.score(docs).join(labels.filter("doc_id >= 700"), "doc_id")
    ).dropna(subset="threat")
    for category in CATEGORIES:
        assert (
            predictions[f"is_{category}"] == predictions[category].astype(bool)
        ).mean() >= 0.99
        assert predictions[f"p_{category}"].between(0, 1).all()


def test_downstream_classifiers_use_upstream_probabilities(chain):
    upstream_weights = [
        link.model.weights[len(link.model.vocabulary) : -1] for link in chain.links
    ]
    assert [len(weights) for weights in upstream_weights] == [0, 1, 2] and (
        upstream_weights[-1] > 0
    ).all()


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    leaky_term, settings = 77, ChainSettings()
    rows = [
        (i, [leaky_term] * (i % 6 == 0), [int(i % 6 == 0)], i % 3, [])
        for i in range(120)
    ]
    schema = "text_hash long, terms array<long>, labels array<int>, fold long, earlier array<double>"
    sample = spark.createDataFrame(rows, schema)
    vocabularies = toxicity._select_vocabularies(sample, 1, settings)
    assert [vocabularies[0, fold] for fold in range(4)] == [
        [],
        [leaky_term],
        [leaky_term],
        [leaky_term],
    ]
    models = toxicity._fit_folds(sample, 0, [np.array([leaky_term])] * 4, settings)
    assert {
        row.earlier[0]
        for row in toxicity._with_out_of_fold_probabilities(sample, models)
        .filter("fold = 0")
        .collect()
    } == {0}


def test_logistic_regression_weights_match_newtons_method():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.random((300, 5)) < 0.3, rng.random(300), np.ones(300)])
    labels = (x @ rng.normal(size=7) + rng.logistic(size=300) > 0).astype(int)
    weights = np.zeros(7)
    ridge = np.diag([0.01] * 6 + [0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / 300 + ridge,
            x.T @ (p - labels) / 300 + ridge @ weights,
        )
    rows, terms = np.nonzero(x[:, :5])
    features = FeatureBatch(terms, np.searchsorted(rows, np.arange(301)), x[:, 5:6])
    np.testing.assert_allclose(
        LogisticModel.fit(features, labels, np.arange(5), 0.01, 100).weights,
        weights,
        atol=1e-6,
    )


def test_training_sample_is_capped_and_deduplicated(corpus):
    docs, labels = corpus
    sample = toxicity._sample_training_data(
        docs.union(docs), labels, CATEGORIES, ChainSettings(max_rows=100)
    )
    assert sample.count() == sample.select("terms").distinct().count() == 100


def test_drops_long_text_with_toxic_suffix_and_preserves_edge_case_rows(
    chain, odd_docs
):
    is_long = F.col("doc_id").eqNullSafe(2**63 - 1)
    toxic_suffix_df = odd_docs.withColumn(
        "text", F.concat("text", F.when(is_long, " ZORBLAX!").otherwise(""))
    )
    assert row_counts(chain.drop_flagged(toxic_suffix_df, "toxic")) == row_counts(
        odd_docs.filter(~is_long)
    )
    assert [row.is_toxic for row in chain.score(odd_docs).collect()] == [
        False
    ] * odd_docs.count()


def test_flags_nothing_without_training_data(spark, odd_docs, no_docs):
    chain = train_chain(
        no_docs, spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES[:2]
    )
    assert set(row_counts(chain.score(odd_docs), "p_threat", "is_threat")) == {
        (0.0, False)
    }
    assert chain.score(no_docs).collect() == []
