import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from candlewatch.llm import jobs, toxicity
from candlewatch.llm.linear import Sparse, fit_logistic, sigmoid
from candlewatch.llm.toxicity import Training, remove_toxic, score, train_chain
from tests.llm.corpus import collect_multiset, documents, words


@pytest.fixture(scope="module")
def forum(spark):
    """Return synthetic posts and labels. Only the few posts with both an insult and a threat are labelled severe."""
    rng, filler = random.Random(0), words(0, 300)
    insults, threats = words(1, 40), words(2, 40)
    texts, labels = [], []
    for doc_id in range(1_500):
        has_insult = rng.random() < 0.35
        has_threat = rng.random() < 0.35
        tokens = (
            rng.choices(filler, k=30)
            + rng.choices(insults, k=has_insult)
            + rng.choices(threats, k=has_threat)
        )
        texts.append(" ".join(tokens))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult and has_threat))
        )
    return documents(spark, texts), spark.createDataFrame(
        labels, "doc_id long, insult int, threat int, severe int"
    )


def test_logistic_fit_converges_to_optimum():
    features = np.random.default_rng(0).normal(size=(500, 4))
    weights, bias = fit_logistic(
        Sparse.of(features), sigmoid(features @ [1, -2, 0, 3] + 0.5), np.ones(500), 1e-6
    )
    assert [*weights, bias] == pytest.approx([1, -2, 0, 3, 0.5], abs=0.02)


def test_classifier_chain_improves_accuracy_on_sparsely_labelled_category(forum):
    docs, ground_truth = forum
    labels = ground_truth.filter("doc_id < 1200").withColumn(
        "severe", expr("if(doc_id < 150, severe, NULL)")
    )

    def compute_accuracy(*categories):
        scores = score(
            docs.filter("doc_id >= 1200"), train_chain(docs, labels, categories)
        )
        return (
            scores.join(ground_truth, "doc_id")
            .selectExpr("avg(int(int(p_severe > 0.5) = severe))")
            .first()[0]
        )

    assert compute_accuracy("insult", "threat", "severe") > 0.97
    assert compute_accuracy("severe") < 0.92


def test_downstream_model_receives_only_out_of_fold_probabilities(forum, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit

    def record_fit(link, terms, upstream_probs, target, penalty):
        link, predictions = original_fit(link, terms, upstream_probs, target, penalty)
        fit_calls.append((upstream_probs, target, predictions))
        return link, predictions

    monkeypatch.setattr(toxicity, "_fit", record_fit)
    train_chain(*forum, ("insult", "severe"), Training(max_rows=600))
    _, *folds, (upstream_probs, _, _) = fit_calls
    assert upstream_probs.shape == (600, 1)
    assert np.array_equal(
        upstream_probs[:, 0],
        sum(np.isnan(target) * predictions for _, target, predictions in folds),
    )


def test_training_sample_is_capped_at_max_entries(forum):
    sample = toxicity._sample_training_data(*forum, ["insult"], Training())
    (link,) = toxicity._select_top_terms(sample, [(0, 0)], 100).values()
    terms, _, _ = toxicity._collect_sample(sample, link.terms, 1, max_entries=500)
    assert len(link.terms) == 100 and 490 < len(terms.hashes) <= 500


def test_held_out_recall_and_precision_on_sample_corpus(spark, sample_tables):
    docs, labels = (
        jobs.read_table(spark, Path(sample_tables).with_name("sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = jobs.train_moderation(docs, labels.filter("doc_id % 7 > 1"))
    scores = score(docs.filter("doc_id % 7 <= 1"), chain).selectExpr(
        "doc_id", "int(p_toxic > 0.5) AS found"
    )
    confusion_matrix = collect_multiset(
        scores.join(labels, "doc_id").select("toxic", "found")
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_handles_edge_case_inputs(spark, forum, odd_docs, no_docs):
    chain = train_chain(*forum, ["insult"])
    toxic_df = odd_docs.limit(1).withColumn("text", lit(" ".join(words(1, 5))))
    assert collect_multiset(
        remove_toxic(
            odd_docs.filter("doc_id IS DISTINCT FROM 4").union(toxic_df),
            chain,
            "insult",
        )
    ) == {
        row: count for row, count in collect_multiset(odd_docs).items() if row[0] != 4
    }
    scores = score(odd_docs, chain).collect()
    assert len(scores) == odd_docs.count()
    assert {row.doc_id for row in scores if row.p_insult == 0} >= {1, 2, 3, None}

    labels = spark.createDataFrame(
        [(1, 0), (4, None), (5, 0), (5, None), (None, 1), (99, 1)],
        "doc_id long, toxic int",
    )
    for docs, train_labels in (
        (odd_docs, labels),
        (odd_docs, labels.limit(0)),
        (no_docs, labels),
    ):
        assert collect_multiset(
            remove_toxic(docs, train_chain(docs, train_labels, ["toxic"]), "toxic")
        ) == collect_multiset(docs)
