import random

import numpy as np
import pytest

from haulbook.llm.logistic import fit_calibrated, sigmoid
from haulbook.llm.quality import CoTrainingConfig, train_quality_model
from haulbook.llm.tables import read_corpus_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, table, with_conflicting_columns


def create_documents_df(spark, rows):
    return with_conflicting_columns(table(spark, SCHEMAS["documents"], rows))


def test_scores_are_calibrated_on_noisy_labels():
    # Pool several trials, because 900 labels only determine the scale to within about a tenth.
    rng, outcomes = np.random.RandomState(1), []
    for _ in range(10):
        features = rng.standard_normal((6000, 60)).astype(np.float32)
        labels = (rng.random_sample(6000) < sigmoid(2 * features[:, 0] + 1)).astype(int)
        model = fit_calibrated(
            features[:900], labels[:900], np.ones(900, bool), ridge=0.01
        )
        outcomes.append((sigmoid(model.log_odds(features[900:])), labels[900:]))
    scores, labels = np.concatenate(outcomes, axis=1)
    for bin_start in (0, 0.25, 0.5, 0.75):
        in_bin = (bin_start <= scores) & (scores < bin_start + 0.25)
        assert labels[in_bin].mean() == pytest.approx(scores[in_bin].mean(), abs=0.04)


def test_held_out_accuracy(spark, medium_dir):
    documents, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(
        documents,
        labels.filter("doc_id % 2 = 0"),
        CoTrainingConfig(max_labels=150, exchanges=2),
    )
    outcomes = collect_sorted_rows(
        model.score(documents).join(labels.filter("doc_id % 2 = 1"), "doc_id"),
        "quality",
        "kept",
    )
    assert np.mean([is_kept for is_good, is_kept in outcomes if is_good]) > 0.98
    assert np.mean([is_kept for is_good, is_kept in outcomes if not is_good]) < 0.1
    assert (
        model.labels_from["people"] == 150
        and model.labels_from["content"]
        and model.labels_from["page"]
    )


def test_co_training_generalizes_to_unlabelled_vocabulary_and_site(spark):
    # Vocabulary 0 on site 0 is labelled. Vocabulary 1 also appears on site 0, and is the only link to site 1.
    rng, rows = random.Random(2), []
    for vocabulary, site in [(0, 0)] * 120 + [(1, 0)] * 60 + [(1, 1)] * 60:
        for kind in ("good", "spam"):
            text = " ".join(
                f"{kind}{vocabulary}{rng.choice('abcdefgh')}" for _ in range(30)
            )
            rows.append((len(rows), text, None, f"{kind} site {site}"))
    documents = create_documents_df(spark, rows)
    labels = table(spark, SCHEMAS["labels"], [(n, 1 - n % 2) for n in range(240)])

    def compute_score_gaps(exchanges):
        scored = train_quality_model(
            documents, labels, CoTrainingConfig(exchanges=exchanges)
        ).score(documents)
        means = (
            scored.filter("source LIKE '% 1'")
            .groupBy("source")
            .avg("content_score", "page_score")
        )
        (_, *good_means), (_, *spam_means) = collect_sorted_rows(means)
        return np.subtract(good_means, spam_means)

    assert (compute_score_gaps(0) < 0.5).all() and (compute_score_gaps(2) > 0.8).all()


def test_handles_edge_case_documents_and_labels(spark, without_broadcasts):
    good_text = "A calm and plain sentence, with an end."
    spam_text = "WIN!! WIN!! WIN!! $$$ $$$"
    rows = [(n, (good_text, spam_text)[n % 2], None, None) for n in range(40)]
    rows += [
        rows[0],
        (None, good_text),
        (50, f"{spam_text} " * 60_000),
        *enumerate(EDGE_CASE_TEXTS, start=60),
    ]
    labels = [(n, 1 - n % 2) for n in range(30)] + [
        (0, 0),
        (1, 0),
        (31, None),
        (None, 1),
        (999, 0),
        (60, 1),
    ]
    documents = create_documents_df(spark, rows)
    model = train_quality_model(
        documents,
        table(spark, SCHEMAS["labels"], labels),
        CoTrainingConfig(exchanges=1),
    )
    assert model.labels_from["people"] == 30

    scored = model.score(documents).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in scored
    )
    assert all(
        row.kept == (row.text == good_text)
        for row in scored
        if row.text not in EDGE_CASE_TEXTS[3:]
    )
    assert {row.quality_score for row in scored if row.text in EDGE_CASE_TEXTS[:3]} == {
        0
    }
    assert model.keep(documents).filter("kept = 'extra'").count() == sum(
        row.kept for row in scored
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_keeps_all_documents_without_labels(spark, rows):
    documents = create_documents_df(spark, rows)
    model = train_quality_model(
        documents, table(spark, SCHEMAS["labels"], []), CoTrainingConfig(exchanges=1)
    )
    assert collect_sorted_rows(model.score(documents), "quality_score", "kept") == [
        (0.5, True)
    ] * len(rows)
