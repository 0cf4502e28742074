"""Test the label model on simulated labeling functions and the classifier on held-out labels. The insults are synthetic."""

import random

import numpy as np
import pytest

from pitchlog.llm.label_model import fit_label_model
from pitchlog.llm.queries import document_toxicity
from pitchlog.llm.toxic_cues import find_candidate_terms, hash_words
from pitchlog.llm.toxicity import score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    to_multiset,
    documents,
    compute_holdout_confusion_matrix,
    generate_random_words,
    with_clashing_columns,
)


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, toxic int")
    )


def rejected(scores_df) -> set[int]:
    return {row.doc_id for row in scores_df.filter("score >= 0.5").collect()}


def generate_corpus(insults: list[str], size: int = 600) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every sixth text contains three of the given insults."""
    rng = random.Random(10)
    texts = (
        generate_random_words(rng, 40)
        + (rng.sample(insults, 3) if doc_id % 6 == 0 else [])
        for doc_id in range(size)
    )
    return list(enumerate(" ".join(rng.sample(words, len(words))) for words in texts))


def test_label_model_learns_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(11)
    true_labels = rng.random(200_000) < 0.15
    vote_rates = [(0.7, 0.01), (0.5, 0.02), (0.6, 0.005), (0.4, 0.01), (0.5, 0.15)]
    votes = [
        rng.random(len(true_labels)) < np.where(true_labels, *rates)
        for rates in vote_rates
    ]
    votes = np.column_stack(
        [*votes, votes[-1] ^ (rng.random(len(true_labels)) < 0.01)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.zeros((2, len(counts))))
    assert model.prior == pytest.approx(0.15, abs=0.01)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.02
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 < 0.9 < independent_posterior


def test_held_out_accuracy(spark, large_dir):
    confusion_matrix = compute_holdout_confusion_matrix(
        document_toxicity(spark, large_dir), large_dir, "toxic"
    )
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]


def test_predefined_lexicons_work_without_labels_and_scan_full_text(spark):
    rows = generate_corpus(["IDIOT!", "“moron”", "scum", "loser", "pathetic", "trash"])
    rows.append((999, f"{LONG_TEXT} idiot scum loser"))
    assert rejected(score_toxicity(documents(spark, rows), labels(spark, []))) == {
        *range(0, 600, 6),
        999,
    }


def test_mined_stems_match_unseen_forms_and_duplicates_cause_no_false_positives(spark):
    rows = generate_corpus(
        [f"Zörk{suffix}" for suffix in ("a", "ung", "ish", "et", "o")]
    )
    benign_text = " ".join(word for word in rows[0][1].split() if "örk" not in word)
    rows += [
        *((doc_id, rows[0][1]) for doc_id in range(600, 900, 6)),
        (1000, "ZÖRKY zörkling"),
        (1001, benign_text),
    ]
    labels_df = labels(
        spark,
        ((doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows if 200 <= doc_id < 1000),
    )
    assert rejected(score_toxicity(documents(spark, rows), labels_df)) == {
        *range(0, 900, 6),
        1000,
    }


def test_every_term_with_enough_evidence_is_a_candidate(spark):
    shared_words = generate_random_words(random.Random(12), 20_000, vocabulary=10**9)
    rows = [(f"{' '.join(shared_words)} {i}", 1) for i in range(8)]
    rows += [(f"zörk {i}", 1) for i in range(5)] + [(f"fine {i}", 0) for i in range(87)]
    candidates = find_candidate_terms(
        spark.createDataFrame(rows, "text string, label int"), 0.13
    )
    assert np.isin(hash_words([*shared_words, "zörk"]), candidates).all()
    assert not np.isin(hash_words(["fine"]), candidates).any()


def test_duplicates_of_long_toxic_text_do_not_affect_detection_or_scores(spark):
    # Synthetic test data: invented insults from no real language, and a long text that contains three of them.
    insults = ["zörk", "блюмп", "grümpf", "ñakko", "švrk"]
    toxic_text = " ".join(
        [
            *generate_random_words(random.Random(13), 6000, vocabulary=10**9),
            *insults[:3],
        ]
    )

    def compute_scores(num_copies: int) -> dict[int, float]:
        rows = [
            *generate_corpus(insults),
            *((600 + 6 * i, toxic_text) for i in range(num_copies)),
        ]
        labels_df = labels(
            spark,
            ((doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows if doc_id >= 200),
        )
        return dict(
            score_toxicity(documents(spark, rows), labels_df)
            .select("doc_id", "score")
            .collect()
        )

    scores_with_duplicates = compute_scores(100)
    assert {
        doc_id for doc_id, score in scores_with_duplicates.items() if score >= 0.5
    } == set(range(0, 1200, 6))
    baseline_scores = compute_scores(1)
    assert {
        doc_id: scores_with_duplicates[doc_id] for doc_id in baseline_scores
    } == pytest.approx(baseline_scores)


@pytest.mark.parametrize("known", [[], [(5, 0), (5, 0), (None, 1), (6, None), (99, 1)]])
def test_edge_case_documents_without_toxic_cues_are_not_flagged(
    spark, odd_documents, odd_rows, known
):
    scores = to_multiset(score_toxicity(odd_documents, labels(spark, known)), "score")
    ((score,),) = scores
    assert (scores.total(), 0 <= score < 0.5) == (len(odd_rows), True)


def test_empty_table(spark, no_documents):
    assert score_toxicity(no_documents, labels(spark, [(1, 1), (2, 0)])).collect() == []
