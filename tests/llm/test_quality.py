"""Test the quality classifier's held-out accuracy and compare its scores with brute-force cosine k-NN."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pitchlog.llm.examples import sample_labels
from pitchlog.llm.quality import fit_quality_model, score_quality, count_terms
from pitchlog.llm.queries import document_quality
from pitchlog.llm.tables import read_training_labels
from tests.llm.support import (
    to_multiset,
    documents,
    compute_holdout_confusion_matrix,
    generate_random_words,
    with_clashing_columns,
)
from tests.support.compare import collect_sorted_column, read_table_rows


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, quality int")
    )


def test_held_out_accuracy(spark, large_dir):
    confusion_matrix = compute_holdout_confusion_matrix(
        document_quality(spark, large_dir), large_dir, "quality"
    )
    assert confusion_matrix[0, 1] < 0.05 * confusion_matrix[0, 0]
    assert confusion_matrix[1, 0] < 0.01 * confusion_matrix[1, 1]


def test_training_labels_exclude_held_out_set(spark, data_dir):
    ids = [row["doc_id"] for row in read_table_rows(data_dir, "labels")]
    expected = sorted(doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 5)
    assert (
        collect_sorted_column(read_training_labels(spark, data_dir), "doc_id")
        == expected
    )


def test_sampling_drops_invalid_labels_and_respects_limit(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0)]
    assert sorted(sample_labels(labels(spark, rows), "quality", 9).collect()) == [
        (1, 1),
        (5, 0),
    ]
    assert sample_labels(labels(spark, rows), "quality", 1).count() == 1


def test_scores_are_weighted_average_of_nearest_neighbour_labels(spark):
    rng = random.Random(8)
    texts = [
        rng.choice([" ", "! ", " | "]).join(
            generate_random_words(rng, rng.randint(5, 50))
        )
        for _ in range(700)
    ]
    docs_df = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs_df,
        labels(spark, ((n, rng.randrange(2)) for n in range(99))),
        max_examples=60,
    )
    assert len(model.labels) == 60
    scores = dict(score_quality(docs_df, model, neighbours=4).collect())
    for doc_id, vector in enumerate(
        np.sqrt(count_terms(pa.array(texts))) @ model.projection
    ):
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(similarities)[-4:]
        expected = np.average(
            model.labels[nearest], weights=(1.01 - similarities[nearest]) ** -2
        )
        assert scores[doc_id] == pytest.approx(expected, abs=1e-6)


def test_edge_case_documents(spark, odd_documents):
    model = fit_quality_model(
        odd_documents, labels(spark, [(4, 0), (5, 1), (7, 1), (99, 1), (1, 1)])
    )
    scores = to_multiset(
        score_quality(odd_documents, model, neighbours=1), "doc_id", "score"
    )
    mean_label = round(2 / 3, 9)
    assert scores.total() == odd_documents.count()
    assert {
        (1, mean_label),
        (2, mean_label),
        (3, mean_label),
        (None, mean_label),
        (4, 0.0),
        (5, 1.0),
        (7, 1.0),
        (None, 1.0),
    } < set(scores)


def test_empty_tables(spark, odd_documents, no_documents):
    model = fit_quality_model(odd_documents, labels(spark, []))
    assert set(to_multiset(score_quality(odd_documents, model), "score")) == {(0.5,)}
    assert (
        score_quality(
            no_documents, fit_quality_model(no_documents, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
