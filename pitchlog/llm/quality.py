"""Document quality scoring with k-nearest neighbours (k-NN) in a latent semantic space.

Each document is a bag of hashed terms from three feature groups: words, word shapes and word recurrence distances.
Terms are weighted by inverse document frequency (IDF) over the whole corpus, and a truncated SVD of the labelled
examples defines the latent space (Deerwester et al., 1990).
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.llm.batches import (
    to_list_array,
    list_array_to_matrix,
    map_texts,
    matrix_to_list_array,
)
from pitchlog.llm.examples import get_labelled_texts, sample_labels
from pitchlog.llm.words import NOT_WHITE_SPACE, TokenizedTexts, mix64
from pitchlog.sources.scratch import materialize
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_EXAMPLES = 8192
NEIGHBOURS = 9
DIMENSIONS = 48

WORD_TERMS = 256
SHAPE_TERMS = 224
RECURRENCE_TERMS = 32
TERMS = WORD_TERMS + SHAPE_TERMS + RECURRENCE_TERMS

_MATMUL_BLOCK_ROWS = 128
# Tolerance for cosine similarity ties, and a distance offset that caps the weight of very close neighbours.
_TIE_TOLERANCE = 1e-9
_MIN_DISTANCE = 1e-2


def _build_byte_shape_table() -> np.ndarray:
    """Map lowercase and non-ASCII bytes to "a", uppercase to "A", digits to "0", and other bytes to themselves."""
    shapes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        shapes[ord(first) : ord(last) + 1] = ord(first)
    shapes[128:] = ord("a")
    return shapes


def _compute_recurrence_features(words: TokenizedTexts) -> np.ndarray:
    """Return the bit length of the distance from each bigram to its previous occurrence in the text, or 0 if none."""
    position_bits = len(words.owners).bit_length()
    bigram_keys = mix64(words.grams(2) + words.owners.view(np.uint64)) << position_bits
    sorted_keys = np.sort(bigram_keys | np.arange(len(bigram_keys), dtype=np.uint64))
    positions = (sorted_keys & ((1 << position_bits) - 1)).view(np.int64)
    distances = np.zeros(len(bigram_keys), np.int64)
    distances[positions[1:]] = np.diff(positions) * (
        np.diff(sorted_keys >> position_bits) == 0
    )
    return np.frexp(distances)[1]


def count_terms(texts: pa.StringArray) -> np.ndarray:
    """Return a term count matrix with one row per text and ``TERMS`` columns."""
    words = TokenizedTexts(texts, NOT_WHITE_SPACE)
    shapes = _build_byte_shape_table()
    data = np.frombuffer(words.data, np.uint8)
    shape_hashes = mix64(shapes[data[words.starts]] << 8 | shapes[data[words.ends - 1]])
    feature_groups = (
        (words.hashes, WORD_TERMS),
        (shape_hashes, SHAPE_TERMS),
        (_compute_recurrence_features(words), RECURRENCE_TERMS),
    )
    return np.hstack(
        [
            np.bincount(
                words.owners * size + (terms % size).astype(int),
                minlength=len(texts) * size,
            ).reshape(-1, size)
            for terms, size in feature_groups
        ]
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


class QualityModel(NamedTuple):
    """Projection from term frequencies to the latent space, with the vectors and labels of the distinct examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _extract_distinct_terms(texts: pa.StringArray) -> dict:
    text_indices, terms = np.nonzero(count_terms(texts))
    return {"terms": to_list_array(terms.astype(np.int16), text_indices, len(texts))}


def _compute_count_vectors(texts: pa.StringArray) -> dict:
    return {"counts": matrix_to_list_array(count_terms(texts).astype(np.int32))}


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all documents."""
    doc_terms = map_texts(
        documents, _extract_distinct_terms, "terms array<smallint>", keep=[]
    )
    doc_freq = np.zeros(TERMS + 1)
    # Append a sentinel term to every document to get the total document count.
    for term, count in (
        doc_terms.select(F.explode(F.array_append("terms", TERMS)))
        .groupBy("col")
        .count()
        .collect()
    ):
        doc_freq[term] = count
    return 1 + math.log1p(doc_freq[TERMS]) - np.log1p(doc_freq[:TERMS])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` of the ``labels``, selected by ``sample_labels``.

    The limit bounds both the data collected to the driver and the later broadcast. Examples with identical term counts
    are merged and their labels averaged. Labels without a matching document are ignored.
    """
    examples = get_labelled_texts(
        documents, sample_labels(labels, label_col, max_examples)
    )
    features = materialize(
        map_texts(examples, _compute_count_vectors, "counts array<int>", keep=["label"])
    )
    distinct = features.groupBy("counts").agg(F.avg("label").alias("label"))
    table = distinct.orderBy(F.xxhash64("counts")).limit(max_examples).toArrow()
    if not table.num_rows:
        return QualityModel(np.zeros((TERMS, 1)), np.zeros((1, 1)), np.array([0.5]))
    idf = _compute_idf(documents)
    tf = np.sqrt(list_array_to_matrix(table["counts"]))
    tfidf = _normalise_rows(tf * idf)
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[
        :, -min(dimensions, table.num_rows) :
    ]
    projection = idf[:, None] * components
    return QualityModel(
        projection, _normalise_rows(tf @ projection), table["label"].to_numpy()
    )


def _predict_knn(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    cosines = vectors @ model.vectors.T
    rank = max(cosines.shape[1] - neighbours, 0)
    cutoffs = np.maximum(
        np.partition(cosines, rank, axis=1)[:, rank, None] - _TIE_TOLERANCE,
        _TIE_TOLERANCE,
    )
    rows, nearest = np.nonzero(cosines >= cutoffs)
    weights = (1 + _MIN_DISTANCE - cosines[rows, nearest]) ** -2
    weight_sums, label_sums = (
        np.bincount(rows, values, len(vectors))
        for values in (weights, weights * model.labels[nearest])
    )
    return np.divide(
        label_sums,
        weight_sums,
        out=np.full(len(vectors), model.labels.mean()),
        where=weight_sums > 0,
    )


def _score(shared: Broadcast, neighbours: int, texts: pa.StringArray) -> dict:
    model = QualityModel(*shared.value)
    vectors = _normalise_rows(np.sqrt(count_terms(texts)) @ model.projection)
    blocks = np.split(
        vectors, range(_MATMUL_BLOCK_ROWS, len(vectors), _MATMUL_BLOCK_ROWS)
    )
    return {
        "score": np.concatenate(
            [_predict_knn(block, model, neighbours) for block in blocks]
        ).round(9)
    }


def score_quality(
    documents: DataFrame, model: QualityModel, *, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on its text and without a shuffle.

    Each text is compared with all examples, in blocks. The score is the weighted mean label of the ``neighbours`` most
    similar examples, including ties at the cutoff. Weights follow the inverse square of the cosine distance, and
    examples with non-positive cosine similarity are excluded.

    Null and empty texts get the mean label of the examples, or 0.5 if there were none. Rows with a null or duplicate
    id are scored independently. Empty input returns no rows, and other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return map_texts(
        documents,
        partial(_score, broadcast_model, neighbours),
        "score double",
        keep=["doc_id"],
    )
