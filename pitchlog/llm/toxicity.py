"""Toxicity scoring with weak supervision.

1. Candidate cues are mined from a bounded sample of labelled texts, and one scan finds the cues in every document.
2. Labelling functions (LFs) vote: one per given or mined lexicon, one per pattern, and some for cue count and density.
3. A label model learns the LFs' accuracies and correlations from the votes on all documents.
4. A logistic regression on the cues is trained on the posterior labels, so it also weights cues that no LF uses.

Duplicate texts add no evidence, so every training step deduplicates them.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.llm.batches import to_list_array, map_texts
from pitchlog.llm.examples import get_labelled_texts, sample_by_hash, sample_labels
from pitchlog.llm.joins import document_key
from pitchlog.llm.label_model import LabelModel, fit_label_model
from pitchlog.llm.toxic_cues import (
    LEXICONS,
    PATTERNS,
    find_candidate_terms,
    mine_lexicon,
    extract_terms,
    hash_words,
)
from pitchlog.sources.scratch import materialize, materialize_with_metrics
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
MAX_TRAINING_ROWS = 200_000

NUM_MINED_LEXICONS = 3
# Additional LFs fire on at least N lexicon words (repeat), or more than one lexicon word per N words (density).
REPEAT_THRESHOLDS = (2, 3)
DENSITY_THRESHOLDS = (400, 100)
# Bounds the number of vote patterns collected to the driver, which is at most 2**MAX_LABELING_FUNCTIONS.
MAX_LABELING_FUNCTIONS = 20

_L2_PENALTY = 0.02
_L1_PENALTY = 0.3
_GRADIENT_DESCENT_STEPS = 600
_HASH_FILTER_SIZE = 1 << 20
_CUE_SCHEMA = "n_words bigint, mentions array<struct<cue int, word int>>"


class Features(NamedTuple):
    """A sparse document-cue matrix stored as parallel index arrays, plus each document's word count."""

    owners: np.ndarray
    cues: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Features":
        cues = table["cues"].combine_chunks()
        return cls(
            pc.list_parent_indices(cues).to_numpy(),
            cues.flatten().to_numpy(),
            table["n_words"].to_numpy(),
        )


def _find_cues(
    terms: np.ndarray, patterns: Sequence[str], texts: pa.StringArray
) -> dict:
    """Find cue mentions, with word positions for terms. Cue ids index the sorted ``terms``, then ``patterns``."""
    lower_texts = pc.utf8_lower(texts)
    words, term_groups = extract_terms(lower_texts)
    hash_filter = np.zeros(_HASH_FILTER_SIZE, bool)
    hash_filter[terms % _HASH_FILTER_SIZE] = True
    mentions = []
    for word_indices, hashes in term_groups:
        candidates = np.flatnonzero(
            hash_filter[(hashes & (_HASH_FILTER_SIZE - 1)).view(np.int64)]
        )
        cues = np.searchsorted(terms, hashes[candidates]).clip(max=len(terms) - 1)
        hits = word_indices[candidates]
        mentions.append(
            np.stack([words.owners[hits], cues, words.places[hits]])[
                :, terms[cues] == hashes[candidates]
            ]
        )
    for cue, pattern in enumerate(patterns, len(terms)):
        hits = np.flatnonzero(
            pc.match_substring_regex(lower_texts, pattern).to_numpy(
                zero_copy_only=False
            )
        )
        mentions.append(np.stack(np.broadcast_arrays(hits, cue, -1)))
    mentions = np.hstack(mentions).astype(np.int32)
    text_ids, cues, positions = mentions[:, np.argsort(mentions[0], kind="stable")]
    pairs = pa.StructArray.from_arrays([cues, positions], names=["cue", "word"])
    return {
        "n_words": words.counts,
        "mentions": to_list_array(pairs, text_ids, len(texts)),
    }


def _array_literal(values: np.ndarray, element_type: str) -> Column:
    return F.split(F.lit(",".join(map(repr, values.tolist()))), ",").try_cast(
        f"array<{element_type}>"
    )


def _mine_lexicons(examples: pa.Table, num_cues: int) -> Iterable[np.ndarray]:
    """Yield disjoint lexicons as cue masks, each mined to cover the toxic examples on its own."""
    text_ids, cues, lengths = Features.of(examples)
    unused = np.ones(num_cues, bool)
    for _ in range(NUM_MINED_LEXICONS):
        yield (
            lexicon := mine_lexicon(
                text_ids, cues, examples["label"].to_numpy() == 1, lengths, unused
            )
        )
        unused = unused & ~lexicon


def _vote_bitmask(cue_masks: np.ndarray) -> Column:
    """Build a bitmask of LF votes: one bit per row of ``cue_masks``, followed by the repeat and density LFs."""
    get_lf_bits = partial(
        F.get, _array_literal((1 << np.arange(len(cue_masks))) @ cue_masks, "int")
    )
    votes = F.aggregate(
        "cues", F.lit(0), lambda acc, cue: acc.bitwiseOR(get_lf_bits(cue))
    )
    lf_mentions = F.filter("mentions", lambda mention: get_lf_bits(mention["cue"]) != 0)
    num_hits = F.size(F.array_distinct(lf_mentions["word"]))
    extra_votes = [num_hits >= n for n in REPEAT_THRESHOLDS] + [
        num_hits * n > F.col("n_words") for n in DENSITY_THRESHOLDS
    ]
    return sum(
        (
            vote.cast("int") * (1 << bit)
            for bit, vote in enumerate(extra_votes, len(cue_masks))
        ),
        votes,
    )


def _vote_matrix(votes: pa.ChunkedArray, num_lfs: int) -> np.ndarray:
    return votes.to_numpy()[:, None] >> np.arange(num_lfs) & 1


def _train_label_model(votes_df: DataFrame, num_lfs: int) -> LabelModel:
    texts = votes_df.groupBy("text_hash", "votes").agg(
        F.min("label").alias("least"), F.max("label").alias("greatest")
    )
    conditions = {
        "unlabelled": F.isnull("least"),
        "clean": F.col("least") == 0,
        "toxic": F.col("greatest") == 1,
    }
    pattern_counts = texts.groupBy("votes").agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    pattern_counts = pattern_counts.toArrow().sort_by("votes")
    unlabelled, *labelled = (pattern_counts[name].to_numpy() for name in conditions)
    return fit_label_model(
        _vote_matrix(pattern_counts["votes"], num_lfs), unlabelled, np.array(labelled)
    )


def _fit_logistic_regression(
    features: Features, targets: np.ndarray, num_cues: int
) -> tuple[np.ndarray, float]:
    """Fit an elastic net logistic regression on soft labels. Return the non-negative weights and the bias."""
    rows, row_indices = np.unique(features.owners, return_inverse=True)
    # Documents with no cues are aggregated into a single weighted row at the end.
    row_counts = np.append(np.ones(len(rows)), len(targets) - len(rows) + 1)
    positives = np.append(targets[rows], targets.sum() - targets[rows].sum())
    weights = np.zeros(num_cues + 1)
    step_sizes = np.full(num_cues + 1, 0.01)
    signs = np.zeros(num_cues + 1)
    for _ in range(_GRADIENT_DESCENT_STEPS):
        margins = (
            np.bincount(row_indices, weights[features.cues], len(row_counts))
            + weights[-1]
        )
        errors = row_counts * np.exp(-np.logaddexp(0, -margins)) - positives
        gradient = (
            np.bincount(features.cues, errors[row_indices], num_cues)
            + _L2_PENALTY * weights[:-1]
            + _L1_PENALTY
        )
        gradient = np.append(
            np.where((weights[:-1] > 0) | (gradient < 0), gradient, 0), errors.sum()
        )
        # Rprop: increase a weight's step size while its gradient keeps the same sign, and decrease it on a sign change.
        sign_agreement = np.sign(gradient) * signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            0.5,
        )
        signs = np.where(sign_agreement < 0, 0, np.sign(gradient))
        weights -= signs * step_sizes
        weights[:-1] = weights[:-1].clip(min=0)
    return weights[:-1], float(weights[-1])


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = MAX_EXAMPLES,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``score`` in [0, 1] for each row, based only on its full text.

    ``lexicons`` maps names to space-separated words, and ``patterns`` maps names to RE2 expressions. Up to
    ``max_examples`` labels, chosen by ``sample_labels``, are used to mine more lexicons and anchor the label model;
    ``labels`` may be empty. The classifier is fitted on at most ``max_training_rows`` distinct texts. A text whose
    duplicates have conflicting labels counts as one example of each class.

    Null and empty texts get the minimum score, the same as a text with no cues. Rows with a null or duplicate id are
    scored independently, and identical texts get equal scores. Empty input returns no rows; other columns are ignored.
    """
    num_lfs = (
        len(lexicons)
        + len(patterns)
        + NUM_MINED_LEXICONS
        + len(REPEAT_THRESHOLDS)
        + len(DENSITY_THRESHOLDS)
    )
    if num_lfs > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"{num_lfs} voters are more than {MAX_LABELING_FUNCTIONS}; join some lexicons or patterns"
        )
    sampled_labels = materialize(sample_labels(labels, label, max_examples))
    labelled_texts = (
        get_labelled_texts(documents, sampled_labels).select("text", "label").distinct()
    )
    labelled_texts, (base_rate,) = materialize_with_metrics(
        labelled_texts, F.avg("label")
    )
    lexicon_hashes = [hash_words(words.split()) for words in lexicons.values()]
    candidate_terms = find_candidate_terms(labelled_texts, base_rate or 0)
    terms = np.unique(np.concatenate([candidate_terms, *lexicon_hashes]))
    cue_ids = np.arange(len(terms) + len(patterns))

    find_cues = partial(_find_cues, terms, list(patterns.values()))
    features_df = map_texts(documents, find_cues, _CUE_SCHEMA, keep=document_key())
    features_df, (num_rows,) = materialize_with_metrics(features_df, F.count("*"))
    if not num_rows:
        return features_df.select("doc_id", "text_hash", F.lit(0.0).alias("score"))
    features_df = features_df.withColumn(
        "cues", F.sort_array(F.array_distinct("mentions.cue"))
    )
    labelled_df = features_df.join(F.broadcast(sampled_labels), "doc_id", "left")

    examples = labelled_df.filter(F.isnotnull("label")).dropDuplicates(
        ["text_hash", "label"]
    )
    examples = examples.orderBy("text_hash", "label").limit(max_examples)
    cue_masks = [
        *_mine_lexicons(
            examples.select("cues", "n_words", "label").toArrow(), len(cue_ids)
        ),
        *(
            np.isin(cue_ids, np.searchsorted(terms, hashes))
            for hashes in lexicon_hashes
        ),
        *(cue_ids == pattern_id for pattern_id in cue_ids[len(terms) :]),
    ]
    votes_df = labelled_df.withColumn("votes", _vote_bitmask(np.array(cue_masks)))
    label_model = _train_label_model(votes_df, num_lfs)

    num_texts = features_df.select("text_hash").distinct().count()
    training_data = sample_by_hash(
        votes_df.dropDuplicates(["text_hash"]),
        num_texts,
        max_training_rows,
        "text_hash",
    )
    training_data = training_data.select("cues", "n_words", "votes").toArrow()
    posterior = label_model.posterior(_vote_matrix(training_data["votes"], num_lfs))
    weights, bias = _fit_logistic_regression(
        Features.of(training_data), posterior, len(cue_ids)
    )
    margin = F.aggregate(
        "cues",
        F.lit(bias),
        lambda acc, cue: acc + F.get(_array_literal(weights, "double"), cue),
    )
    return features_df.select(
        "doc_id", "text_hash", (1 / (1 + F.exp(-margin))).alias("score")
    )
