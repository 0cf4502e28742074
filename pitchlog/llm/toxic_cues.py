"""Cues for toxicity labelling functions: built-in lexicons and patterns, and words and stems mined from labelled texts.

A *term* is the 64-bit hash of a lowercased word, or of its first three to eight bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.llm.batches import to_list_array, map_texts
from pitchlog.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts, mix64
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Common abusive English words, by category. The label model estimates each lexicon's accuracy.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons imbecile cretin stupid dumb dumbass dimwit halfwit brainless",
    "contempt": "loser losers pathetic worthless clown clowns jerk creep freak lowlife",
    "disgust": "scum scumbag trash garbage filth vermin disgusting repulsive vile subhuman",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bastard bitch cunt dickhead wanker",
}
# RE2 patterns for personal attacks, matched against lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |just )?(?:an? )?(?:stupid|dumb|worthless|pathetic|useless|ugly)\b",
    "threat": r"\b(?:i(?:'ll| will| am going to) (?:kill|hurt|beat) you|kill yourself|hope you die)\b",
    "dismissal": r"\b(?:shut up|go to hell|get lost|screw you|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
}

STEM_BYTES = range(3, 9)
# Minimum log-likelihood ratio and precision (fraction of matching examples that are toxic) for a mined cue.
MIN_LOG_LIKELIHOOD_RATIO = 9.0
MIN_PRECISION = 0.5


def _words(lower_texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize the texts, treating Latin-1 symbols and Unicode general punctuation like ASCII punctuation."""
    return TokenizedTexts(
        pc.replace_substring_regex(
            lower_texts, r"[\x{80}-\x{bf}\x{2000}-\x{206f}]", " "
        ),
        LOWER_ALPHANUMERIC,
    )


def hash_words(words: Iterable[str]) -> np.ndarray:
    return _words(pc.utf8_lower(pa.array([" ".join(words)]))).hashes


def extract_terms(
    lower_texts: pa.StringArray,
) -> tuple[TokenizedTexts, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the tokenized texts and (word indices, terms) groups: whole words, then one group per stem length."""
    words = _words(lower_texts)

    def iter_term_groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_indices = np.arange(len(words.starts))
        lengths = words.ends - words.starts
        yield word_indices, words.hashes
        for stem_length in STEM_BYTES:
            word_indices = word_indices[lengths[word_indices] >= stem_length]
            yield word_indices, mix64(
                words.packed(words.starts[word_indices], stem_length)
            )

    return words, iter_term_groups()


def _extract_distinct_terms(texts: pa.StringArray) -> dict:
    words, term_groups = extract_terms(pc.utf8_lower(texts))
    word_indices, terms = map(np.concatenate, zip(*term_groups, strict=True))
    order = np.argsort(words.owners[word_indices], kind="stable")
    text_ids = words.owners[word_indices][order]
    terms = terms[order]
    for start, end in pairwise(np.searchsorted(text_ids, np.arange(len(texts) + 1))):
        terms[start:end].sort()
    is_distinct = np.ones(len(terms), bool)
    is_distinct[1:] = (terms[1:] != terms[:-1]) | (text_ids[1:] != text_ids[:-1])
    return {
        "terms": to_list_array(
            terms[is_distinct].view(np.int64), text_ids[is_distinct], len(texts)
        )
    }


def _log_likelihood_ratio[Counts](
    toxic: Counts, clean: Counts, base_rate: float, log: Callable[[Counts], Counts]
) -> Counts:
    """Compute the log-likelihood ratio of the observed toxic rate against the base rate, for arrays or columns."""
    total = toxic + clean + 1e-9
    return toxic * log((toxic + 1e-9) / total / base_rate) + clean * log(
        (clean + 1e-9) / total / (1 - base_rate)
    )


def find_candidate_terms(examples: DataFrame, base_rate: float) -> np.ndarray:
    """Return all terms strongly associated with ``label`` 1 in the examples, in no particular order."""
    if not 0 < base_rate < 1:
        return np.array([], np.uint64)
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = (
        map_texts(
            examples, _extract_distinct_terms, "terms array<bigint>", keep=["label"]
        )
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .withColumn("evidence", _log_likelihood_ratio(toxic, clean, base_rate, F.log))
        .filter(
            (toxic > max(MIN_PRECISION, base_rate) * (toxic + clean))
            & (F.col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO / 2)
        )
    )
    return candidates.select("term").toArrow()["term"].to_numpy().view(np.uint64)


def mine_lexicon(
    text_ids: np.ndarray,
    cues: np.ndarray,
    is_toxic: np.ndarray,
    lengths: np.ndarray,
    allowed: np.ndarray,
) -> np.ndarray:
    """Return a mask of ``allowed`` cues greedily selected to cover the toxic examples, given (text id, cue) pairs.

    Each cue must be significant on the examples not covered by earlier cues. This excludes harmless words from a
    toxic text with many near-duplicates: its true cues also occur in other texts, so they cover the duplicates first.
    """
    selected = np.zeros(len(allowed), bool)
    uncovered = np.ones(len(is_toxic), bool)
    while (
        (is_toxic & uncovered).any() and (~is_toxic & uncovered).any() and allowed.any()
    ):
        # Weight by length, since a random term occurs in a text with probability proportional to its length.
        base_rate = np.average(is_toxic[uncovered], weights=lengths[uncovered] + 1)
        toxic, clean = (
            np.bincount(cues[mask[text_ids]], minlength=len(allowed))
            for mask in (is_toxic, ~is_toxic)
        )
        eligible = allowed & (toxic > max(MIN_PRECISION, base_rate) * (toxic + clean))
        llr = np.where(
            eligible, _log_likelihood_ratio(toxic, clean, base_rate, np.log), 0
        )
        if llr.max() < MIN_LOG_LIKELIHOOD_RATIO:
            break
        selected[llr.argmax()] = True
        uncovered[text_ids[cues == llr.argmax()]] = False
        text_ids, cues = text_ids[uncovered[text_ids]], cues[uncovered[text_ids]]
    return selected
