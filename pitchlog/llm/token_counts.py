"""Token counting for unigram tokenizers, without materialising the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a text. The Viterbi pass stores only the best score and its
piece count at each position, so no lattice or backtracking is needed.
"""

import math
import re
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import merge
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pitchlog.llm.batches import WorkerSingleton, map_texts
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_TOKEN_PENALTY = 10.0

WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 48


class PieceCounter:
    """Counts the pieces in the highest-scoring unigram segmentation of normalised text.

    Ties are broken by the longest final piece. An out-of-vocabulary character may be treated as an unknown piece.
    With ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_TOKEN_PENALTY)
        self._byte_fallback = byte_fallback
        # If no piece spans a word boundary, words can be counted independently and cached.
        can_split = SPACE_MARK in scores and not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        )
        self._split = re.compile(
            f"{SPACE_MARK}*+[^{SPACE_MARK}]*" if can_split else "(?s).+"
        ).findall
        self._remembered = lru_cache(WORD_CACHE_SIZE)(self._viterbi)

    def count(self, text: str) -> int:
        words = self._split(text)
        if max(map(len, words), default=0) <= _MAX_CACHED_WORD_LENGTH:
            return sum(map(self._remembered, words))
        return sum(
            (
                self._viterbi
                if len(word) > _MAX_CACHED_WORD_LENGTH
                else self._remembered
            )(word)
            for word in words
        )

    def _viterbi(self, word: str) -> int:
        # Matches are ordered by end position, then longest first.
        matches = self._automaton.iter(word)
        unknown_piece = self._unknown
        if not self._characters.issuperset(word):
            unknown_matches = (
                (pos, unknown_piece)
                for pos, char in enumerate(word)
                if char not in self._characters
            )
            matches = merge(matches, unknown_matches, key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(word)
        piece_counts = [0] * (len(word) + 1)
        unknown_end = -1
        for last_pos, piece in matches:
            end = last_pos + 1
            start = end - piece[0]
            if (score := best_scores[start] + piece[1]) > best_scores[end]:
                best_scores[end], piece_counts[end] = score, piece_counts[start] + 1
                if piece is unknown_piece:
                    num_added = (
                        len(word[last_pos].encode())
                        if self._byte_fallback
                        else int(unknown_end != start)
                    )
                    piece_counts[end], unknown_end = (
                        piece_counts[start] + num_added,
                        end,
                    )
        return piece_counts[-1]


def _load_tokenizer(model: bytes) -> tuple[SentencePieceProcessor, PieceCounter]:
    sp = SentencePieceProcessor(model_proto=model)
    ids = range(sp.get_piece_size())
    special_checks = (sp.is_unknown, sp.is_control, sp.is_unused, sp.is_byte)
    scores = {
        sp.id_to_piece(i): sp.get_score(i)
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    return sp, PieceCounter(scores, byte_fallback=any(map(sp.is_byte, ids)))


def _count_batch_tokens(tokenizer: WorkerSingleton, texts: pa.StringArray) -> dict:
    sp, counter = tokenizer.get()
    return {
        "n_tokens": [counter.count(sp.normalize(text)) for text in texts.to_pylist()]
    }


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row of ``documents``, without a shuffle.

    ``model_path`` is a local SentencePiece model file. Its normaliser is applied, and its pieces and scores are
    treated as a unigram vocabulary regardless of the training algorithm. Scores are summed in double precision.

    Null and empty texts have zero tokens. Rows with a null or duplicate id are counted independently. Empty input
    returns no rows, and other columns are ignored.
    """
    tokenizer = WorkerSingleton(
        documents.sparkSession, _load_tokenizer, Path(model_path).read_bytes()
    )
    return map_texts(
        documents,
        partial(_count_batch_tokens, tokenizer),
        "n_tokens bigint",
        keep=["doc_id"],
    )
