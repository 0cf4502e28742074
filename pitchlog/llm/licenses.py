"""Detect license texts and notices in documents.

The winnowed template fingerprints form an inverted index. Every word n-gram of a document is looked up in the index,
and hits on the same template with nearby diagonals form a candidate. A banded local alignment around those diagonals
then determines the template's coverage and the span of the match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchlog.llm.batches import WorkerSingleton, map_texts
from pitchlog.llm.license_templates import OPENINGS, default_templates
from pitchlog.llm.words import TokenizedTexts, winnow
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

NGRAM_SIZE = 3
WINDOW_NGRAMS = 4
# Maximum distance, in words, that an alignment may deviate from the diagonals of its hits.
BAND_WORDS = 12
MIN_COVERAGE = 0.7
# Templates shorter than this are notices. A single word may identify the license, so all words must match, and
# notices are winnowed with a window of one n-gram.
NOTICE_WORDS = 20
MAX_TEMPLATE_BYTES = 32 << 20

MATCH_GAIN, MISMATCH_COST, GAP_COST = 2, 1, 1

_WORD_CLASS = "[a-z0-9]"
_PREFILTER_SIZE = 1 << 22
_MATCHES_SCHEMA = (
    "matches array<struct<license string, start int, end int, coverage double>>"
)


class Alignment(NamedTuple):
    """A local alignment: its score, the number of matched template words, and its word span in the text."""

    score: int
    matched: int
    first: int
    end: int


def align(
    template: Sequence[int], text: Sequence[int], low: int, high: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment, pairing word i only with text words i + low to i + high."""
    empty_cell = (0, 0, 0)
    best = Alignment(0, 0, 0, 0)
    # Cells are indexed by diagonal and hold (score, matched word count, start position in the text).
    prev_cells = [empty_cell] * (high - low + 2)
    for row, word in enumerate(template):
        cells = [empty_cell] * len(prev_cells)
        for column in range(max(row + low, 0), min(row + high + 1, len(text))):
            diagonal = column - row - low
            score, matched, start = prev_cells[diagonal]
            gap = max(prev_cells[diagonal + 1], cells[diagonal - 1])
            if text[column] == word:
                cell = (score + MATCH_GAIN, matched + 1, start if score else column)
                best = Alignment(*cell, column + 1) if cell[0] > best.score else best
            else:
                cell = (score - MISMATCH_COST, matched, start)
            cell = max(cell, (gap[0] - GAP_COST, gap[1], gap[2]))
            if cell[0] > 0:
                cells[diagonal] = cell
        prev_cells = cells
    return best


def _group_hits_into_bands(
    hits: list[tuple[int, int]], max_width: int
) -> Iterator[tuple[int, int, int]]:
    """Group (diagonal, template position) hits into bands of (min diagonal, max diagonal, distinct position count)."""
    group = []
    for hit in [*sorted(hits), None]:
        if group and (
            hit is None
            or hit[0] - group[-1][0] > BAND_WORDS
            or hit[0] - group[0][0] >= max_width
        ):
            yield group[0][0], group[-1][0], len({position for _, position in group})
            group = []
        group.append(hit)


class TemplateIndex:
    """An inverted index from fingerprints to the templates and positions where they occur."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self._licenses = [name for name, _ in templates]
        words = TokenizedTexts(
            pc.ascii_lower(pa.array([text for _, text in templates], pa.string())),
            _WORD_CLASS,
        )
        if not len(templates) or words.counts.min() < NGRAM_SIZE:
            raise ValueError(
                f"A scan needs templates, each of at least {NGRAM_SIZE} words"
            )
        is_notice = words.counts < NOTICE_WORDS
        ngrams = words.grams(NGRAM_SIZE)
        window_sizes = np.where(is_notice, 1, WINDOW_NGRAMS)[words.owners]
        window_starts = np.flatnonzero(words.remaining >= NGRAM_SIZE + window_sizes - 1)
        selected = winnow(ngrams, window_starts, window_sizes[window_starts])

        self._words = [
            hashes.tolist() for hashes in np.split(words.hashes, words.firsts[1:])
        ]
        # A template is detected by its opening (usually the entire template), then scored against its full text.
        openings = pa.array(
            [OPENINGS.get(text, text) for _, text in templates], pa.string()
        )
        opening_lengths = TokenizedTexts(pc.ascii_lower(openings), _WORD_CLASS).counts
        self._opening_words = opening_lengths.tolist()
        self._needed_words = np.where(
            is_notice, words.counts, np.ceil(min_coverage * opening_lengths)
        ).tolist()
        in_opening = (
            words.places[selected] + NGRAM_SIZE
            <= opening_lengths[words.owners[selected]]
        )
        # Under random edits, an n-gram stays intact with probability coverage ** n. Require half the expected hits.
        self._needed_hits = (
            np.bincount(words.owners[selected], in_opening)
            * min_coverage**NGRAM_SIZE
            / 2
        ).tolist()
        self._sieve = (
            np.bincount(
                (ngrams[selected] % _PREFILTER_SIZE).astype(int),
                minlength=_PREFILTER_SIZE,
            )
            > 0
        )
        self._postings = defaultdict(list)
        for ngram, *posting in zip(
            *(
                values[selected].tolist()
                for values in (ngrams, words.owners, words.places)
            )
        ):
            self._postings[ngram].append(posting)

    def _alignments(
        self, text: np.ndarray, ngrams: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[Alignment, int]]:
        hits = defaultdict(list)
        for position, ngram in zip(positions.tolist(), ngrams.tolist(), strict=True):
            for template_id, template_position in self._postings.get(ngram, ()):
                hits[template_id].append(
                    (position - template_position, template_position)
                )
        for template_id, template_hits in hits.items():
            template = self._words[template_id]
            min_matched = self._needed_words[template_id]
            opening = template[: self._opening_words[template_id]]
            margin = min(BAND_WORDS, len(template) // 2)
            for low, high, hit_count in _group_hits_into_bands(
                template_hits, int(min_matched)
            ):
                if hit_count < self._needed_hits[template_id]:
                    continue
                start = max(low - margin, 0)
                candidate = text[start : high + margin + len(template)].tolist()
                if sum(map(set(candidate).__contains__, opening)) < min_matched:
                    continue
                band = low - margin - start, high + margin - start
                alignment = align(opening, candidate, *band)
                if alignment.matched >= min_matched:
                    if len(opening) < len(template):
                        alignment = align(template, candidate, *band)
                    yield alignment._replace(
                        first=alignment.first + start, end=alignment.end + start
                    ), template_id

    def _matches(
        self,
        words: TokenizedTexts,
        text_id: int,
        ngrams: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[tuple]:
        text_slice = slice(
            words.firsts[text_id], words.firsts[text_id] + words.counts[text_id]
        )
        covered = np.zeros(words.counts[text_id], bool)
        selected = []
        alignments = list(self._alignments(words.hashes[text_slice], ngrams, positions))
        alignments.sort(
            key=lambda pair: (-pair[0].score, len(self._words[pair[1]]), pair[1])
        )
        for alignment, template_id in alignments:
            if not covered[alignment.first : alignment.end].any():
                covered[alignment.first : alignment.end] = True
                selected.append(
                    (alignment.first, alignment.end, template_id, alignment.matched)
                )
        byte_offset, end = words.text_starts[text_id], 0
        for first_word, end_word, template_id, matched in sorted(selected):
            first_byte = words.starts[text_slice][first_word]
            end_byte = words.ends[text_slice][end_word - 1]
            start = end + len(words.data[byte_offset:first_byte].decode())
            byte_offset = end_byte
            end = start + len(words.data[first_byte:end_byte].decode())
            yield self._licenses[template_id], start, end, matched / len(
                self._words[template_id]
            )

    def scan(self, texts: pa.StringArray) -> list[list[tuple]]:
        """Return the matches in each text as (license, start, end, coverage) tuples."""
        words = TokenizedTexts(pc.ascii_lower(texts), _WORD_CLASS)
        matches = [[] for _ in range(len(texts))]
        ngrams = words.grams(NGRAM_SIZE)
        hits = np.flatnonzero(self._sieve[(ngrams % _PREFILTER_SIZE).view(np.int64)])
        text_ids, starts = np.unique(words.owners[hits], return_index=True)
        for text_id, text_hits in zip(text_ids, np.split(hits, starts[1:])):
            matches[text_id] += self._matches(
                words, text_id, ngrams[text_hits], words.places[text_hits]
            )
        return matches


def _scan_texts(index: WorkerSingleton, texts: pa.StringArray) -> dict:
    return {"matches": index.get().scan(texts)}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id`` and the license ``matches`` found in ``text`` for each document, without a shuffle.

    ``templates`` are (license, template text) pairs totalling at most ``MAX_TEMPLATE_BYTES``. Matching is
    case-insensitive and only compares runs of ASCII letters and digits. Each match is a struct of ``license``,
    ``start`` and exclusive ``end`` in code points, and ``coverage``, the fraction of template words matched in order.
    Matches are sorted by start. Overlaps are resolved by highest alignment score, then shortest template, then
    template order. A match must cover ``min_coverage`` of its template. For the built-in short licenses the threshold
    applies only to the opening, while span and coverage refer to the full text.

    Null and empty texts have no matches. Rows with null or duplicate ids are scanned independently. Empty input
    returns no rows, and other columns are ignored.
    """
    templates = list(default_templates() if templates is None else templates)
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Templates of more than {MAX_TEMPLATE_BYTES} bytes are too many to broadcast"
        )
    index = WorkerSingleton(
        documents.sparkSession, TemplateIndex, templates, min_coverage
    )
    return map_texts(
        documents, partial(_scan_texts, index), _MATCHES_SCHEMA, keep=["doc_id"]
    )
