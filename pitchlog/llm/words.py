"""Vectorised word tokenization, hashing and winnowing fingerprints for batches of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Regex classes for word characters. Both include all non-ASCII characters.
LOWER_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``starts`` and ``ends`` hold each word's byte offsets in ``data``, and ``owners`` holds the index of its text.
    ``firsts`` and ``counts`` hold each text's first word index and word count.
    """

    def __init__(self, texts: pa.StringArray, char_class: str):
        padded = pc.binary_join_element_wise(texts, "", " ")
        offsets = np.frombuffer(padded.buffers()[1], np.int32, len(texts) + 1)
        self.data = padded.buffers()[2].to_pybytes()[: offsets[-1]] + b" " * 8
        is_word_byte = bytes(
            bool(re.match(char_class, chr(byte))) for byte in range(256)
        )
        word_bounds = np.flatnonzero(
            np.diff(
                np.frombuffer(self.data.translate(is_word_byte), bool), prepend=False
            )
        )
        self.starts = word_bounds[::2]
        self.ends = word_bounds[1::2]
        text_bounds = np.searchsorted(self.starts, offsets)
        self.text_starts = offsets[:-1]
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.owners)) - self.firsts[self.owners]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.counts[self.owners] - self.places

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack ``lengths`` bytes (at most eight) from each start offset into a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        unused_bits = np.asarray(64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        return uint64_view[starts] << unused_bits >> unused_bits

    @cached_property
    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.astype(np.uint64) * GOLDEN_RATIO ^ self.packed(self.starts, lengths)
        )
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            idx = np.flatnonzero(lengths > offset)
            hashes[idx] = mix64(
                hashes[idx]
                ^ self.packed(self.starts[idx] + offset, lengths[idx] - offset)
            )
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def grams(self, size: int) -> np.ndarray:
        """Hash the ``size``-word n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = self.hashes.copy()
        for offset in range(1, size):
            extended = ngram_hashes[:-offset] * GOLDEN_RATIO + self.hashes[offset:]
            np.copyto(
                ngram_hashes[:-offset],
                extended,
                where=self.remaining[:-offset] > offset,
            )
        return mix64(ngram_hashes)

    def text(self, start: int, end: int) -> str:
        """Return the text from word ``start`` (inclusive) to word ``end`` (exclusive)."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].decode()
            if start < end
            else ""
        )


def winnow(
    ngram_hashes: np.ndarray, window_starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, rightmost on ties (Schleimer et al., SIGMOD 2003).

    Selection depends only on the window's contents, so texts that share a window share a fingerprint.
    """
    min_positions = window_starts
    min_hashes = ngram_hashes[window_starts]
    for step in range(1, int(np.max(widths, initial=1))):
        positions = window_starts + np.minimum(step, widths - 1)
        hashes = ngram_hashes[positions]
        min_positions = np.where(hashes <= min_hashes, positions, min_positions)
        min_hashes = np.minimum(hashes, min_hashes)
    return min_positions[np.diff(min_positions, prepend=-1) != 0]
